WITH {ingested_partners}, {partner_links}
SELECT pessoa_cpf_hash, empresa_cnpj,
       arg_max(qualificacao, rn) FILTER (WHERE qualificacao IS NOT NULL) AS qualificacao,
       arg_max(data_entrada, rn) FILTER (WHERE data_entrada IS NOT NULL) AS data_entrada
FROM lk WHERE pessoa_cpf_hash IS NOT NULL GROUP BY ALL
