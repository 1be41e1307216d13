WITH {ingested_partners}, {partner_links}
SELECT pessoa_cpf_hash, socio_cnpj_hash, empresa_cnpj, qualificacao, data_entrada FROM lk
