WITH {federal_candidates}, {current_contracts}, {ingested_partners},
pc AS (SELECT DISTINCT regexp_replace(cpf, '[^0-9]', '', 'g') AS cpf FROM fc
       WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11),
sh AS (SELECT DISTINCT pc.cpf, ipt.cnpj_basico FROM ipt JOIN pc
       ON regexp_replace(ipt.cpf_cnpj_socio, '[^0-9]', '', 'g') = pc.cpf WHERE ipt.tipo_socio = 2),
per AS (SELECT DISTINCT sh.cpf, cur.empresa_cnpj, cur.numero, cur.valor FROM sh JOIN cur ON cur.empresa_cnpj = sh.cnpj_basico)
SELECT sha256('fixture-salt:' || cpf) AS cpf_hash, empresa_cnpj, count(*) AS n_contracts,
       CAST(sum(valor) AS DECIMAL(28,2)) AS valor
FROM per GROUP BY ALL
