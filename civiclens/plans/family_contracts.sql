WITH {current_contracts}, {ingested_partners},
kin AS (SELECT DISTINCT official_source, official_id, regexp_replace(relative_cpf, '[^0-9]', '', 'g') AS cpf
        FROM relatives WHERE length(regexp_replace(relative_cpf, '[^0-9]', '', 'g')) = 11),
sh AS (SELECT kin.official_source, kin.official_id, ipt.cnpj_basico, ipt.data_entrada
       FROM ipt JOIN kin ON regexp_replace(ipt.cpf_cnpj_socio, '[^0-9]', '', 'g') = kin.cpf WHERE ipt.tipo_socio = 2),
per AS (SELECT DISTINCT sh.official_source, sh.official_id, cur.numero, cur.valor
        FROM sh JOIN cur ON cur.empresa_cnpj = sh.cnpj_basico
        WHERE sh.data_entrada IS NULL OR cur.data_assinatura >= sh.data_entrada)
SELECT official_source, official_id, count(*) AS n_contracts, CAST(sum(valor) AS DECIMAL(28,2)) AS valor,
       least(1.0, CAST(sum(valor) AS DOUBLE) / 1000000.0) AS severity,
       CAST(round(least(1.0, CAST(sum(valor) AS DOUBLE) / 1000000.0) * 250) AS INT) AS points
FROM per GROUP BY ALL
