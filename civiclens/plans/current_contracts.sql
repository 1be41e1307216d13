-- Accepted contract rows (ISO signing date, else start of validity) and the latest per number.
ctr AS (SELECT *, row_number() OVER () AS rn,
               coalesce(nullif(regexp_replace(data_assinatura, '^\s+|\s+$', '', 'g'), ''),
                        nullif(regexp_replace(data_inicio_vigencia, '^\s+|\s+$', '', 'g'), '')) AS sd
        FROM contracts),
cacc AS (
  SELECT numero, regexp_replace(orgao, '^\s+|\s+$', '', 'g') AS orgao_contratante,
         regexp_replace(objeto, '^\s+|\s+$', '', 'g') AS objeto,
         coalesce(TRY_CAST(CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END
                           AS DECIMAL(18,2)), 0) AS valor,
         TRY_CAST(sd AS DATE) AS data_assinatura,
         CASE WHEN length(regexp_replace(cnpj_contratado, '[^0-9]', '', 'g')) = 14
              THEN substr(regexp_replace(cnpj_contratado, '[^0-9]', '', 'g'), 1, 8) END AS empresa_cnpj,
         run_date, rn
  FROM (SELECT *, regexp_replace(valor, '^\s+|\s+$', '', 'g') AS v FROM ctr)
  WHERE numero IS NOT NULL AND orgao IS NOT NULL AND regexp_matches(sd, '^\d{4}-\d{2}-\d{2}$')
    AND TRY_CAST(sd AS DATE) IS NOT NULL
),
cur AS (
  SELECT numero, orgao_contratante, objeto, valor, data_assinatura, empresa_cnpj FROM cacc
  QUALIFY row_number() OVER (PARTITION BY numero ORDER BY run_date DESC, rn DESC) = 1
)
