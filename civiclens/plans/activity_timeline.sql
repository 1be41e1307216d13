WITH {accepted_votes},
ev AS (
  SELECT source, mandatario_id_externo AS official_id, 'voto' AS tipo, CAST(data AS DATE) AS data, voto AS titulo,
         CAST(NULL AS DECIMAL(18,2)) AS valor
  FROM av
  UNION ALL
  SELECT source, CAST(legislator_id AS VARCHAR), 'despesa',
         CASE WHEN mes BETWEEN 1 AND 12 THEN make_date(ano, mes, 1) END, tipo_despesa,
         TRY_CAST(CASE WHEN contains(x, ',') THEN replace(replace(x, '.', ''), ',', '.') ELSE x END AS DECIMAL(18,2))
  FROM (SELECT DISTINCT * FROM expenses), LATERAL (SELECT regexp_replace(valor_liquido, '^\s+|\s+$', '', 'g') AS x)
)
SELECT source, official_id,
       row_number() OVER (PARTITION BY source, official_id
                          ORDER BY data DESC NULLS LAST, tipo ASC NULLS LAST, titulo ASC NULLS LAST,
                                   valor ASC NULLS LAST) AS seq,
       tipo, data, titulo, valor
FROM ev
