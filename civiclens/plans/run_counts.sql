WITH l AS (SELECT *, count(*) AS n FROM legislators GROUP BY ALL),
e AS (SELECT *, count(*) AS n FROM expenses GROUP BY ALL),
v AS (SELECT *, count(*) AS n FROM votes GROUP BY ALL),
c AS (SELECT *, count(*) AS n FROM contracts GROUP BY ALL),
s AS (
  SELECT 'legislators' AS table_name, sum(n) AS rd, sum(n - 1) AS dup,
         count(*) FILTER (WHERE length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2) AS inv FROM l
  UNION ALL
  SELECT 'expenses', sum(n), sum(n - 1),
         count(*) FILTER (WHERE TRY_CAST(CASE WHEN contains(x, ',') THEN replace(replace(x, '.', ''), ',', '.') ELSE x END
                                         AS DECIMAL(18,2)) IS NULL)
  FROM (SELECT *, regexp_replace(valor_liquido, '^\s+|\s+$', '', 'g') AS x FROM e)
  UNION ALL
  SELECT 'votes', sum(n), sum(n - 1), count(*) FILTER (WHERE voto IS NULL) FROM v
  UNION ALL
  SELECT 'contracts', sum(n), sum(n - 1),
         count(*) FILTER (WHERE NOT coalesce(regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') AND TRY_CAST(d AS DATE) IS NOT NULL, false))
  FROM (SELECT *, coalesce(nullif(regexp_replace(data_assinatura, '^\s+|\s+$', '', 'g'), ''),
                           nullif(regexp_replace(data_inicio_vigencia, '^\s+|\s+$', '', 'g'), '')) AS d FROM c)
)
SELECT table_name, CAST(rd AS BIGINT) AS read, CAST(rd - dup - inv AS BIGINT) AS valid,
       CAST(dup AS BIGINT) AS duplicate, CAST(inv AS BIGINT) AS invalid
FROM s
