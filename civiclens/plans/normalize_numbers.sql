WITH t AS (SELECT legislator_id, source, valor_liquido AS raw,
                  regexp_replace(valor_liquido, '^\s+|\s+$', '', 'g') AS v FROM expenses)
SELECT legislator_id, source, raw,
       TRY_CAST(replace(replace(v, '.', ''), ',', '.') AS DECIMAL(18,2)) AS strict,
       TRY_CAST(CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END AS DECIMAL(18,2)) AS auto,
       coalesce(TRY_CAST(replace(v, ',', '.') AS DECIMAL(18,2)), 0) AS comma
FROM t
