WITH t AS (SELECT sq_candidato, regexp_replace(dt_receita, '^\s+|\s+$', '', 'g') AS raw FROM donations),
k AS (
  SELECT *, raw IS NULL OR starts_with(raw, '#') OR starts_with(lower(raw), 'sem ') AS marker,
         regexp_matches(raw, '^\d{1,2}/\d{1,2}/\d{4}$') AS br,
         regexp_matches(raw, '^\d{4}-\d{2}-\d{2}$') AS iso
  FROM t
)
SELECT sq_candidato, raw,
       CASE WHEN marker THEN NULL
            WHEN br THEN TRY_CAST(try_strptime(raw, '%d/%m/%Y') AS DATE)
            WHEN iso THEN TRY_CAST(raw AS DATE) END AS data,
       marker OR br OR (iso AND TRY_CAST(raw AS DATE) IS NOT NULL) AS valid
FROM k
