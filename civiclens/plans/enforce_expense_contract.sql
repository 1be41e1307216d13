WITH t AS (
  SELECT legislator_id, source, run_date,
         legislator_id IS NULL OR ano IS NULL OR mes IS NULL OR tipo_despesa IS NULL
           OR TRY_CAST(CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END
                       AS DECIMAL(18,2)) IS NULL AS req_bad,
         coalesce(mes NOT BETWEEN 1 AND 12, false) AS mes_bad,
         url_documento IS NOT NULL AND NOT regexp_matches(url_documento, '^(?i)https?://[^\s/?#:@]+') AS url_bad
  FROM (SELECT *, regexp_replace(valor_liquido, '^\s+|\s+$', '', 'g') AS v FROM expenses)
),
r AS (
  SELECT *, array_to_string(list_filter([CASE WHEN req_bad THEN 'required' END, CASE WHEN mes_bad THEN 'mes' END,
                                         CASE WHEN url_bad THEN 'url' END], lambda x: x IS NOT NULL), '; ') AS rs
  FROM t
)
SELECT legislator_id, source, run_date, rs = '' AS valid, nullif(rs, '') AS reason FROM r
