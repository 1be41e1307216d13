-- Shared input of the expense tests: repeated rows removed, net amount
-- parsed (dots dropped only when a comma is present), unparseable left out.
-- Other reference queries include this text as a CTE prefix.
kept AS (SELECT DISTINCT * FROM expenses),
parsed AS (
  SELECT *, TRY_CAST(CASE WHEN contains(v, ',') THEN replace(replace(v, '.', ''), ',', '.') ELSE v END
                     AS DECIMAL(18,2)) AS amount
  FROM (SELECT *, regexp_replace(valor_liquido, '^\s+|\s+$', '', 'g') AS v FROM kept)
),
good AS (SELECT * FROM parsed WHERE amount IS NOT NULL)
