WITH {parsed_expenses},
r AS (
  SELECT source, legislator_id, abs(amount) % 500 AS m FROM good WHERE amount <> 0
)
SELECT source, legislator_id, count(*) AS total,
       count(*) FILTER (WHERE least(m, 500 - m) < 0.01) AS round_count,
       100.0 * count(*) FILTER (WHERE least(m, 500 - m) < 0.01) / count(*) AS pct_round,
       100.0 * count(*) FILTER (WHERE least(m, 500 - m) < 0.01) / count(*) > 30 AS flagged
FROM r GROUP BY ALL
