WITH {parsed_expenses},
m AS (
  SELECT source, legislator_id, ano, mes, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total
  FROM good GROUP BY ALL
)
SELECT *, CAST(sum(total) OVER (PARTITION BY source, legislator_id ORDER BY ano, mes
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM m
