WITH {parsed_expenses},
dg AS (
  SELECT source, legislator_id,
         CAST(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]', 0) AS INT) AS d
  FROM good WHERE amount <> 0
),
c AS (
  SELECT source, legislator_id, count(*) AS n,
         [count(*) FILTER (WHERE d = 1), count(*) FILTER (WHERE d = 2), count(*) FILTER (WHERE d = 3),
          count(*) FILTER (WHERE d = 4), count(*) FILTER (WHERE d = 5), count(*) FILTER (WHERE d = 6),
          count(*) FILTER (WHERE d = 7), count(*) FILTER (WHERE d = 8), count(*) FILTER (WHERE d = 9)] AS observed
  FROM dg GROUP BY ALL HAVING count(*) >= 50
),
x AS (
  SELECT *, list_sum([pow(observed[k] - n * log10(1 + 1 / k), 2) / (n * log10(1 + 1 / k))
                      FOR k IN range(1, 10)]) AS chi2
  FROM c
)
SELECT source, legislator_id, n, observed, chi2,
       exp(-chi2 / 2) * (1 + chi2 / 2 + pow(chi2 / 2, 2) / 2 + pow(chi2 / 2, 3) / 6) AS p,
       exp(-chi2 / 2) * (1 + chi2 / 2 + pow(chi2 / 2, 2) / 2 + pow(chi2 / 2, 3) / 6) < 0.05 AS significant
FROM x
