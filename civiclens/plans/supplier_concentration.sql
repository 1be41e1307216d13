WITH {parsed_expenses},
per AS (
  SELECT source, legislator_id, sup, sum(amount) AS t
  FROM (SELECT *, regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g') AS sup FROM good)
  WHERE sup IS NOT NULL AND sup <> ''
  GROUP BY source, legislator_id, sup HAVING sum(amount) > 0
),
tot AS (SELECT source, legislator_id, sum(t) AS tt, count(*) AS n FROM per GROUP BY ALL),
sh AS (
  SELECT per.*, tot.n, CAST(t AS DOUBLE) / CAST(tt AS DOUBLE) AS share,
         row_number() OVER (PARTITION BY per.source, per.legislator_id ORDER BY t DESC, sup) AS rk
  FROM per JOIN tot USING (source, legislator_id)
)
SELECT source, legislator_id, 10000 * sum(share * share) AS hhi,
       CASE WHEN 10000 * sum(share * share) > 5000 THEN 'VERY_HIGH'
            WHEN 10000 * sum(share * share) > 2500 THEN 'HIGH'
            WHEN 10000 * sum(share * share) > 1500 THEN 'MODERATE' ELSE 'LOW' END AS level,
       any_value(n) AS n_suppliers,
       100 * sum(share) FILTER (WHERE rk <= 1) AS top1_pct,
       100 * sum(share) FILTER (WHERE rk <= 3) AS top3_pct,
       100 * sum(share) FILTER (WHERE rk <= 5) AS top5_pct
FROM sh GROUP BY ALL
