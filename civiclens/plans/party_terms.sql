-- Party periods per official from consecutive roster runs.
pr AS (
  SELECT source, legislator_id, run_date, min(nullif(regexp_replace(sigla_partido, '^\s+|\s+$', '', 'g'), '')) AS partido_sigla
  FROM legislators GROUP BY ALL
),
pc AS (
  SELECT *, lag(partido_sigla) OVER (PARTITION BY source, legislator_id ORDER BY run_date) AS earlier
  FROM pr WHERE partido_sigla IS NOT NULL
),
terms AS (
  SELECT source, legislator_id, partido_sigla, run_date AS data_filiacao,
         lead(run_date) OVER (PARTITION BY source, legislator_id ORDER BY run_date) AS data_desfiliacao
  FROM pc WHERE earlier IS DISTINCT FROM partido_sigla
)
