WITH ro AS (SELECT *, row_number() OVER () AS rn FROM legislators)
SELECT source, legislator_id,
       arg_max(nome, (run_date, rn)) FILTER (WHERE nome IS NOT NULL) AS nome,
       arg_max(nome_civil, (run_date, rn)) FILTER (WHERE nome_civil IS NOT NULL) AS nome_civil,
       arg_max(email, (run_date, rn)) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(sigla_partido, (run_date, rn)) FILTER (WHERE sigla_partido IS NOT NULL) AS sigla_partido,
       arg_max(sigla_uf, (run_date, rn)) FILTER (WHERE sigla_uf IS NOT NULL) AS sigla_uf
FROM ro GROUP BY source, legislator_id
