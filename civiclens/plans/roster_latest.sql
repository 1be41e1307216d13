-- Accepted roster rows of both houses and the latest one per official.
ro AS (SELECT *, row_number() OVER () AS rn FROM legislators),
acc AS (
  SELECT source, CAST(legislator_id AS VARCHAR) AS id_externo,
         regexp_replace(nome, '^\s+|\s+$', '', 'g') AS nome,
         regexp_replace(nome_civil, '^\s+|\s+$', '', 'g') AS nome_civil,
         CASE source WHEN 'camara' THEN 'Deputado Federal' ELSE 'Senador' END AS cargo,
         regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g') AS uf,
         regexp_replace(sigla_partido, '^\s+|\s+$', '', 'g') AS partido_sigla,
         CASE WHEN source = 'camara' AND nullif(regexp_replace(cpf, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
              THEN sha256('fixture-salt:' || regexp_replace(cpf, '[^0-9]', '', 'g')) END AS cpf_hash,
         mandato_inicio, mandato_fim, run_date, rn
  FROM ro
  WHERE NOT coalesce(length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2, false)
    AND NOT (nullif(regexp_replace(cpf, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
             AND length(regexp_replace(cpf, '[^0-9]', '', 'g')) <> 11)
),
latest AS (
  SELECT * EXCLUDE (rn, run_date), run_date AS last_run FROM acc
  QUALIFY row_number() OVER (PARTITION BY source, id_externo ORDER BY run_date DESC, rn DESC) = 1
)
