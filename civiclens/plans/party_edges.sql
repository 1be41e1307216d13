WITH {roster_latest}, {federal_candidates},
tse AS (
  SELECT 'tse' AS source, sq_candidato AS id_externo, trim(sigla_partido) AS partido_sigla
  FROM (SELECT * FROM fc QUALIFY row_number() OVER (PARTITION BY sq_candidato ORDER BY rn) = 1)
  WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
    AND NOT coalesce(length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2, false)
),
e AS (SELECT source, id_externo, partido_sigla FROM acc UNION ALL SELECT * FROM tse)
SELECT DISTINCT source, id_externo, partido_sigla FROM e WHERE id_externo <> '' AND partido_sigla <> ''
