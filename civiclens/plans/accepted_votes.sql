-- Votes of roll calls whose every vote is a known value, last vote per official.
vt AS (SELECT *, regexp_replace(voto, '^\s+|\s+$', '', 'g') AS v FROM votes),
bad AS (
  SELECT DISTINCT source, id_votacao, data FROM vt
  WHERE NOT coalesce((source = 'camara' AND v IN ('Sim', 'Não', 'Abstenção', 'Ausente', 'Obstrução'))
                  OR (source = 'senado' AND v IN ('Sim', 'Não', 'Abstenção', 'Ausente', 'P-NRV', 'Votou')), false)
),
okv AS (SELECT vt.* FROM vt ANTI JOIN bad USING (source, id_votacao, data)),
av AS (
  SELECT source, CAST(legislator_id AS VARCHAR) AS mandatario_id_externo, id_votacao AS votacao_id_externo, data,
         CASE WHEN source = 'senado' AND arg_max(v, (run_date, page, pos)) = 'P-NRV' THEN 'Abstenção'
              ELSE arg_max(v, (run_date, page, pos)) END AS voto,
         id_votacao AS votacao_codigo, max((run_date, page, pos)) AS ord
  FROM okv GROUP BY source, legislator_id, id_votacao, data
)
