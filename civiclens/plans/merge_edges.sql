WITH e AS (
  SELECT source, legislator_id, id_votacao, arg_max(voto, (run_date, page, pos)) AS voto
  FROM votes WHERE voto IS NOT NULL GROUP BY ALL
)
SELECT e.*, NOT EXISTS (SELECT 1 FROM legislators l WHERE l.source = e.source AND l.legislator_id = e.legislator_id)
       AS dangling
FROM e
