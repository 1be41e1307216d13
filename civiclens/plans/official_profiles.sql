WITH {roster_latest}
SELECT source, id_externo, nome, cargo, uf, partido_sigla, CAST(NULL AS INT) AS sci_score,
       (SELECT count(*) FROM latest) AS total
FROM latest ORDER BY source, id_externo LIMIT 20
