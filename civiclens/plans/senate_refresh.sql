WITH {roster_latest}
SELECT source, id_externo, nome, cargo, uf, partido_sigla, mandato_inicio, mandato_fim, last_run
FROM latest WHERE source = 'senado'
