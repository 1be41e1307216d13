WITH {roster_latest}
SELECT source, id_externo, nome, cargo, uf, partido_sigla, last_run FROM latest
