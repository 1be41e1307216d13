WITH {roster_latest}
SELECT source, id_externo, nome, nome_civil, cargo, uf, partido_sigla, cpf_hash, last_run
FROM latest WHERE source = 'camara'
