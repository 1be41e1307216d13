WITH {federal_candidates}
SELECT sq_candidato, ano_eleicao, nome, cpf, numero_candidato, cargo, sigla_partido, sigla_uf, situacao, resultado FROM fc
