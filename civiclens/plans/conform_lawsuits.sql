WITH {lawsuit_hits}
SELECT processo_numero_cnj, nome, cpf_cnpj_hash, id_kind, tipo_parte FROM valid_litigants
