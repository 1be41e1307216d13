WITH {federal_candidates}, {federal_donations}, {conformed_donations}
SELECT mandatario_id_externo, valor, data, eleicao_ano, origem, doador_nome, doador_cpf_cnpj_hash FROM cdn
