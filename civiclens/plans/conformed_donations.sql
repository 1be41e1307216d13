-- Stored donations with the donor id hashed when it has 11 or 14 digits.
cdn AS (
  SELECT sq_candidato AS mandatario_id_externo, valor, data_receita AS data, ano_eleicao AS eleicao_ano,
         tipo_doador AS origem, nome_doador AS doador_nome,
         CASE WHEN length(regexp_replace(cpf_cnpj_doador, '[^0-9]', '', 'g')) IN (11, 14)
              THEN sha256('fixture-salt:' || regexp_replace(cpf_cnpj_doador, '[^0-9]', '', 'g')) END AS doador_cpf_cnpj_hash,
         length(regexp_replace(cpf_cnpj_doador, '[^0-9]', '', 'g')) = 11 AS cpf_id, rn
  FROM idn
)
