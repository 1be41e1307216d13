-- Person and company partner links with hashed ids.
lk AS (
  SELECT CASE WHEN tipo_socio = 2 THEN sha256('fixture-salt:' || regexp_replace(cpf_cnpj_socio, '[^0-9]', '', 'g')) END AS pessoa_cpf_hash,
         CASE WHEN tipo_socio = 1 THEN sha256('fixture-salt:' || regexp_replace(cpf_cnpj_socio, '[^0-9]', '', 'g')) END AS socio_cnpj_hash,
         cnpj_basico AS empresa_cnpj, qualificacao, data_entrada, rn
  FROM ipt
  WHERE cpf_cnpj_socio IS NOT NULL
    AND ((tipo_socio = 2 AND length(regexp_replace(cpf_cnpj_socio, '[^0-9]', '', 'g')) = 11)
      OR (tipo_socio = 1 AND length(regexp_replace(cpf_cnpj_socio, '[^0-9]', '', 'g')) = 14))
)
