WITH {ingested_partners}
SELECT cnpj_basico, tipo_socio, nome_socio, cpf_cnpj_socio, qualificacao, data_entrada, date_ok,
       representante_legal, percentual_capital
FROM ipt
