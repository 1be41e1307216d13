WITH v AS (
  SELECT 'legislators' AS table_name, 'cpf' AS field,
         count(*) FILTER (WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) IN (11, 14)) AS violations FROM legislators
  UNION ALL
  SELECT 'expenses', 'cnpj_cpf_fornecedor',
         count(*) FILTER (WHERE length(regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g')) IN (11, 14)) FROM expenses
  UNION ALL
  SELECT 'donations', 'nr_cpf_cnpj_doador',
         count(*) FILTER (WHERE length(regexp_replace(nr_cpf_cnpj_doador, '[^0-9]', '', 'g')) IN (11, 14)) FROM donations
  UNION ALL
  SELECT 'registry_partners', 'cnpj_cpf_socio',
         count(*) FILTER (WHERE length(regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g')) IN (11, 14)) FROM registry_partners
)
SELECT table_name, field, 'raw_pii_detected' AS code, violations FROM v WHERE violations > 0
