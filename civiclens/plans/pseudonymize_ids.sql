WITH ids AS (
  SELECT DISTINCT 'cpf' AS kind, cpf AS raw FROM legislators WHERE cpf IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'cpf_or_cnpj', cnpj_cpf_fornecedor FROM expenses WHERE cnpj_cpf_fornecedor IS NOT NULL
),
d AS (SELECT *, regexp_replace(raw, '[^0-9]', '', 'g') AS digits FROM ids),
v AS (SELECT *, CASE WHEN kind = 'cpf' THEN length(digits) = 11 ELSE length(digits) IN (11, 14) END AS valid FROM d)
SELECT kind, raw, valid, CASE WHEN valid THEN sha256('fixture-salt:' || digits) END AS id_hash FROM v
