-- Valid expenses of both houses without repeats; a senate amount that is missing or unreadable is 0.
WITH {parsed_expenses},
ids AS (SELECT *, regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g') AS d FROM parsed)
SELECT source, CAST(legislator_id AS VARCHAR) AS id_externo, run_date, ano, mes,
       CASE WHEN regexp_matches(tipo_despesa, '\S') THEN tipo_despesa END AS tipo_despesa,
       CASE WHEN source = 'senado' THEN coalesce(amount, 0) ELSE amount END AS valor,
       CASE WHEN regexp_matches(nome_fornecedor, '\S') THEN nome_fornecedor END AS fornecedor_nome,
       CASE WHEN length(d) IN (11, 14) THEN sha256('fixture-salt:' || d) END AS fornecedor_hash,
       CASE WHEN regexp_matches(numero_documento, '\S') THEN numero_documento END AS numero_documento
FROM ids
WHERE legislator_id IS NOT NULL AND ano IS NOT NULL AND mes BETWEEN 1 AND 12 AND tipo_despesa IS NOT NULL
  AND (amount IS NOT NULL OR source = 'senado')
  AND (url_documento IS NULL OR regexp_matches(url_documento, '^(?i)https?://[^\s/?#:@]+'))
