WITH {parsed_expenses},
a AS (
  SELECT tipo, supplier, CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS n
  FROM (SELECT amount, regexp_replace(tipo_despesa, '^\s+|\s+$', '', 'g') AS tipo,
               regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g') AS supplier FROM good)
  WHERE supplier IS NOT NULL AND supplier <> ''
  GROUP BY tipo, supplier
),
r AS (SELECT *, row_number() OVER (PARTITION BY tipo ORDER BY total DESC, supplier) AS rank FROM a)
SELECT tipo AS tipo_despesa, CAST(rank AS INT) AS rank, supplier, total, n FROM r WHERE rank <= 10
