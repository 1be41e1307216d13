SELECT nome_fornecedor, strip_accents(upper(regexp_replace(nome_fornecedor, '^\s+|\s+$', '', 'g'))) AS name_key,
       count(*) AS n
FROM expenses WHERE nome_fornecedor IS NOT NULL GROUP BY nome_fornecedor
