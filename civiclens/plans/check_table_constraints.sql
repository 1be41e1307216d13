WITH {current_contracts},
known AS (SELECT DISTINCT regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g') AS r FROM registry_companies)
SELECT DISTINCT numero, 'max_length' AS rule FROM cur WHERE length(numero) > 50
UNION ALL SELECT DISTINCT numero, 'not_null' FROM cur WHERE orgao_contratante IS NULL
UNION ALL SELECT DISTINCT numero, 'check' FROM cur WHERE valor < 0
UNION ALL SELECT DISTINCT numero, 'foreign_key' FROM cur
          WHERE empresa_cnpj IS NOT NULL AND empresa_cnpj NOT IN (SELECT r FROM known WHERE r IS NOT NULL)
