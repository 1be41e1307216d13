WITH {current_contracts},
known AS (SELECT DISTINCT regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g') AS r FROM registry_companies)
SELECT DISTINCT numero, empresa_cnpj, empresa_cnpj IN (SELECT r FROM known WHERE r IS NOT NULL) AS company_known
FROM cur WHERE empresa_cnpj IS NOT NULL
