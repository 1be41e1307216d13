SELECT p AS porte_empresa,
       CASE p WHEN '00' THEN 'NAO_INFORMADO' WHEN '01' THEN 'ME' WHEN '03' THEN 'EPP' WHEN '05' THEN 'DEMAIS' END AS porte,
       count(*) AS n
FROM (SELECT regexp_replace(porte_empresa, '^\s+|\s+$', '', 'g') AS p FROM registry_companies)
GROUP BY p
