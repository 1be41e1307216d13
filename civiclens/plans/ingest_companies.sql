SELECT regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g') AS cnpj_basico,
       regexp_replace(razao_social, '^\s+|\s+$', '', 'g') AS razao_social,
       regexp_replace(natureza_juridica, '^\s+|\s+$', '', 'g') AS natureza_juridica,
       CASE WHEN regexp_replace(qualificacao_responsavel, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '0') THEN NULL
            ELSE regexp_replace(qualificacao_responsavel, '^[\s"]+|[\s"]+$', '', 'g') END AS qualificacao_responsavel,
       TRY_CAST(replace(replace(CASE WHEN regexp_replace(capital_social, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '0') THEN NULL
                                     ELSE regexp_replace(capital_social, '^[\s"]+|[\s"]+$', '', 'g') END, '.', ''), ',', '.')
                AS DECIMAL(18,2)) AS capital_social,
       CASE regexp_replace(porte_empresa, '^\s+|\s+$', '', 'g') WHEN '00' THEN 'NAO_INFORMADO' WHEN '01' THEN 'ME'
            WHEN '03' THEN 'EPP' WHEN '05' THEN 'DEMAIS' END AS porte
FROM registry_companies
WHERE coalesce(regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g'), '') <> ''
  AND coalesce(regexp_replace(razao_social, '^\s+|\s+$', '', 'g'), '') <> ''
  AND coalesce(regexp_replace(natureza_juridica, '^\s+|\s+$', '', 'g'), '') <> ''
