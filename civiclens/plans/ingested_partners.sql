-- Partner rows with root, name and kind 1, 2 or 3; optional '' and '0' read as null.
ipt AS (
  SELECT regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g') AS cnpj_basico,
         TRY_CAST(regexp_replace(identificador_socio, '^\s+|\s+$', '', 'g') AS INT) AS tipo_socio,
         regexp_replace(nome_socio, '^\s+|\s+$', '', 'g') AS nome_socio,
         CASE WHEN regexp_replace(cnpj_cpf_socio, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '0') THEN NULL
              ELSE regexp_replace(cnpj_cpf_socio, '^[\s"]+|[\s"]+$', '', 'g') END AS cpf_cnpj_socio,
         CASE WHEN regexp_replace(qualificacao_socio, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '0') THEN NULL
              ELSE regexp_replace(qualificacao_socio, '^[\s"]+|[\s"]+$', '', 'g') END AS qualificacao,
         CASE WHEN d IS NULL OR d IN ('', '00000000') THEN NULL
              WHEN regexp_matches(d, '^\d{8}$') THEN TRY_CAST(try_strptime(d, '%Y%m%d') AS DATE) END AS data_entrada,
         d IS NULL OR d IN ('', '00000000')
           OR (regexp_matches(d, '^\d{8}$') AND try_strptime(d, '%Y%m%d') IS NOT NULL) AS date_ok,
         CASE WHEN regexp_replace(representante_legal, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '0') THEN NULL
              ELSE regexp_replace(representante_legal, '^[\s"]+|[\s"]+$', '', 'g') END AS representante_legal,
         CAST(NULL AS DECIMAL(6,2)) AS percentual_capital, rn
  FROM (SELECT *, regexp_replace(data_entrada_sociedade, '^\s+|\s+$', '', 'g') AS d,
               row_number() OVER () AS rn FROM registry_partners)
  WHERE coalesce(regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g'), '') <> ''
    AND coalesce(regexp_replace(nome_socio, '^\s+|\s+$', '', 'g'), '') <> ''
    AND TRY_CAST(regexp_replace(identificador_socio, '^\s+|\s+$', '', 'g') AS INT) IN (1, 2, 3)
)
