-- Asset rows of each year's federal candidates, with the amount parsed.
ca AS (
  SELECT CASE WHEN regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS sq_candidato,
         CASE WHEN regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') END AS ano_eleicao,
         CASE WHEN regexp_replace(ds_tipo_bem_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_tipo_bem_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_tipo_bem_candidato,
         CASE WHEN regexp_replace(ds_bem_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_bem_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_bem_candidato,
         vr_bem_candidato, dump_year, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM assets)
),
ra AS (
  SELECT * FROM ca
  WHERE regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g') IS NOT NULL
    AND ((dump_year, regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g')) IN (SELECT (y, sq) FROM sets)
         OR dump_year NOT IN (SELECT y FROM set_years))
),
ia AS (
  SELECT sq_candidato,
         CASE WHEN TRY_CAST(ano_eleicao AS INT) IS NULL OR TRY_CAST(ano_eleicao AS INT) = 0 THEN dump_year
              ELSE TRY_CAST(ano_eleicao AS INT) END AS ano_eleicao,
         ds_tipo_bem_candidato AS tipo_bem, ds_bem_candidato AS descricao,
         TRY_CAST(replace(replace(regexp_replace(vr_bem_candidato, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.') AS DECIMAL(18,2)) AS valor,
         rn
  FROM ra
  WHERE TRY_CAST(replace(replace(regexp_replace(vr_bem_candidato, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.') AS DECIMAL(18,2)) IS NOT NULL
    AND ds_tipo_bem_candidato IS NOT NULL
)
