-- Receipts of each year's federal candidates with amount, donor name and a usable date.
cd AS (
  SELECT CASE WHEN regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS sq_candidato,
         CASE WHEN regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') END AS ano_eleicao,
         CASE WHEN regexp_replace(nm_doador, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(nm_doador, '^[\s"]+|[\s"]+$', '', 'g') END AS nm_doador,
         CASE WHEN regexp_replace(nr_cpf_cnpj_doador, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(nr_cpf_cnpj_doador, '^[\s"]+|[\s"]+$', '', 'g') END AS nr_cpf_cnpj_doador,
         CASE WHEN regexp_replace(ds_origem_receita, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_origem_receita, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_origem_receita,
         CASE WHEN regexp_replace(dt_receita, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(dt_receita, '^[\s"]+|[\s"]+$', '', 'g') END AS dt_receita,
         CASE WHEN regexp_replace(ds_receita, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_receita, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_receita,
         vr_receita, dump_year, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM donations)
),
rd AS (
  SELECT *, regexp_replace(dt_receita, '^\s+|\s+$', '', 'g') AS dt,
         TRY_CAST(replace(replace(regexp_replace(vr_receita, '^\s+|\s+$', '', 'g'), '.', ''), ',', '.') AS DECIMAL(18,2)) AS valor
  FROM cd
  WHERE regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g') IS NOT NULL
    AND ((dump_year, regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g')) IN (SELECT (y, sq) FROM sets)
         OR dump_year NOT IN (SELECT y FROM set_years))
),
rdd AS (
  SELECT *, dt IS NULL OR starts_with(dt, '#') OR starts_with(lower(dt), 'sem ') AS marker,
         regexp_matches(dt, '^\d{1,2}/\d{1,2}/\d{4}$') AS br, regexp_matches(dt, '^\d{4}-\d{2}-\d{2}$') AS iso
  FROM rd
),
idn AS (
  SELECT sq_candidato,
         CASE WHEN TRY_CAST(ano_eleicao AS INT) IS NULL OR TRY_CAST(ano_eleicao AS INT) = 0 THEN dump_year
              ELSE TRY_CAST(ano_eleicao AS INT) END AS ano_eleicao,
         valor, nm_doador AS nome_doador, nr_cpf_cnpj_doador AS cpf_cnpj_doador,
         CASE WHEN contains(lower(ds_origem_receita), 'fisic') OR contains(lower(ds_origem_receita), 'físic') THEN 'PF'
              WHEN contains(lower(ds_origem_receita), 'jurid') OR contains(lower(ds_origem_receita), 'juríd') THEN 'PJ'
              WHEN contains(lower(ds_origem_receita), 'partido') THEN 'Partido'
              WHEN contains(lower(ds_origem_receita), 'candidato') THEN 'Candidato' END AS tipo_doador,
         CASE WHEN marker THEN NULL WHEN br THEN TRY_CAST(try_strptime(dt, '%d/%m/%Y') AS DATE)
              WHEN iso THEN TRY_CAST(dt AS DATE) END AS data_receita,
         ds_receita AS descricao, rn
  FROM rdd
  WHERE valor IS NOT NULL AND nm_doador IS NOT NULL
    AND (marker OR br OR (iso AND TRY_CAST(dt AS DATE) IS NOT NULL))
)
