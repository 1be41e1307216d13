-- Federal candidates after null-marker cleaning, and the candidate set per year.
cc AS (
  SELECT CASE WHEN regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS sq_candidato,
         CASE WHEN regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') END AS ano_eleicao,
         CASE WHEN regexp_replace(nm_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(nm_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS nm_candidato,
         CASE WHEN regexp_replace(nr_cpf_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(nr_cpf_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS nr_cpf_candidato,
         CASE WHEN regexp_replace(nr_candidato, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(nr_candidato, '^[\s"]+|[\s"]+$', '', 'g') END AS nr_candidato,
         CASE WHEN regexp_replace(ds_cargo, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_cargo, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_cargo,
         CASE WHEN regexp_replace(sg_partido, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(sg_partido, '^[\s"]+|[\s"]+$', '', 'g') END AS sg_partido,
         CASE WHEN regexp_replace(sg_uf, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(sg_uf, '^[\s"]+|[\s"]+$', '', 'g') END AS sg_uf,
         CASE WHEN regexp_replace(ds_situacao_candidatura, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_situacao_candidatura, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_situacao_candidatura,
         CASE WHEN regexp_replace(ds_sit_tot_turno, '^[\s"]+|[\s"]+$', '', 'g') IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE regexp_replace(ds_sit_tot_turno, '^[\s"]+|[\s"]+$', '', 'g') END AS ds_sit_tot_turno,
         dump_year, rn
  FROM (SELECT *, row_number() OVER () AS rn FROM candidates)
),
fc AS (
  SELECT sq_candidato,
         CASE WHEN TRY_CAST(ano_eleicao AS INT) IS NULL OR TRY_CAST(ano_eleicao AS INT) = 0 THEN dump_year
              ELSE TRY_CAST(ano_eleicao AS INT) END AS ano_eleicao,
         nm_candidato AS nome, nr_cpf_candidato AS cpf, nr_candidato AS numero_candidato, upper(ds_cargo) AS cargo,
         sg_partido AS sigla_partido, sg_uf AS sigla_uf, ds_situacao_candidatura AS situacao,
         ds_sit_tot_turno AS resultado, rn
  FROM cc
  WHERE upper(ds_cargo) IN ('DEPUTADO FEDERAL', 'SENADOR') AND sq_candidato IS NOT NULL
    AND nm_candidato IS NOT NULL AND nr_cpf_candidato IS NOT NULL
),
sets AS (SELECT DISTINCT ano_eleicao AS y, sq_candidato AS sq FROM fc),
set_years AS (SELECT DISTINCT y FROM sets)
