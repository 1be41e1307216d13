WITH c AS (
  SELECT regexp_replace(sq_candidato, '^[\s"]+|[\s"]+$', '', 'g') AS sq_candidato, dump_year,
         regexp_replace(ano_eleicao, '^[\s"]+|[\s"]+$', '', 'g') AS ano_eleicao,
         regexp_replace(nm_candidato, '^[\s"]+|[\s"]+$', '', 'g') AS nm_candidato,
         regexp_replace(nr_cpf_candidato, '^[\s"]+|[\s"]+$', '', 'g') AS nr_cpf_candidato,
         regexp_replace(nr_candidato, '^[\s"]+|[\s"]+$', '', 'g') AS nr_candidato,
         regexp_replace(ds_cargo, '^[\s"]+|[\s"]+$', '', 'g') AS ds_cargo,
         regexp_replace(sg_partido, '^[\s"]+|[\s"]+$', '', 'g') AS sg_partido,
         regexp_replace(sg_uf, '^[\s"]+|[\s"]+$', '', 'g') AS sg_uf,
         regexp_replace(ds_situacao_candidatura, '^[\s"]+|[\s"]+$', '', 'g') AS ds_situacao_candidatura,
         regexp_replace(ds_sit_tot_turno, '^[\s"]+|[\s"]+$', '', 'g') AS ds_sit_tot_turno
  FROM candidates
)
SELECT CASE WHEN sq_candidato IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE sq_candidato END AS sq_candidato,
       dump_year,
       CASE WHEN ano_eleicao IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE ano_eleicao END AS ano_eleicao,
       CASE WHEN nm_candidato IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE nm_candidato END AS nm_candidato,
       CASE WHEN nr_cpf_candidato IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE nr_cpf_candidato END AS nr_cpf_candidato,
       CASE WHEN nr_candidato IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE nr_candidato END AS nr_candidato,
       CASE WHEN ds_cargo IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE ds_cargo END AS ds_cargo,
       CASE WHEN sg_partido IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE sg_partido END AS sg_partido,
       CASE WHEN sg_uf IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE sg_uf END AS sg_uf,
       CASE WHEN ds_situacao_candidatura IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE ds_situacao_candidatura END AS ds_situacao_candidatura,
       CASE WHEN ds_sit_tot_turno IN ('', '#NULO#', '#NULO', '#NE#', '#NE', '-1') THEN NULL ELSE ds_sit_tot_turno END AS ds_sit_tot_turno
FROM c
