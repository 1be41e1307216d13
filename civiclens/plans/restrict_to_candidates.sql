WITH {federal_candidates}
SELECT sq_candidato, dump_year, ano_eleicao, ds_tipo_bem_candidato, ds_bem_candidato, vr_bem_candidato
FROM assets
WHERE regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g') IS NOT NULL
  AND ((dump_year, regexp_replace(sq_candidato, '^\s+|\s+$', '', 'g')) IN (SELECT (y, sq) FROM sets)
       OR dump_year NOT IN (SELECT y FROM set_years))
