WITH {federal_candidates},
f AS (SELECT * FROM fc QUALIFY row_number() OVER (PARTITION BY sq_candidato ORDER BY rn) = 1)
SELECT 'tse' AS source, sq_candidato AS id_externo, nome,
       CASE cargo WHEN 'DEPUTADO FEDERAL' THEN 'Deputado Federal' ELSE 'Senador' END AS cargo,
       sigla_uf AS uf, sigla_partido AS partido_sigla, ano_eleicao,
       sha256('fixture-salt:' || regexp_replace(cpf, '[^0-9]', '', 'g')) AS cpf_hash
FROM f
WHERE length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
  AND NOT coalesce(length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2, false)
