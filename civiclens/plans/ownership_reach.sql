-- Companies reached from officials and their relatives over chains of holdings that repeat no company.
WITH RECURSIVE {ingested_partners},
{roster_latest},
{current_contracts},
held AS (
  SELECT DISTINCT CASE WHEN tipo_socio = 1 AND length(d) = 14 THEN left(d, 8) WHEN tipo_socio = 2 AND length(d) = 11 THEN sha256('fixture-salt:' || d) END AS owner,
         tipo_socio = 1 AS is_company, regexp_replace(cnpj_basico, '[^0-9]', '', 'g') AS company
  FROM (SELECT *, regexp_replace(cpf_cnpj_socio, '[^0-9]', '', 'g') AS d FROM ipt)
),
starts AS (
  SELECT source AS official_source, CAST(id_externo AS BIGINT) AS official_id, true AS own, cpf_hash AS owner FROM latest WHERE cpf_hash IS NOT NULL
  UNION
  SELECT official_source, official_id, false, sha256('fixture-salt:' || regexp_replace(relative_cpf, '[^0-9]', '', 'g'))
  FROM relatives WHERE length(regexp_replace(relative_cpf, '[^0-9]', '', 'g')) = 11
),
chains AS (
  SELECT official_source, official_id, own, company, [company] AS path FROM starts JOIN held USING (owner) WHERE NOT is_company
  UNION ALL
  SELECT official_source, official_id, own, h.company, list_append(path, h.company)
  FROM chains c JOIN held h ON h.is_company AND h.owner = c.company WHERE NOT list_contains(path, h.company)
),
reached AS (
  SELECT official_source, official_id, company AS empresa_cnpj, CAST(min(len(path)) AS INT) AS passos, bool_or(own) AS proprio FROM chains GROUP BY ALL
),
deals AS (SELECT empresa_cnpj, count(*) AS n, sum(valor) AS v FROM cur GROUP BY empresa_cnpj)
SELECT official_source, official_id, empresa_cnpj, passos, proprio, coalesce(n, 0) AS n_contratos, CAST(coalesce(v, 0) AS DECIMAL(28,2)) AS valor
FROM reached LEFT JOIN deals USING (empresa_cnpj)
