-- Chamber roll calls by vote value, with the bill they name last and its latest landed entry.
WITH {accepted_votes},
tally AS (
  SELECT votacao_id_externo AS id_votacao, data, count(*) FILTER (voto = 'Sim') AS n_sim, count(*) FILTER (voto = 'Não') AS n_nao,
         count(*) FILTER (voto = 'Abstenção') AS n_abstencao, count(*) FILTER (voto = 'Ausente') AS n_ausente,
         count(*) FILTER (voto = 'Obstrução') AS n_obstrucao
  FROM av WHERE source = 'camara' GROUP BY ALL
),
named AS (
  SELECT id_votacao, data, id_proposicao FROM votes WHERE source = 'camara' AND id_proposicao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_votacao, data ORDER BY run_date DESC, id_proposicao DESC) = 1
),
listed AS (
  SELECT fetched_at, page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.dados') END AS found
  FROM portal_pages WHERE endpoint = 'proposicoes'
),
entries AS (
  SELECT fetched_at, page_id, unnest(list) AS e, generate_subscripts(list, 1) AS pos
  FROM (SELECT *, CASE json_type(found) WHEN 'ARRAY' THEN CAST(found AS JSON[]) WHEN 'OBJECT' THEN [found] END AS list FROM listed)
),
bills AS (
  SELECT TRY_CAST(e ->> '$.id' AS BIGINT) AS id_proposicao, regexp_replace(e ->> '$.siglaTipo', '^\s+|\s+$', '', 'g') AS tipo,
         TRY_CAST(e ->> '$.numero' AS INT) AS numero, TRY_CAST(e ->> '$.ano' AS INT) AS ano
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY TRY_CAST(e ->> '$.id' AS BIGINT) ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT id_votacao, data, id_proposicao, tipo, numero, ano, n_sim, n_nao, n_abstencao, n_ausente, n_obstrucao
FROM tally LEFT JOIN named USING (id_votacao, data) LEFT JOIN bills USING (id_proposicao)
