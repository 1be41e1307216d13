-- Hits of the court search pages whose body parses, with the lawsuit
-- fields; a class, status or subject that is an object gives its 'nome'.
-- Litigants keep a non-empty name; their document is a string, the first
-- element of a list or an object's 'numero'; their pole gives the role.
ls_pages AS (
  SELECT page_id, CASE WHEN json_valid(body) THEN body END::JSON AS doc
  FROM api_pages WHERE source = 'cnj'
),
ls_hits AS (
  SELECT page_id, unnest(hs) AS h, generate_subscripts(hs, 1) - 1 AS hit
  FROM (SELECT page_id,
               CASE json_type(doc, '$.hits.hits') WHEN 'ARRAY' THEN json_extract(doc, '$.hits.hits[*]')
                                                  WHEN 'OBJECT' THEN [json_extract(doc, '$.hits.hits')]
                                                  ELSE [] END AS hs
        FROM ls_pages WHERE doc IS NOT NULL)
),
ls_src AS (
  SELECT page_id, hit, json_extract(h, '$._source') AS s
  FROM ls_hits WHERE json_type(h) = 'OBJECT'
),
hits AS (
  SELECT page_id, hit,
    json_extract_string(s, '$.numeroProcesso') AS numero_cnj,
    CASE WHEN json_type(s, '$.classe') = 'OBJECT' THEN json_extract_string(s, '$.classe.nome')
         WHEN json_type(s, '$.classe') NOT IN ('ARRAY', 'NULL') THEN json_extract_string(s, '$.classe') END AS classe,
    list_transform(CASE json_type(s, '$.assuntos') WHEN 'ARRAY' THEN json_extract(s, '$.assuntos[*]')
                                                   WHEN 'OBJECT' THEN [json_extract(s, '$.assuntos')]
                                                   ELSE [] END,
                   lambda a: CASE WHEN json_type(a) = 'OBJECT' THEN json_extract_string(a, '$.nome')
                             WHEN json_type(a) NOT IN ('ARRAY', 'NULL') THEN json_extract_string(a, '$') END) AS assuntos,
    upper(json_extract_string(s, '$.tribunal')) AS tribunal,
    json_extract_string(s, '$.orgaoJulgador.nome') AS vara,
    try_strptime(split_part(json_extract_string(s, '$.dataAjuizamento'), 'T', 1), '%Y-%m-%d')::DATE AS data_ajuizamento,
    CASE WHEN json_type(s, '$.situacao') = 'OBJECT' THEN json_extract_string(s, '$.situacao.nome')
         WHEN json_type(s, '$.situacao') NOT IN ('ARRAY', 'NULL') THEN json_extract_string(s, '$.situacao') END AS situacao,
    TRY_CAST(json_extract_string(s, '$.valorCausa') AS DECIMAL(18,2)) AS valor_causa,
    list_filter(
      list_transform(CASE json_type(s, '$.partes') WHEN 'ARRAY' THEN json_extract(s, '$.partes[*]')
                                                   WHEN 'OBJECT' THEN [json_extract(s, '$.partes')]
                                                   ELSE [] END,
        lambda p: struct_pack(
          nome := json_extract_string(p, '$.nome'),
          cpf_cnpj := CASE json_type(p, '$.documento')
                        WHEN 'VARCHAR' THEN json_extract_string(p, '$.documento')
                        WHEN 'ARRAY' THEN json_extract_string(p, '$.documento[0]')
                        WHEN 'OBJECT' THEN json_extract_string(p, '$.documento.numero') END,
          tipo := CASE WHEN upper(regexp_replace(json_extract_string(p, '$.polo'), '^\s+|\s+$', '', 'g')) IN ('AT', 'PA', 'RQ') THEN 'Autor'
                       WHEN upper(regexp_replace(json_extract_string(p, '$.polo'), '^\s+|\s+$', '', 'g')) IN ('RE', 'RD') THEN 'Reu'
                       ELSE 'Terceiro' END)),
      lambda x: x.nome IS NOT NULL AND trim(x.nome) <> '') AS partes
  FROM ls_src
  WHERE json_extract_string(s, '$.numeroProcesso') IS NOT NULL AND json_extract_string(s, '$.numeroProcesso') <> ''
),
litigants AS (
  SELECT page_id, hit, numero_cnj, unnest(partes) AS p, generate_subscripts(partes, 1) AS pos FROM hits
),
hashed AS (
  SELECT page_id, hit, pos, numero_cnj AS processo_numero_cnj, p.nome AS nome,
         regexp_replace(p.cpf_cnpj, '[^0-9]', '', 'g') AS digits, p.tipo AS tipo_parte
  FROM litigants
),
valid_litigants AS (
  SELECT page_id, hit, pos, processo_numero_cnj, nome, sha256('fixture-salt:' || digits) AS cpf_cnpj_hash,
         CASE WHEN length(digits) = 11 THEN 'cpf' ELSE 'cnpj' END AS id_kind, tipo_parte
  FROM hashed WHERE length(digits) IN (11, 14)
)
