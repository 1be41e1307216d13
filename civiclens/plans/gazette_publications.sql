-- Publications of the gazette search pages: one row per distinct
-- gazette; the text is the excerpts joined by newlines, else the text URL,
-- else ''. Bodies that do not parse are skipped.
gz_pages AS (
  SELECT CASE WHEN json_valid(body) THEN body END::JSON AS doc
  FROM api_pages WHERE source = 'querido_diario'
),
gz AS (
  SELECT unnest(CASE json_type(doc, '$.gazettes') WHEN 'ARRAY' THEN json_extract(doc, '$.gazettes[*]')
                                                  WHEN 'OBJECT' THEN [json_extract(doc, '$.gazettes')]
                                                  ELSE [] END) AS g
  FROM gz_pages WHERE doc IS NOT NULL
),
pubs AS (
  SELECT DISTINCT
    try_strptime(json_extract_string(g, '$.date'), '%Y-%m-%d')::DATE AS data_publicacao,
    json_extract_string(g, '$.edition') AS edicao_dou,
    json_extract_string(g, '$.section') AS secao_dou,
    json_extract_string(g, '$.url') AS url_fonte,
    CASE WHEN json_type(g, '$.excerpts') = 'ARRAY' AND json_array_length(g, '$.excerpts') > 0
         THEN array_to_string(json_extract_string(g, '$.excerpts[*]'), chr(10))
         ELSE coalesce(json_extract_string(g, '$.txt_url'), '') END AS texto
  FROM gz
)
