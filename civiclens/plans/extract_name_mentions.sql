-- A mention is a run of two or more capitalised words joined by single
-- spaces, with de/da/do/dos/das/e allowed between words; it may not start
-- inside a word. Distinct per publication, in first-seen order.
WITH {gazette_publications},
numbered AS (SELECT row_number() OVER () AS pid, * FROM pubs),
found AS (
  SELECT pid, regexp_extract_all(texto,
    '(?:^|[^\p{L}])(\p{Lu}\p{L}+(?: (?:(?:de|da|do|dos|das|e) )*\p{Lu}\p{L}+)+)', 1) AS ms
  FROM numbered
),
each_one AS (SELECT pid, unnest(ms) AS name, generate_subscripts(ms, 1) AS i FROM found),
firsts AS (SELECT pid, name, min(i) AS i FROM each_one GROUP BY pid, name),
lists AS (SELECT pid, list(name ORDER BY i) AS names FROM firsts GROUP BY pid)
SELECT n.url_fonte, n.data_publicacao, coalesce(l.names, []) AS entidades_mencionadas
FROM numbered n LEFT JOIN lists l USING (pid)
