WITH {roster_latest},
q AS (SELECT unnest(['maria', 'jose da', 'sergio', 'ana', 'ines brandao', '']) AS query),
qt AS (
  SELECT query, list_distinct(list_filter(string_split_regex(
           strip_accents(upper(regexp_replace(query, '^\s+|\s+$', '', 'g'))), '\s+'), lambda t: t <> '')) AS toks
  FROM q
),
p AS (
  SELECT source, id_externo,
         list_concat(coalesce(string_split_regex(strip_accents(upper(regexp_replace(nome, '^\s+|\s+$', '', 'g'))), '\s+'), []),
                     coalesce(string_split_regex(strip_accents(upper(regexp_replace(nome_civil, '^\s+|\s+$', '', 'g'))), '\s+'), [])) AS words
  FROM latest
)
SELECT query, source, id_externo
FROM qt CROSS JOIN p
WHERE len(toks) > 0
  AND list_aggregate(list_transform(toks, lambda t: len(list_filter(words, lambda w: w <> '' AND starts_with(w, t))) > 0), 'bool_and')
