SELECT source, legislator_id, run_date, sigla_uf,
       NOT coalesce(length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2, false) AS valid,
       CASE WHEN coalesce(length(regexp_replace(sigla_uf, '^\s+|\s+$', '', 'g')) > 2, false)
            THEN 'uf length > 2' END AS reason
FROM legislators
