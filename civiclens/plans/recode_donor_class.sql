SELECT ds_origem_receita,
       CASE WHEN contains(lower(ds_origem_receita), 'fisic') OR contains(lower(ds_origem_receita), 'físic') THEN 'PF'
            WHEN contains(lower(ds_origem_receita), 'jurid') OR contains(lower(ds_origem_receita), 'juríd') THEN 'PJ'
            WHEN contains(lower(ds_origem_receita), 'partido') THEN 'Partido'
            WHEN contains(lower(ds_origem_receita), 'candidato') THEN 'Candidato' END AS tipo_doador,
       count(*) AS n
FROM donations GROUP BY ds_origem_receita
