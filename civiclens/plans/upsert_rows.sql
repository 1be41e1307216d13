WITH r AS (SELECT *, row_number() OVER () AS rn FROM contracts),
m AS (SELECT median(run_date) AS md FROM contracts),
st AS (SELECT numero, valor, data_assinatura, cnpj_contratado, run_date FROM r, m WHERE run_date < md
       QUALIFY row_number() OVER (PARTITION BY numero ORDER BY run_date DESC, rn DESC) = 1),
inc AS (SELECT numero, valor, data_assinatura, cnpj_contratado, run_date FROM r, m WHERE NOT (run_date < md)
        QUALIFY row_number() OVER (PARTITION BY numero ORDER BY run_date DESC, rn DESC) = 1)
SELECT coalesce(inc.numero, st.numero) AS numero,
       CASE WHEN inc.numero IS NOT NULL THEN inc.valor ELSE st.valor END AS valor,
       CASE WHEN inc.numero IS NOT NULL THEN inc.data_assinatura ELSE st.data_assinatura END AS data_assinatura,
       CASE WHEN inc.numero IS NOT NULL THEN inc.cnpj_contratado ELSE st.cnpj_contratado END AS cnpj_contratado,
       CASE WHEN inc.numero IS NOT NULL THEN inc.run_date ELSE st.run_date END AS run_date,
       CASE WHEN inc.numero IS NOT NULL AND st.numero IS NOT NULL THEN 'update'
            WHEN inc.numero IS NOT NULL THEN 'insert' ELSE 'keep' END AS action
FROM st FULL OUTER JOIN inc ON st.numero = inc.numero
