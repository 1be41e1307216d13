WITH p AS (SELECT *, row_number() OVER () AS rn FROM registry_partners)
SELECT regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g') AS cnpj_basico,
       regexp_replace(nome_socio, '^\s+|\s+$', '', 'g') AS nome_socio, identificador_socio,
       CASE WHEN length(regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g')) IN (11, 14)
            THEN sha256('fixture-salt:' || regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g')) END AS socio_id_hash,
       qualificacao_socio, data_entrada_sociedade
FROM p
QUALIFY row_number() OVER (PARTITION BY regexp_replace(cnpj_basico, '^\s+|\s+$', '', 'g'),
                                        regexp_replace(nome_socio, '^\s+|\s+$', '', 'g'), identificador_socio
                           ORDER BY rn DESC) = 1
