-- Share of an official's votes that follow the majority of their party on the day.
WITH {party_terms}, {accepted_votes},
mine AS (
  SELECT av.source, av.mandatario_id_externo, av.votacao_id_externo, av.data, av.voto,
         coalesce(
           (SELECT max(t.partido_sigla) FROM terms t WHERE t.source = av.source AND CAST(t.legislator_id AS VARCHAR) = av.mandatario_id_externo
              AND CAST(av.data AS DATE) >= t.data_filiacao AND (t.data_desfiliacao IS NULL OR CAST(av.data AS DATE) < t.data_desfiliacao)),
           (SELECT arg_min(t.partido_sigla, t.data_filiacao) FROM terms t WHERE t.source = av.source AND CAST(t.legislator_id AS VARCHAR) = av.mandatario_id_externo)
         ) AS partido
  FROM av WHERE voto IN ('Sim', 'Não')
),
line AS (
  SELECT source, votacao_id_externo, data, partido,
         count(*) FILTER (voto = 'Sim') AS yes, count(*) FILTER (voto = 'Não') AS no
  FROM mine WHERE partido IS NOT NULL GROUP BY ALL
)
SELECT m.source, m.mandatario_id_externo, count(*) AS n_votos,
       count(*) FILTER ((m.voto = 'Sim') = (l.yes > l.no)) AS n_com_partido,
       100.0 * count(*) FILTER ((m.voto = 'Sim') = (l.yes > l.no)) / count(*) AS pct_com_partido
FROM mine m JOIN line l USING (source, votacao_id_externo, data, partido)
WHERE l.yes <> l.no GROUP BY ALL
