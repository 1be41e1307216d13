WITH h AS (
  SELECT source, legislator_id,
         CASE WHEN length(regexp_replace(cpf, '[^0-9]', '', 'g')) = 11
              THEN sha256('fixture-salt:' || regexp_replace(cpf, '[^0-9]', '', 'g')) END AS cpf_hash
  FROM legislators
)
SELECT source, legislator_id, 'invalid_hash_format' AS code
FROM h WHERE cpf_hash IS NOT NULL AND NOT regexp_matches(cpf_hash, '^[0-9a-f]{64}$')
