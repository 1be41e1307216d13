-- One edge per litigant hash and lawsuit; role and name of the last row
-- in page order (page, hit, litigant position).
WITH {lawsuit_hits},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cpf_cnpj_hash, processo_numero_cnj
                               ORDER BY page_id DESC, hit DESC, pos DESC) AS rk
  FROM valid_litigants
)
SELECT cpf_cnpj_hash, processo_numero_cnj, tipo_parte, nome, id_kind FROM ranked WHERE rk = 1
