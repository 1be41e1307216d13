"""Campaign accounts from archives as the election authority delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import new_run_dir
from civiclens.sources.archives import read_zipped_csv

#: For each table, the column that only its files have, and the columns that hold the common fields.
TABLES = {
    "donations": ("VR_RECEITA", {"valor": "vr_receita", "nome": "nm_doador", "documento": "nr_cpf_cnpj_doador", "origem": "ds_origem_receita",
                                 "data": "dt_receita", "descricao": "ds_receita"}),
    "campaign_expenses": ("VR_DESPESA_CONTRATADA", {"valor": "vr_despesa_contratada", "nome": "nm_fornecedor", "documento": "nr_cpf_cnpj_fornecedor",
                                                    "origem": "ds_origem_despesa", "data": "dt_despesa", "descricao": "ds_despesa"}),
}


def campaign_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Donations and campaign expenses from all archives in ``folder``, one row
    for each row delivered. The year is the last four digits of the archive's
    name. Archives that can't be read are listed in ``damaged`` below ``out_dir``."""
    wanted = ["sq_candidato", "ano_eleicao", *dict.fromkeys(c for _, fields in TABLES.values() for c in fields.values())]
    rows, damaged = read_zipped_csv(spark, folder, wanted)
    damaged.write.mode("overwrite").parquet(f"{out_dir or new_run_dir(spark, 'campaign_accounts')}/damaged")
    parts = []
    for table, (mark, fields) in TABLES.items():
        parts.append(rows.filter(F.array_contains("header", mark)).select(
            F.lit(table).alias("tabela"), F.regexp_extract("archive", r"([0-9]{4})[^0-9]*$", 1).try_cast("int").alias("dump_year"),
            "sq_candidato", "ano_eleicao", *[F.col(c).alias(name) for name, c in fields.items()]))
    return parts[0].unionByName(parts[1])
