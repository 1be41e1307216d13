"""Cleaning jobs: null markers, number and date dialects, name keys,
category codes and id pseudonymisation, each applied to a source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civiclens.functions.categories import company_size, donor_class
from civiclens.functions.dates import parse_br_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import hash_id, id_is_valid
from civiclens.functions.text import clean_sentinel, name_key, strip_ws
from civiclens.settings import salt_of
from civiclens.sources.tables import read_table


def clean_sentinels_df(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the election null markers to every string column but ``keep``."""
    return df.select(*[clean_sentinel(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, StringType) and f.name not in keep else F.col(f.name)
                       for f in df.schema.fields])


def clean_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sentinels_df(read_table(spark, tables_dir, "candidates"))


def normalize_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = read_table(spark, tables_dir, "expenses")
    return e.select("legislator_id", "source", F.col("valor_liquido").alias("raw"),
                    *[parse_number("valor_liquido", d).alias(d) for d in ("strict", "auto", "comma")])


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = read_table(spark, tables_dir, "donations")
    date, ok = parse_br_date("dt_receita")
    return d.select("sq_candidato", strip_ws("dt_receita").alias("raw"),
                    F.when(ok, date).alias("data"), ok.alias("valid"))


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = read_table(spark, tables_dir, "expenses").filter(F.col("nome_fornecedor").isNotNull())
    return (e.groupBy("nome_fornecedor").agg(F.count(F.lit(1)).alias("n"))
            .select("nome_fornecedor", name_key("nome_fornecedor").alias("name_key"), "n"))


def recode_donor_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = read_table(spark, tables_dir, "donations")
    return (d.groupBy("ds_origem_receita").agg(F.count(F.lit(1)).alias("n"))
            .select("ds_origem_receita", donor_class("ds_origem_receita").alias("tipo_doador"), "n"))


def recode_company_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = read_table(spark, tables_dir, "registry_companies")
    return (c.groupBy(strip_ws("porte_empresa").alias("porte_empresa")).agg(F.count(F.lit(1)).alias("n"))
            .select("porte_empresa", company_size("porte_empresa").alias("porte"), "n"))


def pseudonymize_ids(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """One row per distinct raw id with its validity and salted hash."""
    s = salt_of(spark, salt)
    parts = [("legislators", "cpf", "cpf"), ("expenses", "cnpj_cpf_fornecedor", "cpf_or_cnpj")]
    out = None
    for table, col, kind in parts:
        ids = (read_table(spark, tables_dir, table).select(F.col(col).alias("raw"))
               .filter(F.col("raw").isNotNull()).distinct()
               .select(F.lit(kind).alias("kind"), "raw", id_is_valid("raw", kind).alias("valid"),
                       hash_id("raw", s, kind).alias("id_hash")))
        out = ids if out is None else out.unionByName(ids)
    return out
