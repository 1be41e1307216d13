"""Validation jobs: record contracts, field rules, privacy scans and
dry-run counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.dates import parse_iso_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import hash_id
from civiclens.functions.text import null_if_blank, strip_ws
from civiclens.operators import quality as Q
from civiclens.session import new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.tables import read_table

UF_TOO_LONG = "uf length > 2"


def uf_too_long(c="sigla_uf"):
    return F.coalesce(F.length(strip_ws(c)) > 2, F.lit(False))


def expense_contract_checks(e: DataFrame, amount_needed: Column | None = None) -> list:
    """Failed rules of the expense record type; rows outside ``amount_needed`` may lack a readable amount."""
    required = None
    for c in ("legislator_id", "ano", "mes", "tipo_despesa"):
        b = F.col(c).isNull()
        required = b if required is None else required | b
    no_amount = parse_number("valor_liquido", "auto").isNull()
    required = required | (no_amount if amount_needed is None else no_amount & amount_needed)
    mes_bad = F.coalesce(~F.col("mes").between(1, 12), F.lit(False))
    url_bad = F.col("url_documento").isNotNull() & ~F.col("url_documento").rlike(Q.HTTP_URL)
    return [(required, "required"), (mes_bad, "mes"), (url_bad, "url")]


def enforce_expense_contract(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Validate expense records against the declared expense record type.

    One row per record with ``valid`` and the failed rules in order. The
    failed records are written to ``quarantine``, by default a new folder of
    the run, as a locator (source, legislator, run, position) and reason,
    never their ids.
    """
    e = read_table(spark, tables_dir, "expenses", with_seq=True)
    reason = Q.reasons(*expense_contract_checks(e))
    out = e.select("legislator_id", "source", "run_date", "_seq", reason.alias("reason"))
    out = out.withColumn("valid", F.col("reason").isNull())
    (out.filter(~F.col("valid"))
     .select("source", "legislator_id", "run_date", F.col("_seq.row").alias("row"), "reason")
     .write.mode("overwrite").parquet(quarantine or new_run_dir(spark, "expense_quarantine")))
    return out.select("legislator_id", "source", "run_date", "valid", "reason")


def check_field_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    leg = read_table(spark, tables_dir, "legislators")
    reason = Q.reasons((uf_too_long(), UF_TOO_LONG))
    return leg.select("source", "legislator_id", "run_date", "sigla_uf",
                      reason.isNull().alias("valid"), reason.alias("reason"))


def check_hash_format(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    leg = read_table(spark, tables_dir, "legislators")
    hashed = leg.select("source", "legislator_id", hash_id("cpf", salt_of(spark, salt), "cpf").alias("cpf_hash"))
    return Q.bad_hash_rows(hashed, ["source", "legislator_id"])


PII_TABLES = ["legislators", "expenses", "donations", "registry_partners"]


def raw_pii_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for t in PII_TABLES:
        r = Q.scan_raw_pii(read_table(spark, tables_dir, t), t)
        out = r if out is None else out.unionByName(r)
    return out


def conformed_for_gate(spark: SparkSession, tables_dir: str, salt: str) -> dict[str, DataFrame]:
    """Officials and expenses as the conformed layer stores them: raw ids
    replaced by their hashes."""
    leg = read_table(spark, tables_dir, "legislators")
    exp = read_table(spark, tables_dir, "expenses")
    return {
        "mandatarios": leg.select("source", F.col("legislator_id").cast("string").alias("id_externo"),
                                  "nome", "sigla_uf", hash_id("cpf", salt, "cpf").alias("cpf_hash")),
        "despesas": exp.select("source", "legislator_id", "ano", "mes", "tipo_despesa", "valor_liquido",
                               hash_id("cnpj_cpf_fornecedor", salt, "cpf_or_cnpj")
                               .alias("fornecedor_cpf_cnpj_hash"), "nome_fornecedor"),
        "despesas_sem_hash": exp.select("source", "legislator_id", "cnpj_cpf_fornecedor"),
    }


def privacy_gate(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Gate the conformed officials and expenses before they are stored.

    A table is emptied when any of its rows still holds a raw CPF or CNPJ
    or a malformed hash. The expense table with raw supplier ids is gated
    as the control case. Returns per table the input and output row counts.
    """
    tables = conformed_for_gate(spark, tables_dir, salt_of(spark, salt))
    gated, report = Q.privacy_gate(tables)
    counts = None
    for name, df in tables.items():
        out_rows = gated[name].select(F.count(F.lit(1))).scalar()
        c = (df.agg(F.count(F.lit(1)).alias("input_rows"))
             .select(F.lit(name).alias("table_name"), "input_rows", out_rows.alias("output_rows")))
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(report, "table_name")


def contract_signing_date(c: DataFrame = None):
    """The signing date, else the start of validity; only ISO text counts."""
    chosen = F.coalesce(null_if_blank("data_assinatura"), null_if_blank("data_inicio_vigencia"))
    return chosen, parse_iso_date(chosen)


RUN_COUNT_RULES = {
    "legislators": lambda: uf_too_long(),
    "expenses": lambda: parse_number("valor_liquido", "auto").isNull(),
    "votes": lambda: F.col("voto").isNull(),
    "contracts": lambda: contract_signing_date()[1].isNull(),
}


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: rows read, valid, duplicate and invalid per source table,
    writing nothing. A duplicate equals an earlier row of the same crawl
    run in every column; invalid rows are counted among the rest."""
    out = None
    for table, rule in RUN_COUNT_RULES.items():
        df = read_table(spark, tables_dir, table)
        cols = df.columns
        grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        c = grouped.agg(F.sum("_n").alias("read"), F.sum(F.col("_n") - 1).alias("duplicate"),
                        F.count_if(rule()).alias("invalid"))
        c = c.select(F.lit(table).alias("table_name"), F.col("read").cast("bigint"),
                     (F.col("read") - F.col("duplicate") - F.col("invalid")).cast("bigint").alias("valid"),
                     F.col("duplicate").cast("bigint"), F.col("invalid").cast("bigint"))
        out = c if out is None else out.unionByName(c)
    return out


def enforce_record_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source table with a declared record type, validated against
    it: rows per table and outcome (``valid`` or the failed rules)."""
    from civiclens.operators.record_contracts import CONTRACTS, enforce_contract
    out = None
    for name, fields in CONTRACTS.items():
        table, _, source = name.partition("/")
        df = read_table(spark, tables_dir, table)
        if source:
            df = df.filter(F.col("source") == source)
        valid, errors = enforce_contract(df, fields)
        counts = (valid.select(F.lit("valid").alias("outcome"))
                  .unionByName(errors.select(F.col("reason").alias("outcome")))
                  .groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("record_type"), "outcome", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out
