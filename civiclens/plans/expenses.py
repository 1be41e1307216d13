"""Office-expense jobs: duplicate removal, amount parsing and the anomaly
tests per official (chamber and senate share one table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import hash_id
from civiclens.functions.text import strip_ws
from civiclens.operators import anomalies as A
from civiclens.operators.findings import expense_findings
from civiclens.operators.quality import dedup_first as dedup
from civiclens.operators.quality import reasons
from civiclens.operators.ranking import top_k
from civiclens.plans.elections import ingest_campaign_expenses
from civiclens.plans.officials import link_officials
from civiclens.plans.quality import expense_contract_checks
from civiclens.session import cut_lineage, new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.snapshots import SnapshotStore
from civiclens.sources.tables import read_table, store_partitioned

GROUP = ["source", "legislator_id"]
AMOUNT = "amount"

DEDUP_COLUMNS = ["legislator_id", "source", "run_date", "ano", "mes", "tipo_despesa", "valor_liquido",
                 "cnpj_cpf_fornecedor", "nome_fornecedor", "numero_documento", "dup_count"]


def expenses_kept(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Expense rows with exact repeats removed. Identity is the whole row,
    ``run_date`` included, so equal rows of different crawl runs both stay."""
    return dedup(read_table(spark, tables_dir, "expenses"))


def parsed_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated expenses with ``amount``, the net value parsed in the
    ``auto`` dialect; rows whose amount does not parse are left out."""
    kept, _ = expenses_kept(spark, tables_dir)
    return (kept.withColumn(AMOUNT, parse_number("valor_liquido", "auto"))
            .filter(F.col(AMOUNT).isNotNull()))


def expense_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.expense_profile(parsed_expenses(spark, tables_dir), GROUP, "cnpj_cpf_fornecedor", AMOUNT)


def dedup_first(spark: SparkSession, tables_dir: str, side_output: str | None = None) -> DataFrame:
    """Kept expense rows with their ``dup_count``; the repeated rows, each
    once with its number of dropped copies, are written as a side output."""
    kept, dups = expenses_kept(spark, tables_dir)
    out = side_output or new_run_dir(spark, "expense_duplicates")
    dups.write.mode("overwrite").parquet(out)
    return kept.select(*DEDUP_COLUMNS)


def benford_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.benford_from_profile(expense_profile(spark, tables_dir), GROUP)


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.concentration_from_profile(expense_profile(spark, tables_dir), GROUP)


def round_value_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.round_share_from_profile(expense_profile(spark, tables_dir), GROUP)


def expense_totals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_totals(parsed_expenses(spark, tables_dir), GROUP, AMOUNT)


def top_suppliers_by_type(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return A.top_suppliers_by_type(parsed_expenses(spark, tables_dir), "tipo_despesa",
                                   "cnpj_cpf_fornecedor", AMOUNT, k)


def findings_of(profile: DataFrame) -> DataFrame:
    return expense_findings(A.benford_from_profile(profile, GROUP),
                            A.concentration_from_profile(profile, GROUP),
                            A.round_share_from_profile(profile, GROUP), GROUP)


def expense_findings_job(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Run the three tests per official and store their findings.

    Findings are written under ``out_dir/as_of=<date>`` with that partition
    replaced, so a re-run for the same date replaces rather than adds. The
    date is a parameter; without one it is the latest crawl date in the
    data, never the clock. The profile is written once and read back, so
    the three tests do not repeat the scan and the duplicate removal.
    """
    run_dir = out_dir or new_run_dir(spark, "expense_findings")
    profile_path = f"{run_dir}/_profile"
    expense_profile(spark, tables_dir).write.mode("overwrite").parquet(profile_path)
    profile = spark.read.parquet(profile_path)
    if as_of is None:
        as_of = read_table(spark, tables_dir, "expenses").agg(F.max("run_date")).first()[0]
    findings = findings_of(profile).withColumn("as_of", F.lit(as_of).cast("date"))
    stored = store_partitioned(findings, f"{run_dir}/findings", "as_of", keep_others=True).filter(F.col("as_of") == F.lit(as_of).cast("date"))
    return stored.select(*GROUP, "tipo", "metrica", "score_impacto", "descricao_neutra", "fontes")


def ranked_findings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Findings per official ranked by impact (descending), then kind."""
    f = findings_of(cut_lineage(expense_profile(spark, tables_dir), "expense_profile"))
    ranked = top_k(f, GROUP, [F.col("score_impacto").desc(), F.col("tipo")], n)
    return ranked.select(*GROUP, F.col("rank").cast("int").alias("rank"), "tipo", "score_impacto")


def shared_suppliers(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Suppliers paid from an official's office allowance and by the same
    person's election campaigns, with both sides' counts and totals."""
    s = salt_of(spark, salt)
    people = cut_lineage(link_officials(spark, tables_dir, s).select("source", "id_externo", "person_id"), "person_records")

    def paid(rows: DataFrame, source, record, supplier: str, amount) -> DataFrame:
        rows = rows.select(source.alias("source"), record.cast("string").alias("id_externo"), hash_id(supplier, s, "cpf_or_cnpj").alias("fornecedor_hash"), amount.alias("v"))
        return (rows.filter("fornecedor_hash is not null and v is not null").groupBy("source", "id_externo", "fornecedor_hash")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("v")))

    def totals(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.groupBy("person_id", "fornecedor_hash", *keys).agg(F.sum("n").alias(f"n_{name}"), F.sum("v").cast("decimal(28,2)").alias(f"total_{name}"))

    kept, _ = expenses_kept(spark, tables_dir)
    office = paid(kept, F.col("source"), F.col("legislator_id"), "cnpj_cpf_fornecedor", parse_number("valor_liquido", "auto"))
    campaign = paid(ingest_campaign_expenses(spark, tables_dir), F.lit("tse"), F.col("sq_candidato"), "cnpj_cpf_fornecedor", F.col("valor"))
    campaign = totals(campaign.join(people, ["source", "id_externo"]), "campanha")
    # The campaigns' suppliers go to every record of their person, so office payments meet them where they were summed and aren't shuffled again.
    both = office.join(campaign.join(people, "person_id"), ["source", "id_externo", "fornecedor_hash"])
    return (totals(both, "gabinete", "n_campanha", "total_campanha")
            .select("person_id", "fornecedor_hash", "n_gabinete", "total_gabinete", "n_campanha", "total_campanha"))


def expense_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None, salt: str | None = None) -> DataFrame:
    """Whole expense job of both houses: drop repeats, reject rows that break
    the expense record type, hash supplier ids and publish the rest as the next
    version below ``store_root``.

    A senate amount may be missing or unreadable and counts as 0, since that
    source leaves it out for nil expenses. Repeats, rejected rows (without
    supplier ids) and counts per house are stored beside, under the same version.
    """
    root = store_root or new_run_dir(spark, "expense_refresh")
    store = SnapshotStore(spark, f"{root}/despesas")
    version = f"v={(store.versions() or [0])[-1] + 1:06d}"
    kept, _ = expenses_kept(spark, tables_dir)
    senate = F.col("source") == "senado"
    checked = cut_lineage(kept.withColumn("reason", reasons(*expense_contract_checks(kept, amount_needed=~senate))), "checked_expenses")
    hashed = hash_id("cnpj_cpf_fornecedor", salt_of(spark, salt), "cpf_or_cnpj")
    # All reports come from one pass: repeated and rejected expenses stay as they are, the others become one row per house with their number.
    listed = F.col("reason").isNotNull() | (F.col("dup_count") > 0)
    reported = checked.select(*[c if c == "source" else F.when(listed, F.col(c)).alias(c) for c in checked.columns])
    reported = cut_lineage(reported.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("expenses")), "reported_expenses")
    (reported.filter("dup_count > 0").withColumn("fornecedor_hash", hashed).drop("cnpj_cpf_fornecedor", "reason", "expenses")
     .write.mode("overwrite").parquet(f"{root}/repetidas/{version}"))
    (reported.filter("reason is not null").select("source", "legislator_id", "run_date", "ano", "mes", "tipo_despesa", "reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine/{version}"))
    (reported.groupBy("source").agg(F.sum(F.when(F.col("reason").isNull(), F.col("expenses")).otherwise(0)).alias("validas"),
                                    F.sum(F.coalesce("dup_count", F.lit(0))).alias("repetidas"), F.count_if(F.col("reason").isNotNull()).alias("rejeitadas"))
     .write.mode("overwrite").parquet(f"{root}/contagens/{version}"))
    delivered = lambda c: F.when(strip_ws(c) != "", F.col(c))
    amount = parse_number("valor_liquido", "auto")
    return store.publish(checked.filter("reason is null").select(
        "source", F.col("legislator_id").cast("string").alias("id_externo"), "run_date", "ano", "mes", delivered("tipo_despesa").alias("tipo_despesa"),
        F.when(senate, F.coalesce(amount, F.lit(0))).otherwise(amount).cast("decimal(18,2)").alias("valor"),
        delivered("nome_fornecedor").alias("fornecedor_nome"), hashed.alias("fornecedor_hash"), delivered("numero_documento").alias("numero_documento")))
