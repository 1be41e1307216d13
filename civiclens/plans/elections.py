"""Election-dump jobs: federal candidates, their declared assets and
campaign receipts, conformed records, graph edges and per-candidate totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only
from civiclens.operators import elections as EL
from civiclens.operators.merge import last_per_key
from civiclens.session import new_run_dir
from civiclens.settings import salt_of
from civiclens.sources.tables import SEQ, read_table

SUM_MONEY = "decimal(28,2)"


def _candidates(spark, tables_dir):
    return EL.ingest_candidates(read_table(spark, tables_dir, "candidates", with_seq=True))


def _sets(spark, tables_dir):
    return EL.candidate_sets(_candidates(spark, tables_dir))


def _assets(spark, tables_dir, sets=None):
    return EL.ingest_assets(read_table(spark, tables_dir, "assets", with_seq=True), sets if sets is not None else _sets(spark, tables_dir))


def _donations(spark, tables_dir):
    return EL.ingest_donations(read_table(spark, tables_dir, "donations", with_seq=True),
                               _sets(spark, tables_dir))


def ingest_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _candidates(spark, tables_dir).drop(SEQ, "dump_year")


def restrict_to_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset rows (unchanged) of each dump year's federal candidates."""
    return EL.restrict_to_candidates(read_table(spark, tables_dir, "assets"), _sets(spark, tables_dir))


def ingest_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assets(spark, tables_dir).drop(SEQ)


def ingest_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _donations(spark, tables_dir).drop(SEQ)


def ingest_campaign_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign expenses of each dump year's federal candidates."""
    return EL.ingest_campaign_expenses(read_table(spark, tables_dir, "campaign_expenses"), _sets(spark, tables_dir))


def conform_candidates(spark: SparkSession, tables_dir: str, salt: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Officials from candidates; party rows and errors are written beside."""
    officials, parties, errors = EL.conform_candidates(_candidates(spark, tables_dir), salt_of(spark, salt))
    root = out_dir or new_run_dir(spark, "candidates")
    parties.write.mode("overwrite").parquet(f"{root}/partidos")
    errors.write.mode("overwrite").parquet(f"{root}/quarantine")
    return officials


def conform_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EL.conform_assets(_assets(spark, tables_dir)).drop(SEQ)


def _conformed_donations(spark, tables_dir, salt=None):
    return EL.conform_donations(_donations(spark, tables_dir), salt_of(spark, salt))


def conform_donations(spark: SparkSession, tables_dir: str, salt: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Stored donations; donor person rows are written as a side output."""
    donations, persons = _conformed_donations(spark, tables_dir, salt)
    persons.write.mode("overwrite").parquet(out_dir or new_run_dir(spark, "donor_persons"))
    return donations.drop(SEQ, "_cpf_id")


def official_totals(spark: SparkSession, tables_dir: str, salt: str | None = None) -> DataFrame:
    """Declared wealth, donation total and distinct donors per candidate
    and election year. Each fact table is aggregated before the join, so
    the join sees one row per key and side."""
    assets = EL.conform_assets(_assets(spark, tables_dir))
    donations, _ = _conformed_donations(spark, tables_dir, salt)
    w = (assets.groupBy(F.col("mandatario_id_externo").alias("sq_candidato"), "ano_eleicao")
         .agg(F.sum("valor_declarado").cast(SUM_MONEY).alias("wealth"), F.count(F.lit(1)).alias("n_assets")))
    d = (donations.groupBy(F.col("mandatario_id_externo").alias("sq_candidato"),
                           F.col("eleicao_ano").alias("ano_eleicao"))
         .agg(F.sum("valor").cast(SUM_MONEY).alias("donations"),
              F.count_distinct("doador_cpf_cnpj_hash").alias("n_donors")))
    j = w.join(d, ["sq_candidato", "ano_eleicao"], "full_outer")
    zero = F.lit(0).cast(SUM_MONEY)
    return j.select("sq_candidato", "ano_eleicao", F.coalesce("wealth", zero).alias("wealth"),
                    F.coalesce("n_assets", F.lit(0)).cast("bigint").alias("n_assets"),
                    F.coalesce("donations", zero).alias("donations"),
                    F.coalesce("n_donors", F.lit(0)).cast("bigint").alias("n_donors"))


def wealth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared wealth per candidate and election year. No source table
    holds salaries, so the cumulative salary stays null."""
    a = EL.conform_assets(_assets(spark, tables_dir))
    return (a.groupBy("mandatario_id_externo", "ano_eleicao")
            .agg(F.sum("valor_declarado").cast(SUM_MONEY).alias("valor_declarado"))
            .withColumn("salario_acumulado", F.lit(None).cast(SUM_MONEY)))


def asset_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset nodes keyed official_type_year; of two items with one key the
    last in table order gives value and description. Each node is one
    DECLAROU edge from its official."""
    a = EL.conform_assets(_assets(spark, tables_dir))
    keyed = a.withColumn("asset_key", F.concat_ws("_", "mandatario_id_externo", "tipo",
                                                  F.col("ano_eleicao").cast("string")))
    last = last_per_key(keyed, ["asset_key"], F.col(SEQ), drop=[SEQ])
    return last.select("asset_key", "mandatario_id_externo", "tipo", "ano_eleicao", "valor_declarado",
                       "descricao")


def donation_edges(spark: SparkSession, tables_dir: str, salt: str | None = None,
                   report_dir: str | None = None) -> DataFrame:
    """RECEBEU_DOACAO edges from candidate to natural-person donor: the last
    donation's value, the total and the count per pair. Hashed donors that
    are not natural persons are counted as skipped in a side report."""
    donations, _ = _conformed_donations(spark, tables_dir, salt)
    hashed = donations.filter(F.col("doador_cpf_cnpj_hash").isNotNull())
    pf = hashed.filter((F.col("origem") == "PF") & F.col("_cpf_id"))
    skipped = hashed.filter(~((F.col("origem") == "PF") & F.col("_cpf_id")))
    (skipped.agg(F.count(F.lit(1)).alias("skipped_donations"),
                 F.count_distinct("doador_cpf_cnpj_hash").alias("skipped_donors"))
     .write.mode("overwrite").parquet(report_dir or new_run_dir(spark, "donation_edges_skipped")))
    return (pf.groupBy("mandatario_id_externo", "doador_cpf_cnpj_hash")
            .agg(F.max_by("valor", F.col(SEQ)).alias("valor"),
                 F.sum("valor").cast(SUM_MONEY).alias("total"), F.count(F.lit(1)).alias("n")))


def relative_donations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donations by officials' relatives, per official and candidate.

    Relatives are reduced to distinct (official, CPF digits) first, so a
    relative listed twice counts once; the kin table is then joined to the
    donations on the donor's digits.
    """
    kin = (read_table(spark, tables_dir, "relatives")
           .select("official_source", "official_id", digits_only("relative_cpf").alias("_cpf"))
           .filter(F.length("_cpf") == 11).distinct())
    d = _donations(spark, tables_dir).withColumn("_cpf", digits_only("cpf_cnpj_doador"))
    j = d.join(kin, "_cpf")
    return (j.groupBy("official_source", "official_id", "sq_candidato", "ano_eleicao")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("valor").cast(SUM_MONEY).alias("valor")))


def election_dump_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole election-dump job: clean the candidate, asset and donation
    dump rows, keep the facts of each year's federal candidates and land
    them as typed records partitioned by record type. Returns the counts
    per record type as landed."""
    root = out_dir or new_run_dir(spark, "election_dump")
    cands = _candidates(spark, tables_dir)
    sets = EL.candidate_sets(cands)
    assets = EL.ingest_assets(read_table(spark, tables_dir, "assets", with_seq=True), sets)
    donations = EL.ingest_donations(read_table(spark, tables_dir, "donations", with_seq=True), sets)
    for name, df in (("candidato", cands), ("bem_declarado", assets), ("doacao", donations)):
        df.drop(SEQ).write.mode("overwrite").parquet(f"{root}/{name}")
    out = None
    for name in ("candidato", "bem_declarado", "doacao"):
        c = spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("record_type"), "rows")
        out = c if out is None else out.unionByName(c)
    return out
