"""Party membership over time and how it shows in votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.functions.text import null_if_blank
from civiclens.operators.votes import conform_votes
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

OFFICIAL = ["source", "legislator_id"]


def party_periods(roster: DataFrame) -> DataFrame:
    """Periods of one party per official, from roster rows of several runs. A run
    that lacks the official doesn't end a period."""
    runs = roster.groupBy(*OFFICIAL, "run_date").agg(F.min(null_if_blank("sigla_partido")).alias("partido_sigla")).filter("partido_sigla is not null")
    in_order = Window.partitionBy(*OFFICIAL).orderBy("run_date")  # as many rows as there are runs
    changed = F.coalesce(F.col("partido_sigla") != F.lag("partido_sigla").over(in_order), F.lit(True))
    firsts = runs.withColumn("_changed", changed).filter("_changed")
    return firsts.select(*OFFICIAL, "partido_sigla", F.col("run_date").alias("data_filiacao"), F.lead("run_date").over(in_order).alias("data_desfiliacao"))


def party_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Party membership periods of every official, by the crawls that first showed them."""
    return party_periods(read_table(spark, tables_dir, "legislators"))


def party_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each official voted Sim or Não with the majority of the party
    they belonged to on the day. A tied party has no line. Before an official's
    first known period, that period's party counts."""
    accepted, _ = conform_votes(read_table(spark, tables_dir, "votes"))
    first = Window.partitionBy(*OFFICIAL).orderBy("data_filiacao")
    periods = party_history(spark, tables_dir).select(
        "source", F.col("legislator_id").cast("string").alias("mandatario_id_externo"), "partido_sigla",
        F.when(F.row_number().over(first) > 1, F.col("data_filiacao")).alias("_from"), F.col("data_desfiliacao").alias("_to"))
    day = F.to_date("data")
    during = (F.col("_from").isNull() | (day >= F.col("_from"))) & (F.col("_to").isNull() | (day < F.col("_to")))
    votes = accepted.filter(F.col("voto").isin("Sim", "Não")).join(periods, ["source", "mandatario_id_externo"]).filter(during)
    votes = cut_lineage(votes.select("source", "mandatario_id_externo", "votacao_id_externo", "data", "voto", "partido_sigla"), "party_votes")
    ballot = ["source", "votacao_id_externo", "data", "partido_sigla"]
    lines = votes.groupBy(*ballot).agg(F.sum(F.when(F.col("voto") == "Sim", 1).otherwise(-1)).alias("_lead")).filter("_lead <> 0")
    with_line = votes.join(lines, ballot).withColumn("_loyal", (F.col("voto") == F.when(F.col("_lead") > 0, "Sim").otherwise("Não")).cast("int"))
    per = with_line.groupBy("source", "mandatario_id_externo").agg(F.count(F.lit(1)).alias("n_votos"), F.sum("_loyal").alias("n_com_partido"))
    return per.withColumn("pct_com_partido", 100.0 * F.col("n_com_partido") / F.col("n_votos"))
