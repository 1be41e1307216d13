"""Roll-call votes of both houses: validation, conformed vote rows, typed
edges and participation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.functions.text import strip_ws

# Accepted vote values per house, compared after trimming, case-sensitive.
VOTE_VALUES = {
    "camara": ["Sim", "Não", "Abstenção", "Ausente", "Obstrução"],
    "senado": ["Sim", "Não", "Abstenção", "Ausente", "P-NRV", "Votou"],
}
# Senate codes stored under the chamber's names.
SENATE_RECODE = {"P-NRV": "Abstenção"}
# Vote value -> graph edge type; anything else is a plain VOTOU edge.
EDGE_TYPES = {"Sim": "VOTOU_SIM", "Não": "VOTOU_NAO", "Abstenção": "VOTOU_ABSTENCAO",
              "Ausente": "VOTOU_AUSENTE", "Obstrução": "VOTOU_OBSTRUCAO"}
ROLL_CALL = ["source", "id_votacao", "data"]
ORDER_COLUMNS = ["run_date", "page", "pos"]


def vote_order():
    """Position of a vote row: crawl run, then page, then place on the page."""
    return F.struct(*ORDER_COLUMNS)


def _known(v):
    cond = None
    for source, values in VOTE_VALUES.items():
        c = (F.col("source") == source) & v.isin(*values)
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def conform_votes(votes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected_roll_calls)``.

    A roll call (source, id_votacao, data) with any null or unknown vote is
    rejected whole. Accepted roll calls give one row per official, the
    last vote in (run_date, page, pos) order winning; senate 'P-NRV' is
    stored as 'Abstenção'. The rejection is an anti join against the
    distinct bad roll calls, so no roll call is gathered in one place.
    """
    v = votes.withColumn("_v", strip_ws("voto"))
    bad = v.filter(~_known(F.col("_v"))).select(*ROLL_CALL).distinct()
    ok = v.join(bad, ROLL_CALL, "left_anti")
    recoded = F.coalesce(F.create_map(*[F.lit(x) for kv in SENATE_RECODE.items() for x in kv])[F.col("_v")],
                         F.col("_v"))
    rows = (ok.groupBy("source", "legislator_id", "id_votacao", "data")
            .agg(F.max_by(F.col("_v"), vote_order()).alias("_v"), F.max(vote_order()).alias("_order"))
            .withColumn("_v", F.when(F.col("source") == "senado", recoded).otherwise(F.col("_v"))))
    accepted = rows.select(
        "source", F.col("legislator_id").cast("string").alias("mandatario_id_externo"),
        F.col("id_votacao").alias("votacao_id_externo"), F.col("data").cast("timestamp").alias("data"),
        F.col("_v").alias("voto"),
        F.col("id_votacao").alias("votacao_codigo"), "_order")
    return accepted, bad


def roll_call_headers(votes: DataFrame) -> DataFrame:
    """One header per roll call with its description and bill id (the
    last non-null ones in crawl order)."""
    return (votes.groupBy(*ROLL_CALL)
            .agg(F.max_by("descricao", F.when(F.col("descricao").isNotNull(), vote_order())).alias("descricao"),
                 F.max_by("id_proposicao", F.when(F.col("id_proposicao").isNotNull(), vote_order())).alias("id_proposicao"),
                 F.count(F.lit(1)).alias("n_votos"))
            .withColumnRenamed("id_votacao", "id_externo"))


def vote_edges(accepted: DataFrame) -> DataFrame:
    """One typed edge per (source, official, roll-call code); the last vote
    (by roll-call time, then crawl order) gives the type and time."""
    last = (accepted.groupBy("source", "mandatario_id_externo", "votacao_id_externo")
            .agg(F.max_by(F.struct("voto", "data"), F.struct("data", "_order")).alias("_l")))
    return last.select("source", "mandatario_id_externo", "votacao_id_externo",
                       F.coalesce(F.create_map(*[F.lit(x) for kv in EDGE_TYPES.items() for x in kv])[F.col("_l.voto")],
                                  F.lit("VOTOU")).alias("edge_type"),
                       F.col("_l.data").alias("data"))


def participation(accepted: DataFrame) -> DataFrame:
    g = accepted.groupBy("source", "mandatario_id_externo").agg(
        F.count_distinct("votacao_id_externo", "data").alias("n_roll_calls"),
        F.count_distinct(F.when(F.col("voto") == "Ausente", F.struct("votacao_id_externo", "data")))
        .alias("n_absent"))
    return g.withColumn("pct_present", 100.0 * (F.col("n_roll_calls") - F.col("n_absent")) / F.col("n_roll_calls"))
