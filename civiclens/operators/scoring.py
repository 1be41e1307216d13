"""Parts of the consistency score that work on one row per official and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clamp01(c: Column) -> Column:
    """``c`` held within 0 and 1; null counts as 0."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(c, F.lit(0.0)).cast("double")))


def vote_shift(votes: DataFrame, donations: DataFrame, days: int = 180) -> DataFrame:
    """Favourable share of votes on a sector's bills before and after each
    donation day.

    ``votes``: person_id, setor, data, voto. ``donations``: person_id, setor,
    data. The donation day itself counts in neither side, and both sides need a
    vote. Votes and donations are first reduced to one row per official, sector
    and day, so the range windows stay small whatever the number of raw rows.
    """
    vd = votes.groupBy("person_id", "setor", F.to_date("data").alias("dia")).agg(
        F.count_if(F.col("voto") == "Sim").alias("favoraveis"), F.count(F.lit(1)).alias("votos")).select(
        "person_id", "setor", "dia", "favoraveis", "votos", F.lit(False).alias("_don"))
    dd = (donations.filter(F.col("data").isNotNull())
          .select("person_id", "setor", F.col("data").alias("dia")).distinct()
          .select("person_id", "setor", "dia", F.lit(0).cast("bigint").alias("favoraveis"),
                  F.lit(0).cast("bigint").alias("votos"), F.lit(True).alias("_don")))
    ev = vd.unionByName(dd).withColumn("_d", F.unix_date("dia"))
    w = Window.partitionBy("person_id", "setor").orderBy("_d")
    before, after = w.rangeBetween(-days, -1), w.rangeBetween(1, days)
    s = (ev.withColumn("fav_antes", F.sum("favoraveis").over(before))
         .withColumn("votos_antes", F.sum("votos").over(before))
         .withColumn("fav_depois", F.sum("favoraveis").over(after))
         .withColumn("votos_depois", F.sum("votos").over(after))
         .filter(F.col("_don") & (F.col("votos_antes") > 0) & (F.col("votos_depois") > 0)))
    return s.select("person_id", "setor", F.col("dia").alias("data_doacao"),
                    (F.col("fav_antes") / F.col("votos_antes")).alias("share_antes"),
                    (F.col("fav_depois") / F.col("votos_depois")).alias("share_depois"))


def with_changes(scores: DataFrame) -> DataFrame:
    """``scores`` (person_id, as_of, score) with the change since the score before, null for the first."""
    earlier = F.lag("score").over(Window.partitionBy("person_id").orderBy("as_of"))
    return scores.withColumn("variacao", F.col("score") - earlier)
