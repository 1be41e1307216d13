"""Ranking within groups that stays safe when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.session import cut_lineage


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them.

    A ``row_number() <= k`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each map task sends at most ``k`` rows per
    group and a hot group costs no more than a small one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                out: str = "seq", partitions: int | None = None) -> DataFrame:
    """Number every row 1, 2, ... per group in ``order`` without putting a
    whole group into one task.

    The rows are range-partitioned and sorted on (group, order), so a hot
    group spreads over several partitions, and stored with their positions.
    Each partition holds one unbroken slice of a group, so a row's number is
    its distance from the first row of the slice plus the sizes of the
    group's earlier slices (a table of at most groups + partitions rows).
    The rows are stored first: positions and sizes must see the same
    partitions, which a second computation would not promise. ``order`` must
    make rows unique within a group for a deterministic result.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    # Finding the ranges takes a pass of its own, which would compute ``df`` twice.
    ranged = cut_lineage(df, "unnumbered_rows").repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = cut_lineage(ranged.withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}), "ranged_rows")
    slices = ranged.groupBy("_part", *group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier_w = (Window.partitionBy(*group).orderBy("_part")
                 .rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.withColumn("_earlier", F.coalesce(F.sum("_size").over(earlier_w), F.lit(0))).drop("_size")
    # Stored, the slices have a known size, so the rows are shuffled for this join only if there are too many slices to broadcast.
    out_df = ranged.join(cut_lineage(slices, "row_slices"), ["_part", *group])
    return (out_df.withColumn(out, (F.col("_earlier") + F.col("_at") - F.col("_first") + 1).cast("bigint"))
            .drop("_part", "_at", "_first", "_earlier"))
