"""A table stored in the order of its keys, for reading page by page.

Rows are dealt into parts by ranges of their keys. A small table beside them
counts the rows of each part for every combination of the columns that readers
filter by. So the total of a filtered list is known without reading the rows, and
a page after a cursor reads only the parts that hold it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import cut_lineage

ROWS_PER_PART = 100_000


def write_paged(rows: DataFrame, keys: Sequence[str], facets: Sequence[str], path: str, rows_per_part: int = ROWS_PER_PART) -> None:
    """Store ``rows`` below ``path``, replacing an earlier table. ``keys``
    identify a row and are never null; ``facets`` have few values each."""
    rows = cut_lineage(rows, "unordered_rows")
    parts = rows.count() // rows_per_part + 1
    dealt = rows.repartitionByRange(parts, *keys).withColumn("part", F.spark_partition_id())
    dealt.sortWithinPartitions(*keys).write.mode("overwrite").parquet(f"{path}/rows")
    key = F.struct(*keys)
    counts = rows.sparkSession.read.parquet(f"{path}/rows").groupBy("part", *facets).agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("first"), F.max(key).alias("last"))
    counts.write.mode("overwrite").parquet(f"{path}/counts")


def read_page(spark: SparkSession, path: str, keys: Sequence[str], wanted: Mapping[str, str | None], after: Sequence | None, n: int) -> DataFrame:
    """The next ``n`` rows after the key ``after`` whose facets have the
    ``wanted`` values (None: any), with the ``total`` of all such rows."""
    counts = _having(spark.read.parquet(f"{path}/counts"), wanted)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    cursor = F.struct(*[F.lit(x).alias(k) for k, x in zip(keys, after)]) if after is not None else None
    ahead = counts if cursor is None else counts.filter(F.col("last") > cursor)
    # A group of rows that begins before the cursor and ends after it has one row there at least.
    sure = F.col("n") if cursor is None else F.when(F.col("first") > cursor, F.col("n")).otherwise(1)
    ahead = ahead.groupBy("part").agg(F.sum(sure).alias("n")).orderBy("part").limit(n)  # each part has a row of the page
    needed, found = [], 0
    for part in ahead.collect():
        if found >= n:
            break
        needed.append(part["part"])
        found += part["n"]
    rows = _having(spark.read.parquet(f"{path}/rows"), wanted).filter(F.col("part").isin(needed))
    if cursor is not None:
        rows = rows.filter(_after(keys, after))
    return rows.orderBy(*keys).limit(n).drop("part").withColumn("total", F.lit(total).cast("bigint"))


def _having(df: DataFrame, wanted: Mapping[str, str | None]) -> DataFrame:
    for column, value in wanted.items():
        if value is not None:
            df = df.filter(F.col(column) == value)
    return df


def _after(keys: Sequence[str], after: Sequence) -> Column:
    """Whether a row comes after the cursor, in comparisons of single columns, which the scan can use."""
    last = F.col(keys[-1]) > F.lit(after[-1])
    for key, value in reversed(list(zip(keys[:-1], after[:-1]))):
        last = (F.col(key) > F.lit(value)) | ((F.col(key) == F.lit(value)) & last)
    return last
