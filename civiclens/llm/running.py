"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders, about.
ROWS_PER_BLOCK = 20_000


def shuffled_running_total(df: DataFrame, group: str, row_id: str, value: Column, seed: int, out: str,
                          rows: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows that come before a row
    in a seeded random order of its group.

    The order is that of a 64-bit hash of ``row_id``. Its leading bits cut each
    group into blocks of about ``ROWS_PER_BLOCK`` rows; totals of whole blocks
    and a window inside each block give the sum, so a group of any size is
    spread over many tasks. ``group`` must not be null; ``rows`` is the number of
    rows where the caller knows it.
    """
    bits = ((df.count() if rows is None else rows) // ROWS_PER_BLOCK).bit_length()
    key, block = f"{out}_key", f"{out}_block"
    df = df.withColumn(key, F.xxhash64(F.lit(seed), F.col(row_id)))
    df = df.withColumn(block, F.shiftrightunsigned(F.col(key), 64 - bits) if bits else F.lit(0).cast("long"))
    before = f"{out}_before"
    offsets = df.groupBy(group, block).agg(F.sum(value).alias(before)).withColumn(
        before, F.sum(before).over(Window.partitionBy(group).orderBy(block)) - F.col(before))
    # Within a block the signed hash orders rows as well as the unsigned one would.
    inside = Window.partitionBy(group, block).orderBy(key, row_id).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(offsets, [group, block])
            .withColumn(out, F.col(before) + F.sum(value).over(inside) - value)
            .drop(key, block, before))
