"""Give rows the values of their group where one group may hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is large; there can be no more than its inverse, so they are broadcast.
LARGE_SHARE = 1e-4


def join_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the other columns of ``groups``, which has one row for
    each ``key`` (null is a key too) and its number of rows as ``size``.

    Rows of large groups stay where they are and look their values up; only
    those of small groups are shuffled, so no task gets a large group.
    ``total`` is the number of rows of all groups.
    """
    large = F.col(size) > max(1.0, total * LARGE_SHARE)
    named = groups.withColumnRenamed(key, f"{key}_of_group")
    same = F.col(key).eqNullSafe(F.col(f"{key}_of_group"))
    hot = F.broadcast(named.where(large))
    return (rows.join(hot, same).unionByName(rows.join(hot, same, "left_anti").join(named.where(~large), same))
            .drop(f"{key}_of_group"))
