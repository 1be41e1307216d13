"""Connected components of a graph whose edges fill a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(id, class_id) for every item of ``links`` (a, b); class_id is the
    smallest id that is connected with the item.

    Every item points at the smallest one within two links of it, so a star
    becomes one item at once, whatever its size. The items that share a target
    merge, and the links that remain between merged items are treated in the
    same way. The later rounds order the items by a hash, so that long chains
    shrink by a share each time. No neighbourhood is gathered in a task.
    """
    links = links.where("a <> b").select("a", "b")
    maps = []
    while True:
        order = lambda item, seed=len(maps): F.struct(F.xxhash64(item, F.lit(seed)), F.col(item)) if seed else F.col(item)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min_by("b", order("b")).alias("low"))
        nearest = cut_lineage(nearest.select(F.col("a").alias("b"), F.when(order("low") < order("a"), F.col("low")).otherwise(F.col("a")).alias("low")), "nearest_items")
        targets = both.join(nearest, "b").groupBy(F.col("a").alias("id")).agg(F.min_by("low", order("low")).alias("target"))
        targets = cut_lineage(targets, "targets")
        maps.append(targets)
        ends = [targets.select(F.col("id").alias(end), F.col("target").alias(f"new_{end}")) for end in "ab"]
        links = cut_lineage(links.join(ends[0], "a").join(ends[1], "b").where("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    classes = maps.pop().select("id", F.col("target").alias("class_id"))
    if not maps:
        return classes
    while maps:
        later = classes.select(F.col("id").alias("target"), "class_id")
        classes = maps.pop().join(later, "target", "left").select("id", F.coalesce("class_id", "target").alias("class_id"))
    classes = cut_lineage(classes, "classes")
    names = classes.groupBy("class_id").agg(F.min("id").alias("least"))
    return classes.join(names, "class_id").select("id", F.col("least").alias("class_id"))
