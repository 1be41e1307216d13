"""Keyed merges of incoming rows into stored snapshots.

The merges differ in how they treat nulls:

* ``upsert_rows``   the last incoming row per key wins and its supplied
  columns overwrite, nulls included; columns it does not supply keep
  their stored value.
* ``replace_rows``  the last incoming row replaces the stored row whole.
* ``merge_nodes``   per property the last non-null value wins.
* ``merge_edges``   edges whose endpoints both exist, merged per
  (source, type, target) like nodes; the others are reported dangling.

"Last" is decided by an ordering column (crawl date, then table order).
Every merge is an aggregation or an equi-join on the key, so a hot key is
combined map-side and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], order: Column, drop: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``order`` per key (all columns kept)."""
    rest = [c for c in df.columns if c not in keys and c not in drop]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_last"))
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest]))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column, drop: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest ``order`` per key (all columns kept)."""
    rest = [c for c in df.columns if c not in keys and c not in drop]
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]))


def upsert_rows(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``target``.

    Returns the next snapshot with an ``action`` column: 'insert' for keys
    new to the target, 'update' for keys in both, 'keep' for target keys
    not supplied. With only key columns supplied, existing rows are kept
    as they are and absent keys are inserted.
    """
    supplied = [c for c in incoming.columns if c not in keys]
    if target is None:
        return incoming.withColumn("action", F.lit("insert"))
    stored = [c for c in target.columns if c not in keys and c != "action"]
    t = target.select(*keys, *stored, F.lit(True).alias("_in_t"))
    i = incoming.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in supplied], F.lit(True).alias("_in_i"))
    j = t.join(i, list(keys), "full_outer")
    in_i = F.coalesce(F.col("_in_i"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    cols = []
    for c in stored:
        if c in supplied:
            cols.append(F.when(in_i, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_new_{c}").alias(c) for c in supplied if c not in stored]
    action = F.when(in_t & in_i, "update").when(in_i, "insert").otherwise("keep")
    return j.select(*keys, *cols, action.alias("action"))


def replace_rows(target: DataFrame | None, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key: a missing incoming column becomes null."""
    if target is None:
        return incoming
    new = incoming
    for c in target.columns:
        if c not in new.columns:
            new = new.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return target.join(new.select(*keys), list(keys), "left_anti").unionByName(new.select(*target.columns))


def merge_nodes(rows: DataFrame, keys: Sequence[str], props: Sequence[str], order: Column) -> DataFrame:
    """One node per key; each property takes its last non-null value."""
    return rows.groupBy(*keys).agg(
        *[F.max_by(F.col(p), F.when(F.col(p).isNotNull(), order)).alias(p) for p in props])


def merge_edges(edges: DataFrame, src_nodes: DataFrame, dst_nodes: DataFrame | None,
                src_keys: Sequence[tuple[str, str]], dst_keys: Sequence[tuple[str, str]],
                edge_keys: Sequence[str], props: Sequence[str], order: Column
                ) -> tuple[DataFrame, DataFrame]:
    """Merge edges whose endpoints exist; return ``(edges, dangling)``.

    ``src_keys`` / ``dst_keys`` pair an edge column with a node column.
    ``dst_nodes`` None means the target side is not checked. Endpoint
    checks are semi joins against the node keys; dangling rows are the
    anti join, kept so the next refresh can retry them.
    """
    def semi(df, nodes, pairs, how):
        n = nodes.select(*[F.col(nc).alias(ec) for ec, nc in pairs]).distinct()
        return df.join(n, [ec for ec, _ in pairs], how)

    ok = semi(edges, src_nodes, src_keys, "left_semi")
    bad = semi(edges, src_nodes, src_keys, "left_anti")
    if dst_nodes is not None:
        bad = bad.unionByName(semi(ok, dst_nodes, dst_keys, "left_anti"))
        ok = semi(ok, dst_nodes, dst_keys, "left_semi")
    merged = merge_nodes(ok, edge_keys, props, order)
    return merged, bad
