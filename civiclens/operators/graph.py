"""Graph-ready export: typed node and edge tables turned into one table of
vertices and edges with text properties.

Each element has an id ``Label:key``; edges name their endpoints' ids.
Properties are a map of text values with null properties left out, so a
graph loader can write them as they are: decimals and numbers become their
decimal text, dates and timestamps ISO text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAPH_COLUMNS = ["elemento", "rotulo", "id", "origem", "destino", "propriedades"]


def element_id(label: str, keys: Sequence[str]) -> Column:
    """``Label:k1|k2``; a null key part is written empty."""
    return F.concat(F.lit(label + ":"), F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(""))
                                                        for k in keys]))


def properties(props: Sequence[str]) -> Column:
    """Text map of the properties, null values left out."""
    if not props:
        return F.create_map().cast("map<string,string>")
    m = F.create_map(*[x for p in props for x in (F.lit(p), F.col(p).cast("string"))])
    return F.map_filter(m, lambda k, v: v.isNotNull())


def vertices(nodes: DataFrame, label: str, keys: Sequence[str], props: Sequence[str]) -> DataFrame:
    return nodes.select(F.lit("vertice").alias("elemento"), F.lit(label).alias("rotulo"),
                        element_id(label, keys).alias("id"), F.lit(None).cast("string").alias("origem"),
                        F.lit(None).cast("string").alias("destino"), properties(props).alias("propriedades"))


def edges(rels: DataFrame, edge_type: str | Column, src_label: str, src_keys: Sequence[str],
          dst_label: str, dst_keys: Sequence[str], props: Sequence[str]) -> DataFrame:
    kind = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    src, dst = element_id(src_label, src_keys), element_id(dst_label, dst_keys)
    return rels.select(F.lit("aresta").alias("elemento"), kind.alias("rotulo"),
                       F.concat(kind, F.lit(":"), src, F.lit(">"), dst).alias("id"),
                       src.alias("origem"), dst.alias("destino"), properties(props).alias("propriedades"))


def export_graph(parts: Sequence[DataFrame]) -> DataFrame:
    """All vertex and edge tables as one table."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_graph(graph: DataFrame, path: str) -> None:
    """Write the export as Parquet, one folder per element kind and label,
    so a loader can read each label and edge type alone."""
    graph.write.mode("overwrite").partitionBy("elemento", "rotulo").parquet(path)
