"""Resolving references: rows named by a person's name matched to
officials, and links keyed by external ids given the surrogate ids of the
stored dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.functions.text import name_key


def resolve_by_name(rows: DataFrame, name_col: str, batch: DataFrame, stored: DataFrame,
                    keys: Sequence[str], batch_order: Column) -> DataFrame:
    """Match ``rows`` to officials on the name key of ``name_col``.

    ``batch`` (officials of the current load, with ``nome`` and the columns
    ``batch_order`` reads) beats ``stored`` (earlier officials, with
    ``nome``): within the batch the last row of a name wins; among stored
    officials the smallest key wins and the match is flagged ambiguous.
    Adds ``oficial`` (struct of ``keys``, null when unresolved), ``via``
    ('lote', 'armazenado' or null) and ``ambiguo``. Each side is reduced
    to one row per name before the join, so the join is one-to-one.
    """
    k = F.struct(*keys)
    b = (batch.withColumn("_nk", name_key("nome")).filter(F.col("_nk") != "")
         .groupBy("_nk").agg(F.max_by(k, batch_order).alias("_b")))
    s = (stored.withColumn("_nk", name_key("nome")).filter(F.col("_nk") != "")
         .groupBy("_nk").agg(F.min(k).alias("_s"), F.count_distinct(*keys).alias("_n")))
    d = b.join(s, "_nk", "full_outer").select(
        "_nk", F.coalesce("_b", "_s").alias("oficial"),
        F.when(F.col("_b").isNotNull(), "lote").otherwise("armazenado").alias("via"),
        (F.col("_b").isNull() & (F.col("_n") > 1)).alias("ambiguo"))
    out = rows.withColumn("_nk", name_key(name_col)).join(d, "_nk", "left").drop("_nk")
    return out.withColumn("ambiguo", F.coalesce("ambiguo", F.lit(False)))


def surrogate_id(table: str, cols: Sequence[str | Column]) -> Column:
    """Deterministic id of a row of ``table`` from its natural key: the
    SHA-256 of the table name and the key as JSON, so every job computes
    the same id without a lookup. Null when a key part is null."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    any_null = None
    for p in parts:
        any_null = p.isNull() if any_null is None else any_null | p.isNull()
    js = F.to_json(F.array(*[p.cast("string") for p in parts]))
    return F.when(~any_null, F.sha2(F.concat(F.lit(table + ":"), js), 256))


@dataclass
class ForeignKey:
    """A link column set referring to a stored dimension."""
    link_cols: Sequence[str]
    dimension: DataFrame
    dim_cols: Sequence[str]
    table: str
    out_col: str


def resolve_foreign_keys(links: DataFrame, fks: Sequence[ForeignKey]) -> DataFrame:
    """Give ``links`` the surrogate id of each referenced dimension row, or
    null when the dimension does not hold the key. Dimensions are reduced
    to their distinct keys before the join, so a link row meets at most
    one dimension row."""
    out = links
    for fk in fks:
        keys = fk.dimension.select(*[F.col(d).alias(f"_fk_{l}") for l, d in zip(fk.link_cols, fk.dim_cols)]) \
            .distinct().withColumn(fk.out_col, surrogate_id(fk.table, [f"_fk_{l}" for l in fk.link_cols]))
        cond = None
        for l in fk.link_cols:
            c = out[l] == keys[f"_fk_{l}"]
            cond = c if cond is None else cond & c
        out = out.join(keys, cond, "left").drop(*[f"_fk_{l}" for l in fk.link_cols])
    return out


# The office holder's name in an agency text such as "Gabinete do Deputado
# Fulano de Tal" or "Gabinete da Senadora Fulana": the words after the title.
OFFICE_HOLDER = r"(?iU)gabinete\s+d[oa]\s+(?:deputad[oa](?:\s+federal)?|senador[a]?)\s+([\p{L} .'-]+?)\s*(?:[,;(]|$)"


def hiring_edges(hirings: DataFrame, batch: DataFrame, stored: DataFrame, keys: Sequence[str],
                 batch_order: Column, pattern: str = OFFICE_HOLDER) -> tuple[DataFrame, DataFrame]:
    """CONTRATOU edges official -> hired person.

    ``hirings`` carry the hiring agency text ``orgao`` and the person's
    ``pessoa_cpf_hash``. The office holder's name is taken from ``orgao``
    with ``pattern`` (first group) and resolved by name as in
    ``resolve_by_name``. Returns ``(edges, unresolved)``; hirings whose
    agency names no office holder are unresolved too."""
    h = hirings.withColumn("_titular", F.nullif(F.trim(F.regexp_extract("orgao", pattern, 1)), F.lit("")))
    r = resolve_by_name(h, "_titular", batch, stored, keys, batch_order)
    edges = r.filter(F.col("oficial").isNotNull()).select(
        *[F.col(f"oficial.{k}").alias(k) for k in keys], "pessoa_cpf_hash", "cargo", "data_publicacao", "via",
        "ambiguo")
    unresolved = r.filter(F.col("oficial").isNull()).select("pessoa_cpf_hash", "orgao", "cargo", "data_publicacao")
    return edges, unresolved
