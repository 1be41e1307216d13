"""Duplicate removal and record validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclens.sources.tables import SEQ


def dedup_first(df: DataFrame, key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep the first occurrence per identity; return ``(kept, duplicates)``.

    Identity is ``key`` or, without one, the whole row (``_seq`` excluded);
    null equals null. ``kept`` carries ``dup_count``, the number of further
    copies dropped, and the first ``_seq`` when the input has one. Without a
    key, ``duplicates`` holds each repeated row once with its ``dup_count``;
    with a key, it holds every row that is not its key's first.

    Both sides are aggregations, so Spark combines map-side before the
    shuffle and no group is gathered row by row.
    """
    has_seq = SEQ in df.columns
    cols = [c for c in df.columns if c != SEQ]
    if key is None:
        aggs = [F.count(F.lit(1)).alias("_n")]
        if has_seq:
            aggs.append(F.min(SEQ).alias(SEQ))
        kept = df.groupBy(*cols).agg(*aggs)
        kept = kept.withColumn("dup_count", F.col("_n") - 1).drop("_n")
        # Equal rows are indistinguishable, so the dropped copies are stated
        # as the repeated row once with its count of dropped copies. Writing
        # the copies out one by one would put a whole group of copies into
        # the single task that holds its aggregated row.
        duplicates = kept.filter(F.col("dup_count") > 0).select(*cols, "dup_count")
        return kept, duplicates
    if not has_seq:
        raise ValueError("keyed dedup needs _seq to know which row came first")
    rest = [c for c in cols if c not in key]
    first = (df.groupBy(*key)
             .agg(F.min_by(F.struct(*rest, F.col(SEQ)), F.col(SEQ)).alias("_first"),
                  (F.count(F.lit(1)) - 1).alias("dup_count")))
    kept = first.select(*key, *[F.col(f"_first.{c}").alias(c) for c in rest],
                        F.col(f"_first.{SEQ}").alias(SEQ), "dup_count")
    firsts = first.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                          F.col(f"_first.{SEQ}").alias("_first_seq"))
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    duplicates = (df.join(firsts, cond, "inner")
                  .filter(F.col(SEQ) != F.col("_first_seq"))
                  .select(*df.columns))
    return kept.select(*key, *rest, SEQ, "dup_count"), duplicates


def reasons(*checks: tuple[Column, str]) -> Column:
    """Join the labels of failed checks with '; ' in the order given, or null."""
    arr = F.array_compact(F.array(*[F.when(bad, F.lit(label)) for bad, label in checks]))
    return F.when(F.size(arr) > 0, F.array_join(arr, "; "))


HASH_PATTERN = "^[0-9a-f]{64}$"
HTTP_URL = r"(?i)^https?://[^\s/?#:@]+"


def pii_columns(df: DataFrame) -> list[str]:
    """String columns whose name mentions cpf or cnpj and is not a hash."""
    out = []
    for f in df.schema.fields:
        name = f.name.lower()
        if f.dataType.simpleString() == "string" and ("cpf" in name or "cnpj" in name) \
                and not name.endswith("_hash"):
            out.append(f.name)
    return out


def raw_id_found(c: Column) -> Column:
    """The value's digits form a whole CPF (11) or CNPJ (14)."""
    return F.length(F.regexp_replace(c, "[^0-9]", "")).isin(11, 14)


def scan_raw_pii(df: DataFrame, table_name: str, exempt: Sequence[str] = ()) -> DataFrame:
    """Count raw ids per suspicious column: ``(table_name, field, code,
    violations)`` for columns with at least one. One pass over the table."""
    cols = [c for c in pii_columns(df) if c not in exempt]
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], "table_name string, field string, code string, violations bigint")
    counts = df.agg(*[F.count_if(raw_id_found(F.col(c))).alias(c) for c in cols])
    long = counts.unpivot([], cols, "field", "violations")
    return long.filter(F.col("violations") > 0).select(
        F.lit(table_name).alias("table_name"), "field", F.lit("raw_pii_detected").alias("code"),
        F.col("violations").cast("bigint").alias("violations"))


def hash_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name.lower().endswith("_hash") and f.dataType.simpleString() == "string"]


def bad_hash_rows(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rows with a non-null ``*_hash`` value that is not 64 lowercase hex
    characters: ``keep`` columns plus ``code``."""
    cols = hash_columns(df)
    if not cols:
        return df.limit(0).select(*keep, F.lit("invalid_hash_format").alias("code"))
    bad = None
    for c in cols:
        b = F.col(c).isNotNull() & ~F.col(c).rlike(HASH_PATTERN)
        bad = b if bad is None else bad | b
    return df.filter(bad).select(*keep, F.lit("invalid_hash_format").alias("code"))


def privacy_gate(tables: dict[str, DataFrame], exempt: dict[str, Sequence[str]] | None = None
                 ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Empty every table that still holds a raw id or a malformed hash.

    Returns the gated tables and one row per table: ``table_name``,
    ``violations`` and ``emptied``. Each gate is a filter on a scalar
    subquery that looks for one violating row, so a clean table passes
    through unchanged and nothing of the table is collected.
    """
    exempt = exempt or {}
    gated, reports = {}, []
    for name, df in tables.items():
        cols = [c for c in pii_columns(df) if c not in exempt.get(name, ())]
        hashes = hash_columns(df)
        bad = None
        for c in cols:
            b = raw_id_found(F.col(c))
            bad = b if bad is None else bad | b
        for c in hashes:
            b = F.col(c).isNotNull() & ~F.col(c).rlike(HASH_PATTERN)
            bad = b if bad is None else bad | b
        if bad is None:
            gated[name] = df
            reports.append(df.sparkSession.createDataFrame(
                [(name, 0)], "table_name string, violations bigint"))
            continue
        flagged = df.filter(bad)
        # Whether any violation exists, as a scalar subquery evaluated once
        # (it stops at the first violating row); the table passes through a
        # filter on it, so no join and nothing of the table is collected.
        found = flagged.select(F.lit(1).alias("_hit")).limit(1).select(F.count(F.lit(1))).scalar()
        gated[name] = df.filter(found == 0)
        reports.append(flagged.agg(F.count(F.lit(1)).alias("violations"))
                       .select(F.lit(name).alias("table_name"), "violations"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return gated, report.withColumn("emptied", F.col("violations") > 0)
