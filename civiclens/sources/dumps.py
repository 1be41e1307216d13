"""Bulk dump files and raw run folders.

Election dumps are headered Latin-1 ``;`` CSV files; registry dumps have no
header and are read by position. Both are read as all-string DataFrames in
parallel across files (Spark cannot split a ZIP archive, so archives are
unpacked to CSV first). Raw JSON-lines runs sit in one folder per run date;
the latest run is the lexically greatest folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {"sep": ";", "encoding": "ISO-8859-1", "quote": '"', "escape": '"'}


def read_headered_csv(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str],
                      multiline: bool = False) -> DataFrame:
    """Rows of headered dump files with the wanted ``columns`` (matched by
    header name, case-insensitive, returned in lower case); a column a file
    lacks is null. Files are read together when they share a layout; pass
    files of different layouts in separate calls and union by name. With
    ``multiline`` a quoted field may hold newlines; each file is then read in
    one task, since it can't be split."""
    df = spark.read.options(header="true", inferSchema="false", multiLine=multiline, **CSV_OPTIONS).csv(
        list(paths) if not isinstance(paths, str) else paths)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(f"`{by_lower[c.lower()]}`") if c.lower() in by_lower
                        else F.lit(None).cast("string")).alias(c.lower()) for c in columns],
                     F.col("_metadata.file_name").alias("source_file"))


# A separator outside double quotes: an even number of quotes follows it.
_SEPARATOR_OUTSIDE_QUOTES = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_positional_csv(spark: SparkSession, paths: str | Sequence[str], layout: Sequence[str],
                        minimum: int, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(rows, short_rows)`` of header-less dump files. ``layout`` names the
    positions from 0. A row with fewer than ``minimum`` fields is reported
    by file, first field and field count, not kept; extra fields are
    ignored.

    Spark marks rows whose field count differs from the layout, short or
    long, in the corrupt-record column, with the fields it could read
    filled in; those rows' fields are counted on that raw text, with
    separators inside quotes not counted. Empty and missing fields both
    read as null, so counting nulls could not tell them apart. ``multiline``
    is as in ``read_headered_csv``."""
    schema = StructType([StructField(n, StringType()) for n in layout]
                        + [StructField("_corrupt_record", StringType())])
    df = spark.read.options(header="false", mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record", multiLine=multiline, columnPruning=False,
                            **CSV_OPTIONS).schema(schema).csv(list(paths) if not isinstance(paths, str) else paths)
    n_fields = F.when(F.col("_corrupt_record").isNull(), F.lit(len(layout))).otherwise(
        F.size(F.split(F.col("_corrupt_record"), _SEPARATOR_OUTSIDE_QUOTES, -1)))
    d = df.withColumn("_n", n_fields).withColumn("source_file", F.col("_metadata.file_name"))
    rows = d.filter(F.col("_n") >= minimum).select(*layout, "source_file")
    # the first field stays in the report as the row's locator (Spark also
    # refuses a query that reads nothing but the corrupt-record column)
    short = d.filter(F.col("_n") < minimum).select("source_file", F.col(layout[0]).alias("first_field"),
                                                   F.col("_n").alias("fields"))
    return rows, short


def latest_run(spark: SparkSession, root: str, source: str) -> str:
    """The lexically greatest run folder of ``source`` below ``root`` that
    holds files; no folder or no file is an error."""
    jvm = spark._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{source}")
    fs = base.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(base):
        raise FileNotFoundError(f"no run folder for {source} under {root}")
    runs = sorted((st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()), reverse=True)
    for name in runs:
        files = [st for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(base, name))
                 if st.isFile() and not st.getPath().getName().startswith(("_", "."))]
        if files:
            return f"{root.rstrip('/')}/{source}/{name}"
        raise FileNotFoundError(f"latest run folder {name} of {source} holds no file")
    raise FileNotFoundError(f"no run folder for {source} under {root}")
