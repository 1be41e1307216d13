"""Source tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEQ = "_seq"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, with_seq: bool = False) -> DataFrame:
    """Read one source table.

    With ``with_seq`` the rows carry ``_seq``, their position in table order
    (file path, then row index within the file). It is taken from the scan's
    file metadata, so it does not depend on partitioning and survives a
    re-run of a lost task. Order-sensitive rules (first occurrence wins,
    last row wins) compare it.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if with_seq:
        df = df.withColumn(SEQ, F.struct(F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("row")))
    return df


def seq_col() -> Column:
    return F.col(SEQ)


def store_partitioned(df: DataFrame, path: str, *columns: str, keep_others: bool = False) -> DataFrame:
    """Write ``df`` below ``path`` with a folder for each value of ``columns``
    and return what is stored there. With ``keep_others`` only folders of the
    values in ``df`` are replaced. A result without rows leaves no file to take
    a schema from, so it is read with its own."""
    mode = "dynamic" if keep_others else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
