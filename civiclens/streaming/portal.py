"""Amendments, bills and caucuses kept current from a stream of landed pages.

One stream feeds three tables. Each batch writes what it read for every table
into a folder named by the batch, and last an entry in the ledger. Tables are read from
the folders that the ledger names, so a batch that stopped between two tables
doesn't count until it is replayed, which writes the same folders again, and a
replayed batch that is in the ledger is skipped. Records carry their fetch time
and page, so the order in which pages arrive doesn't matter.

Every ``MERGE_EVERY`` batches the whole state is written in place of the batch
alone, which bounds the folders that a reader opens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civiclens.functions.text import null_if_blank
from civiclens.operators.payloads import _elements, bad_bodies, get, or_absent
from civiclens.sources.api_pages import parse_pages
from civiclens.sources.tables import store_partitioned

MERGE_EVERY = 32
TABLES = ("emendas", "proposicoes", "frentes")
STATE = "chave string, page_id bigint, fetched_at timestamp, n_registros bigint, registro string"


def _records(pages: DataFrame) -> DataFrame:
    """(tabela, chave, page_id, fetched_at, pos, registro) of all readable records with a key."""
    at = ("page_id", "fetched_at")

    def listed(endpoint: str, path: str, key: Column, table: str) -> DataFrame:
        rows = _elements(pages.filter(F.col("endpoint") == endpoint), path, at)
        return rows.select(F.lit(table).alias("tabela"), null_if_blank(key).alias("chave"), *at, "pos", F.to_json("e").alias("registro"))

    members = pages.filter((F.col("endpoint") == "frentes/membros") & F.col("doc").isNotNull()).select(
        F.lit("frentes").alias("tabela"), null_if_blank(F.col("context")["frente_id"]).alias("chave"), *at, F.lit(0).alias("pos"), F.to_json("doc").alias("registro"))
    found = listed("emendas", "$", or_absent("e", ["$.codigoEmenda", "$.numero"]), "emendas")
    found = found.unionByName(listed("proposicoes", "$.dados", get("e", "$.id"), "proposicoes")).unionByName(members)
    return found.filter("chave is not null")


def merge_records(rows: DataFrame) -> DataFrame:
    """One row per table and key: the latest record, and how many there were."""
    latest = F.max_by(F.struct("page_id", "fetched_at", "registro"), F.struct("fetched_at", "page_id", "pos"))
    return (rows.groupBy("tabela", "chave").agg(latest.alias("r"), F.sum("n_registros").alias("n_registros"))
            .select("tabela", "chave", "r.page_id", "r.fetched_at", "n_registros", "r.registro"))


class PortalTables:
    """The three tables and the ``foreachBatch`` function that feeds them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _applied(self) -> list[tuple[int, bool]]:
        """Batches in the ledger and whether each holds the whole state, oldest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/ledger")
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        rows = self.spark.read.schema("lote bigint, completo boolean").json(f"{self.root}/ledger/*").collect()  # one small row for each batch
        return sorted((r.lote, r.completo) for r in rows)

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/lote={batch_id:09d}"

    def current(self, table: str) -> DataFrame:
        """chave, page_id, fetched_at, n_registros and registro (as JSON) of every key of one table."""
        applied = self._applied()
        start = max((i for i, (_, whole) in enumerate(applied) if whole), default=0)
        paths = [self._folder(table, batch_id) for batch_id, _ in applied[start:]]
        rows = self.spark.read.schema(STATE).parquet(*paths) if paths else self.spark.createDataFrame([], STATE)
        return merge_records(rows.withColumns({"tabela": F.lit(table), "pos": F.lit(0)})).drop("tabela")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        applied = self._applied()
        if any(batch_id == done for done, _ in applied):
            return
        pages = parse_pages(batch)
        columns = [f.name for f in StructType.fromDDL(STATE)]
        staged = store_partitioned(merge_records(_records(pages).withColumn("n_registros", F.lit(1).cast("bigint"))), f"{self.root}/staged/lote={batch_id:09d}", "tabela")
        whole = len(applied) % MERGE_EVERY == MERGE_EVERY - 1
        for table in TABLES:
            rows = staged.filter(F.col("tabela") == table).select(*columns)
            if whole:
                both = self.current(table).select(*columns).unionByName(rows)
                rows = merge_records(both.withColumns({"tabela": F.lit(table), "pos": F.lit(0)})).select(*columns)
            rows.write.mode("overwrite").parquet(self._folder(table, batch_id))
        bad_bodies(pages).write.mode("overwrite").parquet(f"{self.root}/quarantine/lote={batch_id:09d}")
        entry = self.spark.createDataFrame([(batch_id, whole)], "lote bigint, completo boolean")
        entry.coalesce(1).write.mode("overwrite").json(f"{self.root}/ledger/lote={batch_id:09d}")


def refresh_portal_tables(spark: SparkSession, landing: str, schema: StructType, root: str, files_per_batch: int = 1_000) -> PortalTables:
    """Apply all pages that landed since the last run and return the tables."""
    tables = PortalTables(spark, f"{root}/tables")
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = pages.writeStream.foreachBatch(tables).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return tables
