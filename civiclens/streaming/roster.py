"""Incremental officials snapshot from landed roster runs.

Roster runs land as immutable ``run_date=`` folders. A file stream picks
up the new folders; ``foreachBatch`` applies the same validation and merge
as the batch refresh and publishes a snapshot version named by the batch
id. A replayed batch finds its version already complete and is skipped,
and a restart resumes from the checkpoint, so the result equals the batch
job applied to every run in date order. No ``maxFilesPerTrigger`` is set,
so one run is never split across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators import officials as O
from civiclens.operators.merge import last_per_key
from civiclens.operators.quality import privacy_gate
from civiclens.plans.officials import SNAPSHOT_COLUMNS, roster_batch
from civiclens.settings import salt_of
from civiclens.sources.snapshots import SnapshotStore
from civiclens.sources.tables import SEQ

STREAM_COLUMNS = ["source", "id_externo", "nome", "cargo", "uf", "partido_sigla", "last_run"]


class RosterSink:
    """The ``foreachBatch`` function of the roster stream."""

    def __init__(self, spark: SparkSession, store_root: str, salt: str, dry_run: bool = False):
        self.store = SnapshotStore(spark, f"{store_root}/mandatarios")
        self.counts_root = f"{store_root}/counts"
        self.quarantine_root = f"{store_root}/quarantine"
        self.salt = salt
        self.dry_run = dry_run

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        counts_path = f"{self.counts_root}/batch={batch_id:06d}"
        rows = batch.withColumn(SEQ, F.struct(F.col("_file").alias("file"), F.col("_row").alias("row"))) \
                    .drop("_file", "_row")
        incoming, counts, rejected = None, None, None
        for source in ("camara", "senado"):
            b = roster_batch(rows.filter(F.col("source") == source), source, self.salt)
            incoming = b.incoming if incoming is None else incoming.unionByName(b.incoming)
            counts = b.counts if counts is None else counts.unionByName(b.counts)
            rejected = b.rejected if rejected is None else rejected.unionByName(b.rejected)
        if self.dry_run:
            counts.write.mode("overwrite").parquet(counts_path)
            return
        current = self.store.current()
        # A batch that is replayed merges to the same rows, and other jobs may have written versions meanwhile.
        # The latest run wins even when an older run lands late: stored and
        # incoming rows compete on their run date, incoming first on a tie.
        cand = incoming.withColumn("_prio", F.lit(1))
        if current is not None:
            cand = current.select(*SNAPSHOT_COLUMNS).withColumn("_prio", F.lit(0)).unionByName(cand)
        merged = last_per_key(cand, O.KEY, F.struct("last_run", "_prio"), drop=["_prio"])
        gated, _ = privacy_gate({"mandatarios": merged.select(*SNAPSHOT_COLUMNS)})
        rejected.write.mode("overwrite").parquet(f"{self.quarantine_root}/batch={batch_id:06d}")
        counts.write.mode("overwrite").parquet(counts_path)
        self.store.publish(gated["mandatarios"])


def start_roster_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                        schema, salt: str | None = None, dry_run: bool = False):
    """Start the stream over ``landing`` and return the running query. A dry
    run keeps its own checkpoint, so the next real run still sees every row."""
    stream = (spark.readStream.schema(schema).parquet(landing)
              .withColumn("_file", F.col("_metadata.file_path"))
              .withColumn("_row", F.col("_metadata.row_index")))
    sink = RosterSink(spark, store_root, salt_of(spark, salt), dry_run)
    return (stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", f"{checkpoint}/dry_run" if dry_run else checkpoint)
            .trigger(availableNow=True).start())


def current_roster(spark: SparkSession, store_root: str) -> DataFrame | None:
    snap = SnapshotStore(spark, f"{store_root}/mandatarios").current()
    return None if snap is None else snap.select(*STREAM_COLUMNS)
