"""Uniform shuffle of a corpus into shards of exact sizes.

For every input partition the number of rows that it sends to each shard is
drawn from the multivariate hypergeometric distribution, as if all rows were
dealt from one well-shuffled deck. Each partition then permutes its rows by
itself to fill those numbers, the rows are exchanged, and each shard permutes
what it received.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from civiclens.llm.running import shuffled_running_total
from civiclens.sources.tables import read_table

SHARDS = 24
#: The library's hypergeometric sampler takes fewer rows than this; larger decks are dealt in small hands.
_LIBRARY_LIMIT, _HAND = 10**9, 20_000


def _successes(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows come from ``good`` when dealt from ``good + bad``."""
    if good + bad < _LIBRARY_LIMIT:
        return int(rng.hypergeometric(good, bad, drawn))
    total = 0
    while drawn:
        hand = min(drawn, _HAND)
        while True:
            # Draws with replacement, accepted as often as all their rows differ.
            x = int(rng.binomial(hand, good / (good + bad)))
            if x <= good and hand - x <= bad and math.log(rng.random() or 1e-300) <= _distinct(good, x) + _distinct(bad, hand - x):
                break
        total, good, bad, drawn = total + x, good - x, bad - hand + x, drawn - hand
    return total


def _distinct(n: int, k: int) -> float:
    """Log probability that ``k`` draws with replacement from ``n`` rows all differ."""
    return float(np.log1p(-np.arange(k) / n).sum()) if k else 0.0


def communication_matrix(rows: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Rows that each partition sends to each shard. Row sums are the given
    partition sizes; column sums differ by one at most."""
    total, rng = sum(rows.values()), np.random.default_rng(seed)
    left = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = {}
    for partition in sorted(rows):
        todo, rest, sent = rows[partition], sum(left), []
        for s in range(shards):
            rest -= left[s]
            sent.append(_successes(rng, left[s], rest, todo) if todo and left[s] else 0)
            todo -= sent[-1]
            left[s] -= sent[-1]
        matrix[partition] = sent
    return matrix


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot (place within the
    shard, gapless from 0).

    Shard sizes differ by one row at most, whatever the rows hold; nulls, empty
    texts and repeated rows count like any other. An empty table gives no rows,
    and columns named shard or slot are replaced. ``docs`` must be a scan of
    stored tables: a partition that is computed again must have the same rows
    in the same order.
    """
    docs = docs.drop("shard", "slot")
    sizes = dict(docs.groupBy(F.spark_partition_id().alias("p")).count().collect())
    # A driver holds one short list for each partition, never rows.
    matrix = docs.sparkSession.sparkContext.broadcast(communication_matrix(sizes, shards, seed))

    def permute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        dealt = np.repeat(np.arange(shards, dtype=np.int32), matrix.value.get(partition, [0] * shards))
        np.random.default_rng([seed, partition]).shuffle(dealt)
        at = 0
        for batch in batches:
            part = dealt[at:at + batch.num_rows]
            if len(part) < batch.num_rows:
                raise ValueError("a partition has more rows than when it was counted; store the table first")
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=[*batch.schema.names, "shard"])

    placed = docs.mapInArrow(permute, StructType([*docs.schema.fields, StructField("shard", IntegerType())]))
    placed = shuffled_running_total(placed, "shard", "doc_id", F.lit(1).cast("long"), seed, "slot", sum(sizes.values()))
    return placed.select(*docs.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size and checksum.
    Shards hold equally many rows, so ``law`` is rows and no row moves in a
    fixed way when a shard is added: ``grown_shard`` is null."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))
