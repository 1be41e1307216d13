"""Mix documents so that every source gets its share of the words.

The shares are apportioned by the Sainte-Laguë method among sources of similar
targets: their part of the mix is cut into equal blocks of words, and each block
goes to the source with the highest quotient target / (2 * blocks it has + 1).
That gives each source a whole number of blocks, which are finer for small
sources, so that these keep their share too. Its documents, in a seeded
order, are then read until those blocks are full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiclens.llm.running import shuffled_running_total
from civiclens.llm.similar import small_side
from civiclens.llm.texts import count_words
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

#: Weights of the sources in code-point order, null last, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words, and how often a source may be read at most.
MIX_SHARE, MAX_PASSES = 1.5, 2
SHARDS = 8
#: Blocks for each source, and how many times the smallest target the largest among similar ones can be.
#: So a source has over 125 blocks, and its share is off by about half a block.
BLOCKS_PER_SOURCE, SIMILAR = 500, 4


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE) -> DataFrame:
    """(source_key, source_size, target) from rows of source_key and size.

    Targets share the mix by weight. One that would exceed ``MAX_PASSES`` times
    its source's size stops there, and the rest is shared among the others: all
    of these end at one level of words per weight, found from running sums over
    the sources in the order in which they reach their limits.
    """
    repeated = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy("source_key")
    sources = (sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.get(repeated, (F.row_number().over(order) - 1) % len(weights)))
               .withColumn("most", F.col("source_size") * float(MAX_PASSES)))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = sources.withColumn("level", left / open_weight)
    level = level.withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
                             .over(everything))
    return level.select("source_key", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def source_quotas(targets: DataFrame, blocks_per_source: int = BLOCKS_PER_SOURCE) -> DataFrame:
    """``targets`` with the blocks that each source gets and the words
    that one block is."""
    tier = Window.partitionBy("tier").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    targets = (targets.withColumn("tier", F.when(F.col("target") > 0, F.floor(F.log(float(SIMILAR), F.col("target")))))
               .withColumn("total", F.sum("target").over(tier))
               .withColumn("blocks", F.count("*").over(tier) * blocks_per_source))
    # A source's last block has a quotient near total / (2 * blocks), so twice its share holds all that can win.
    seats = F.ceil(2 * F.col("blocks") * F.col("target") / F.col("total")) + 1
    quotients = (targets.where("target > 0")
                 .select("source_key", "tier", "target", "blocks", F.explode(F.sequence(F.lit(0).cast("long"), seats)).alias("seat"))
                 .withColumn("rank", F.row_number().over(Window.partitionBy("tier").orderBy(
                     (F.col("target") / (2 * F.col("seat") + 1)).desc(), "source_key", "seat"))))
    quotas = quotients.where("rank <= blocks").groupBy("source_key").agg(F.count("*").alias("quota"))
    return (targets.join(quotas, "source_key", "left")
            .select("source_key", "source_size", "target", F.coalesce("quota", F.lit(0)).alias("quota"),
                    F.coalesce(F.col("total") / F.col("blocks"), F.lit(0.0)).alias("block")))


def mix_sources(docs: DataFrame, shards: int = SHARDS, seed: int = 11) -> DataFrame:
    """How much of each document the mix takes.

    Returns doc_id, size (words), source_size, target, taken (words, repeats
    counted), copies (how often the whole document is taken when none is cut:
    once for each pass that holds its middle) and shard (where its first word
    goes). Documents without words have size 0 and take nothing; null is a
    source of its own, the last. The same documents and seed give the same mix.
    """
    # A letter before the name keeps null apart from any name and after them all.
    key = F.coalesce(F.concat(F.lit("a"), "source"), F.lit("b"))
    sizes = cut_lineage(docs.select("doc_id", key.alias("source_key"), count_words(F.col("text")).alias("size")), "mix_sizes")
    quotas = cut_lineage(source_quotas(source_targets(sizes)), "mix_quotas")
    placed = shuffled_running_total(sizes, "source_key", "doc_id", F.col("size"), seed, "start").join(quotas, "source_key")
    # The words of its source that the mix takes, over all passes.
    placed = placed.withColumn("reach", F.least(
        F.round(F.col("quota") * F.col("block")).cast("long"), MAX_PASSES * F.col("source_size")))
    size, start = F.col("size"), F.col("start")
    passes = [F.col("reach") - p * F.col("source_size") - start for p in range(MAX_PASSES)]
    taken = sum((F.greatest(F.lit(0), F.least(size, x)) for x in passes), F.lit(0))
    copies = sum((F.when(2 * x > size, 1).otherwise(0) for x in passes), F.lit(0))
    shard = F.when(passes[0] > 0, F.floor(start * shards / F.col("reach")).cast("int"))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         copies.cast("int").alias("copies"), shard.alias("shard"))


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix as whole documents: each as often as it is taken, with all its columns."""
    copies = mix_sources(docs, seed=seed).where("copies > 0").select("doc_id", F.col("copies").alias("_copies"))
    return (docs.join(small_side(cut_lineage(copies, "mix_copies")), "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
