"""Benchmark decontamination: find training text that repeats test items.

Every test item is cut into windows of 13 consecutive words (an item of fewer
words is one window). The hashes of these windows form a set that is broadcast
when its counted size allows it; a window of a training text is looked up in it
by a 64-bit hash and confirmed by a second, independent one.

Few windows need that look-up. Whichever window of a text is a test window, it
holds one short run of words that starts at a multiple of half the window. So
only those runs are compared with the runs of the test items, and only the
windows around a run that occurs there are looked up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.similar import small_side
from civiclens.llm.texts import bound, lower_ascii
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

WINDOW = 13
#: Up to so many test windows (about 50 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000
#: A document is contaminated if test windows cover at least this share of its words.
MIN_SHARE = 0.05
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(lower_ascii(text), _BETWEEN_WORDS), "")


def _run(hashes: Column, start: Column | int, length: int) -> Column:
    """``length`` items from ``start``, null where there are none. Reading them
    by place keeps this cheap: slice() would copy the whole array each time."""
    return F.array(*[F.get(hashes, start + k) for k in range(length)])


def _keys(run: Column) -> list[Column]:
    return [F.xxhash64(run).alias("key"), F.hash(run).alias("check")]


def _all_runs(items: DataFrame, length: Column | int, run: int) -> DataFrame:
    """(item_id, length, key, check) of every ``run`` words of the items."""
    starts = F.when(F.size("words") >= run, F.sequence(F.lit(0), F.size("words") - run))
    runs = items.select("item_id", F.explode(F.transform(starts, lambda i: _run(F.col("words"), i, run))).alias("run"))
    return runs.select("item_id", F.lit(length).alias("length"), *_keys(F.col("run")))


def _step_and_run(length: int) -> tuple[int, int]:
    """A window of ``length`` words holds a whole run that starts at a multiple of the step."""
    step = (length + 1) // 2
    return step, length - step + 1


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the test items.

    Returns doc_id, n_words, n_hit (words inside any test window that occurs),
    items (ids of the items with such windows, as sorted strings) and
    contaminated (``MIN_SHARE`` of the words or more are hit). Null and
    wordless texts have no words and are clean; an item listed twice counts
    once. ``doc_id`` identifies a document.
    """
    hashed = F.transform(normalised_words(F.col("text")), lambda w: F.xxhash64(w))
    tests = cut_lineage(benchmark.select("item_id", hashed.alias("words")).where(F.size("words") > 0)
                        .withColumn("length", F.least(F.size("words"), F.lit(window))), "test_items")
    sizes = {r[0]: r[1] for r in tests.groupBy("length").agg(F.sum(F.size("words"))).collect()}
    if not sizes:
        n_words = F.coalesce(F.size(normalised_words(F.col("text"))), F.lit(0)).cast("long")
        return docs.select("doc_id", n_words.alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast("array<string>").alias("items"), F.lit(False).alias("contaminated"))
    windows, seeds = [], []
    for length in sorted(sizes):
        of_length = tests.where(F.col("length") == length)
        windows.append(_all_runs(of_length, length, length))
        seeds.append(_all_runs(of_length, length, _step_and_run(length)[1]).drop("item_id", "check").distinct())
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    known = reduce(DataFrame.unionByName, windows).groupBy("length", "key", "check").agg(F.collect_set("item_id").alias("ids"))
    known_seeds = reduce(DataFrame.unionByName, seeds).withColumn("passes", F.lit(True))
    if small:
        known, known_seeds = F.broadcast(known), F.broadcast(known_seeds)

    def seed_places(words: Column) -> Column:
        """Every run to compare, with the words of all windows around it. The
        first item stands for the document, so that one pass over the texts
        gives all that is needed."""
        def place(length: int, start, key, around) -> Column:
            return F.struct(F.size(words).alias("n_words"), F.lit(length).alias("length"), start.cast("int").alias("start"),
                            key.cast("long").alias("key"), around.cast("array<bigint>").alias("around"))
        parts = [F.array(place(0, F.lit(None), F.lit(0), F.array()))]
        for length in sorted(sizes):
            step, run = _step_and_run(length)
            starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - run, F.lit(step)))
            parts.append(F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: place(
                length, i - (step - 1), F.xxhash64(_run(words, i, run)), _run(words, i - (step - 1), length + step - 1))))
        return F.concat(*parts)

    def windows_around(length: int) -> Column:
        return F.array(*[F.struct((F.col("start") + k).alias("start"), *_keys(_run(F.col("around"), k, length)))
                         for k in range(_step_and_run(length)[0])])

    # explode() would make Spark compute the array twice, to filter out empty ones.
    places = (docs.select("doc_id", F.explode_outer(bound(hashed, seed_places)).alias("x")).select("doc_id", "x.*")
              .join(known_seeds, ["length", "key"], "left").where("passes or length is null or length = 0").drop("key"))
    around = F.coalesce(*[F.when(F.col("passes") & (F.col("length") == n), windows_around(n)) for n in sorted(sizes)])
    inside = F.filter(around, lambda w: (w["start"] >= 0) & (w["start"] + F.col("length") <= F.col("n_words")))
    found = (places.select("doc_id", "n_words", "length", F.explode_outer(inside).alias("w"))
             .select("doc_id", "n_words", "length", "w.*").join(known, ["length", "key", "check"], "left"))
    span = F.when(F.col("ids").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    # A document has at most as many hits as words, so its list is bounded by its own length.
    hits = found.groupBy("doc_id").agg(
        F.coalesce(F.max("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.array_sort(F.collect_set(span)).alias("spans"), F.array_distinct(F.flatten(F.collect_set("ids"))).alias("ids"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct((acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["upto"]))).alias("n"),
                                F.greatest(acc["upto"], s["end"]).alias("upto")),
        lambda acc: acc["n"])
    return (hits.select("doc_id", "n_words", covered.cast("long").alias("n_hit"),
                        F.array_sort(F.transform("ids", lambda i: i.cast("string"))).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= MIN_SHARE * F.col("n_words"))))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = cut_lineage(benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(small_side(bad), "doc_id", "left_anti").select(docs.columns)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overlap of every document with the benchmark, item ids as a digest."""
    overlap = benchmark_overlap(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                          F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
