"""A stored index of name words, for prefix search.

Every word of a person's names has a row that also carries the person's other
words. So a search reads the rows of one of its words only, the rarest, and
tests the remaining words on them; lists are never intersected. Rows are stored
in the order of the words, so the scan skips all files and row groups that
hold none with the right beginning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.functions.text import name_key


def name_words(*names: str) -> Column:
    """The distinct words of all ``names``, accents and case ignored."""
    words = [F.coalesce(F.split(name_key(F.col(n)), r"\s+"), F.array().cast("array<string>")) for n in names]
    return F.array_distinct(F.filter(F.concat(*words), lambda w: w != ""))


def write_name_index(people: DataFrame, keys: Sequence[str], names: Sequence[str], path: str) -> None:
    """Store the index of ``people`` below ``path``, replacing an earlier one.

    Beside the rows of each word it holds how many rows each prefix has, which
    is counted over distinct words. People without a name have no rows.
    """
    rows = people.select(*keys, name_words(*names).alias("words")).distinct().withColumn("word", F.explode("words"))
    # The keys take part in the ranges, so a word that most people share is dealt over several files.
    rows.repartitionByRange("word", *keys).sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/words")
    counts = people.sparkSession.read.parquet(f"{path}/words").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    beginnings = F.transform(F.sequence(F.lit(1), F.length("word")), lambda n: F.left("word", n))
    prefixes = counts.select(F.explode(beginnings).alias("prefix"), "n").groupBy("prefix").agg(F.sum("n").alias("n"))
    prefixes.repartitionByRange("prefix").sortWithinPartitions("prefix").write.mode("overwrite").parquet(f"{path}/prefixes")


def search_name_index(spark: SparkSession, path: str, queries: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(query, keys) of the people whose names match each query: every word of
    the query begins some word of the names. A query without words matches
    nobody. ``queries`` are the searches of one request, so they are few.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string").select("query", name_words("query").alias("wanted"))
    wanted = {r["query"]: r["wanted"] for r in asked.collect() if r["wanted"]}
    known = spark.read.parquet(f"{path}/prefixes").filter(F.col("prefix").isin(sorted({w for words in wanted.values() for w in words})))
    counts = {r["prefix"]: r["n"] for r in known.collect()}  # at most one row for each word asked for
    rarest = {q: min(words, key=lambda w: (counts[w], w)) for q, words in wanted.items() if all(w in counts for w in words)}
    rows = spark.read.parquet(f"{path}/words")
    if not rarest:
        return rows.limit(0).select(F.lit("").alias("query"), *keys)
    begins = {w: F.col("word").startswith(w) for w in sorted(set(rarest.values()))}
    matches = [F.when(begins[word] & reduce(Column.__and__, [_begins_one(w) for w in wanted[q]]), F.lit(q)) for q, word in rarest.items()]
    found = rows.filter(reduce(Column.__or__, begins.values())).select(F.explode(F.array_compact(F.array(*matches))).alias("query"), *keys)
    return found.distinct()


def _begins_one(prefix: str) -> Column:
    return F.exists("words", lambda w: w.startswith(prefix))
