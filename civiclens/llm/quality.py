"""Quality rules for documents: length, repetition and divergence from the
usual text of a language.

A document's characters by class and its common words are counted and compared,
by Jensen-Shannon distance, with the same counts over all documents of its
language that pass the base rules. Text that is far from both usual
distributions, such as symbol noise, lists or shouting, is rejected; documents
too short for a stable count are not judged by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.texts import bound, split_words
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Frequent words of English, German, French and Spanish.
COMMON_WORDS = """the of and to in is that it for on with as by be this from was are
der die und das den mit sich auf für nicht ein eine von zu ist
le la les des et un une du que qui dans pour par sur est
el los las y en del se con no su para al lo""".split()
#: Distances from 0 to 1 above which a histogram is unusual, and the words that a document needs to be judged by it.
MAX_CHARACTER_DISTANCE, MIN_WORDS_FOR_CHARACTERS = 0.25, 50
MAX_WORD_DISTANCE, MIN_WORDS_FOR_WORDS = 0.32, 150


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice."""
    def count(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(0), F.size(hashes) - WINDOW))
        return bound(F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])), in_windows)

    def in_windows(keys: Column) -> Column:
        in_order = F.sort_array(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("start"))))
        # Most texts repeat no window, which a set of the keys shows at once.
        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), bound(in_order, covered)).otherwise(0)

    def covered(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: w["key"].eqNullSafe(F.get(windows, i - 1)["key"]) | w["key"].eqNullSafe(F.get(windows, i + 1)["key"]))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda w: w["start"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
            lambda acc, s: F.struct((acc["n"] + s + WINDOW - F.greatest(s, acc["upto"])).alias("n"), (s + WINDOW).alias("upto")),
            lambda acc: acc["n"])

    return F.coalesce(bound(F.transform(words, lambda w: F.xxhash64(w)), count), F.lit(0)).cast("long")


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules use, for each document."""
    # Small letters are most of a text; the other classes are counted in what remains without them.
    text = F.coalesce("text", F.lit(""))
    words = split_words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def classes(rest: Column) -> Column:
        n = lambda pattern: F.length(rest) - F.length(_without(rest, pattern))
        blank, upper, digit, mark = n(r"[\x20\x09-\x0D]+"), n(r"\p{Lu}+"), n(r"\p{N}+"), n(r"[.,;:!?'\"()\x2D]+")
        return F.struct(blank.alias("blank"), n(r"[#*$%&|<>]+").alias("symbols"),
                        F.array(F.length(text) - F.length(rest), blank, upper, digit, mark,
                                F.length(rest) - blank - upper - digit - mark).alias("characters"))

    def common(words: Column) -> Column:
        found = F.filter(F.transform(words, lambda w: F.lower(w)), lambda w: w.isin(COMMON_WORDS))
        # Each word stands between two blanks of its own, so removing it shortens the text by a fixed length.
        def counts(found: Column) -> Column:
            return F.array(*[((F.length(found) - F.length(F.replace(found, F.lit(f" {w} ")))) / (len(w) + 2)).cast("int") for w in COMMON_WORDS])
        joined = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
        return F.struct(F.size(words).alias("n_words"), repeated_words(words).alias("n_repeat_words"),
                        F.concat(F.array(F.size(words) - F.size(found)), bound(joined, counts)).alias("common"))

    return (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.length(text).alias("length"),
                        bound(_without(text, r"\p{Ll}+"), classes).alias("c"), bound(words, common).alias("w"),
                        bound(F.transform(lines, lambda line: F.xxhash64(line)), lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
            .select("doc_id", "lang", F.col("w.n_words").cast("long").alias("n_words"), (F.col("length") - F.col("c.blank")).cast("long").alias("word_chars"),
                    F.col("c.symbols").cast("long").alias("n_symbols"), F.col("n_dup_lines").cast("long").alias("n_dup_lines"),
                    "w.n_repeat_words", "c.characters", "w.common")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))))


def distance(counts: Column, usual: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms."""
    def share(x: Column) -> Column:
        return bound(F.aggregate(x, F.lit(0.0), lambda total, n: total + n), lambda total: F.transform(x, lambda n: n / F.greatest(total, F.lit(1e-9))))
    entropy = lambda p: F.when(p > 0, -p * F.log2(p)).otherwise(0.0)
    parts = F.zip_with(share(counts), share(usual), lambda p, q: entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of every document, its distances and whether it is kept.

    Null and empty texts have no words and fail the base rules. Documents
    without a language are compared with each other, and a language without any
    document that passes the base rules judges none.
    """
    measured = cut_lineage(measure(docs), "quality")
    sums = lambda column, n: F.array(*[F.sum(F.get(column, i)) for i in range(n)])
    usual = measured.where("not base_failed").groupBy("lang").agg(
        sums("characters", 6).alias("usual_characters"), sums("common", len(COMMON_WORDS) + 1).alias("usual_common"))
    judged = measured.join(usual, "lang", "left").select(
        measured["*"], F.coalesce(distance(F.col("characters"), F.col("usual_characters")), F.lit(0.0)).alias("character_distance"),
        F.coalesce(distance(F.col("common"), F.col("usual_common")), F.lit(0.0)).alias("word_distance"))
    unusual = (((F.col("n_words") >= MIN_WORDS_FOR_CHARACTERS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE))
               | ((F.col("n_words") >= MIN_WORDS_FOR_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)))
    return judged.withColumn("kept", ~F.col("base_failed") & ~unusual).drop("characters", "common", "lang")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")
