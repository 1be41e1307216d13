"""Toxicity scores from a lexicon of abusive terms and their context.

Words are matched with the lexicon even when misspelled. The words around a
match tell whether it is quoted or reported rather than said, or aimed at
somebody. A logistic model turns what a document holds of each into a score. The
shipped terms are extended by terms and beginnings of words that labelled
documents show to be toxic, which covers other languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from civiclens.llm.fuzzy_terms import TermMatcher
from civiclens.llm.shingles import WordHasher, shingle_counts
from civiclens.llm.similar import small_side
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

#: Common insults; labelled documents add what else a corpus uses.
TERMS = ["clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless"]
#: Words that differ from one of these terms by few letters. Labelled documents add those of other terms.
ORDINARY = """blown boron brash closer crash crown discussing disguising flown idiom laser loner looser loses lover lower mirthless poser
thrash""".split()
REPORTING = frozenset("called calling insult quote quoted said says term word wrote".split())
ADDRESS = frozenset("you your yours you're du dich dein tu toi ton vous usted tú te".split())
#: Labelled documents that the lexicon and the model are fitted on, at most.
TRAINING_DOCS = 20_000
#: A learnt term occurs in so many different toxic documents, and in hardly any clean one.
MIN_TOXIC, MIN_PRECISION = 5, 0.95
MAX_LEARNT = 5_000
#: A word that occurs in so many different clean documents, and mostly in clean ones, is no misspelling.
MIN_CLEAN = 5
_PREFIXES = range(4, 9)
_CONTEXT = 6
_TOKEN = re.compile(r"""[^\W_]+|["“”„«»]""")
_QUOTES = frozenset('"“”„«»')
#: Weights where no labelled documents can be had: each said term counts much, a quoted one hardly.
DEFAULT_MODEL = [-3.0, 3.0, 0.3, 1.0, 1.0]


def features(text: str | None, matcher: TermMatcher) -> list[float]:
    """1 and the logarithmic counts of said, quoted, misspelled and aimed terms."""
    tokens = _TOKEN.findall((text or "").lower())
    said = quoted = misspelled = aimed = 0
    for at, match in enumerate(map(matcher.__getitem__, tokens)):
        if match:
            before, after = tokens[max(0, at - _CONTEXT):at], tokens[at + 1:at + 1 + _CONTEXT]
            if (_QUOTES.intersection(before) and _QUOTES.intersection(after)) or REPORTING.intersection(before):
                quoted += 1
            elif match[1]:
                misspelled += 1
            else:
                said += 1
            aimed += bool(ADDRESS.intersection(before + after))
    return [1.0, *np.log1p([said, quoted, misspelled, aimed]).tolist()]


def count_terms(sample: DataFrame) -> DataFrame:
    """(term, toxic, n): in how many documents each word and beginning of a
    word (with ``*``) occurs, and in how many toxic ones.

    Near copies of one document would make all its words look toxic, so
    documents count once for each smallest shingle hash, which copies share.
    """
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHasher()
        for batch in batches:
            out = {"term": [], "sketch": [], "toxic": []}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = {w for w in _TOKEN.findall((text or "").lower()) if len(w) >= _PREFIXES[0]}
                found = words | {w[:n] + "*" for w in words for n in _PREFIXES if len(w) >= n}
                shingles, _ = shingle_counts(hashes(text))
                out["term"] += found
                out["sketch"] += [int(shingles[0] >> np.uint64(1))] * len(found) if len(shingles) else []
                out["toxic"] += [int(toxic)] * len(found)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("term", pa.string()), ("sketch", pa.int64()), ("toxic", pa.int64())]))

    return (sample.select("text", "toxic").mapInArrow(terms, "term string, sketch long, toxic long")
            .groupBy("term", "sketch").agg(F.max("toxic").alias("toxic"))
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
            .where(f"toxic >= {MIN_TOXIC} or n - toxic >= {MIN_CLEAN}"))


def learn_terms(counts: DataFrame) -> list[str]:
    """Words and beginnings of words (with ``*``) that mark toxic documents."""
    rows = (counts.where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_PRECISION * F.col("n")))
            .orderBy(F.desc("toxic"), "term").limit(MAX_LEARNT).collect())
    found = {r.term: r.toxic for r in rows}
    begins = lambda term: {term[:n] + "*" for n in _PREFIXES if n < len(term.rstrip("*"))} | ({term + "*"} - {term + "**"})
    # A beginning that one word explains says no more than that word.
    most = {}
    for term in found:
        if not term.endswith("*"):
            for start in begins(term):
                most[start] = max(most.get(start, 0), found[term])
    useful = {t for t in found if not t.endswith("*") or most.get(t, 0) < 0.8 * found[t]}
    return sorted(t for t in useful if not begins(t) & useful)


def learn_ordinary(counts: DataFrame, terms: list[str]) -> list[str]:
    """Words of clean documents that would pass for misspelled terms."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms)
        for batch in batches:
            yield batch.filter(pa.array([bool((matcher[w] or ("", 0))[1]) for w in batch.column(0).to_pylist()], pa.bool_()))

    clean = counts.where((F.col("n") - F.col("toxic") >= MIN_CLEAN) & (F.col("n") > 2 * F.col("toxic")) & ~F.col("term").endswith("*"))
    return [r.term for r in clean.select("term").mapInArrow(near, "term string").collect()]  # words of the training documents at most


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 30) -> list[float]:
    """Weights of a logistic model, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
    return w.tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> tuple[list[str], list[float], list[str]]:
    """The lexicon, the model's weights and ordinary words, from at most ``training_docs``
    labelled documents. Unlabelled ones are ignored; without examples of both
    kinds the shipped terms and weights hold."""
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_docs))
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_sample")
    counts = cut_lineage(count_terms(sample), "term_counts")
    terms = sorted({*TERMS, *learn_terms(counts)})
    ordinary = sorted({*ORDINARY, *learn_ordinary(counts, terms)})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, ordinary)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"x": [features(t, matcher) for t in batch.column("text").to_pylist()],
                                              "y": [float(y) for y in batch.column("toxic").to_pylist()]})

    rows = sample.select("text", "toxic").mapInArrow(measure, "x array<double>, y double").collect()
    y = np.array([r.y for r in rows])
    return terms, fit_logistic(np.array([r.x for r in rows]), y) if len(set(y)) == 2 else DEFAULT_MODEL, ordinary


def score_toxicity(docs: DataFrame, terms: list[str] = TERMS, model: list[float] = DEFAULT_MODEL,
                   ordinary: list[str] = ORDINARY) -> DataFrame:
    """``docs`` with score, from 0 to 1. Null and empty texts hold no term and
    get the score of clean ones. A column named score is replaced."""
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, ordinary)
        for batch in batches:
            x = np.array([features(t.as_py(), matcher) for t in batch.column("text")]).reshape(-1, len(model))
            scores = 1 / (1 + np.exp(-np.clip(x @ np.array(model), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score of every document, from labels of those that aren't held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return (score_toxicity(docs, *fit_toxicity(docs, labels))
            .select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    scored = score_toxicity(docs.select("doc_id", "text"), *fit_toxicity(docs, labels))
    toxic = cut_lineage(scored.where("score >= 0.5").select("doc_id"), "toxic_documents")
    return docs.join(small_side(toxic), "doc_id", "left_anti").select(docs.columns)
