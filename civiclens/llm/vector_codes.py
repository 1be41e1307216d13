"""Compress vectors into a few bytes by product quantisation.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a codebook for its position. Lloyd's rounds move every entry
to the mean of the parts assigned to it. All arithmetic is in whole numbers, so
results don't depend on how rows are spread over tasks.

Late rounds move few entries. Each part keeps the exact distance to its entry:
while that entry stays where it was, only entries that moved can be nearer, and
only they are compared. Parts whose entry moved are compared with all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from civiclens.operators.groups import join_group_values
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger scaled components are set to this, so that squared distances fit 64 bits.
LIMIT = 1 << 26


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every entry."""
    if len(x) and 4 * x.shape[1] * max(np.abs(x).max(initial=0), np.abs(book).max(initial=0)) ** 2 < 1 << 53:
        x, book = x.astype(np.float64), book.astype(np.float64)  # whole numbers that floating point holds exactly
    return ((x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)).astype(np.int64)


def assign_parts(x: np.ndarray, book: np.ndarray, moved: np.ndarray, code: np.ndarray, error: np.ndarray) -> None:
    """Update entry and distance of every part in place; of equally near entries the first counts."""
    again = moved[code]
    if again.any():
        found = squared_distances(x[again], book)
        code[again], error[again] = found.argmin(1), found.min(1)
    active, rest = np.flatnonzero(moved), np.flatnonzero(~again)
    if len(active) and len(rest):
        found = squared_distances(x[rest], book[active])
        best, nearest = found.min(1), active[found.argmin(1)]
        better = (best < error[rest]) | ((best == error[rest]) & (nearest < code[rest]))
        code[rest[better]], error[rest[better]] = nearest[better], best[better]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _assigned(state: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with code and errors brought up to date."""
    parts, _, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), parts * width)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            errors = _matrix(batch.column("errors"), parts).copy()
            for p in range(parts):
                own_code, own_error = code[:, p].copy(), errors[:, p].copy()
                assign_parts(x[:, p * width:(p + 1) * width], books[p], moved[p], own_code, own_error)
                code[:, p], errors[:, p] = own_code, own_error
            written = pa.array([row.tobytes() for row in code.astype(np.uint8)], pa.binary())
            lists = pa.ListArray.from_arrays(np.arange(0, errors.size + 1, parts, dtype=np.int32), errors.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], written, lists], names=batch.schema.names)

    return cut_lineage(state.mapInArrow(assign, state.schema), "vector_codes")


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            x = _matrix(batch.column("x"), parts * width)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            for p in range(parts if len(x) else 0):
                order = np.argsort(code[:, p], kind="stable")
                used, first = np.unique(code[order, p], return_index=True)
                sums[p, used] += np.add.reduceat(x[order, p * width:(p + 1) * width], first)
                counts[p] += np.bincount(code[:, p], minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(v.astype(np.int64)) for v in (part, entry, counts[part, entry], *sums[part, entry].T)],
                                         names=names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    partial = state.select("x", "code").mapInArrow(add, ", ".join(f"{name} long" for name in names))
    books = books.copy()
    for row in partial.groupBy("part", "entry").agg(*[F.sum(name).alias(name) for name in names[2:]]).collect():  # one row for each entry
        books[row.part, row.entry] = np.array(row[3:], np.int64) // row.n
    return books


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: the columns of ``vectors`` but for embedding, with
    code (a byte for each part) and errors (squared distance of each part), and
    the codebooks by part, entry and component.

    ``entries`` is 256 at most. Vectors that are null or hold null, NaN or
    infinite components are left out, and so are those that differ in length
    from the one with the smallest vec_id; components beyond ``parts`` equal
    parts are ignored. The first ``entries`` vectors in order of vec_id start the
    codebooks. ``vec_id`` identifies a vector. Columns named x, code and errors
    are replaced.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    whole = lambda v: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(v.cast("double") * scale))).cast("long")
    rest = [c for c in vectors.columns if c not in ("embedding", "x", "code", "errors")]
    kept = (vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select(*rest, F.transform("embedding", whole).alias("x")))
    first = kept.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    length = len(first[0].x) if first else 0
    width = length // parts
    same = [r.x[:width * parts] for r in first if len(r.x) == length]
    books = np.array(same, np.int64).reshape(len(same), parts, width).transpose(1, 0, 2)
    start = kept.where(F.size("x") == length).select(
        *rest, F.slice("x", 1, width * parts).alias("x"), F.lit(bytes(parts)).alias("code"), F.array_repeat(F.lit(0).cast("long"), parts).alias("errors"))
    schema = StructType([*start.schema.fields[:-3], StructField("x", ArrayType(LongType())), StructField("code", BinaryType()), StructField("errors", ArrayType(LongType()))])
    state = start.to(schema)
    if not first or not width:
        return state.drop("x"), books
    moved = np.ones(books.shape[:2], bool)
    state = _assigned(state, books, moved)
    for _ in range(rounds):
        before, books = books, _means(state, books)
        moved = (books != before).any(2)
        if not moved.any():
            break
        state = _assigned(state, books, moved)
    return state.drop("x"), books


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    total = F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b)
    codes = codes.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), total.alias("error"))
    labels = cut_lineage(codes.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n")), "label_errors")
    return (join_group_values(codes, labels, "label", "n", codes.count())
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
