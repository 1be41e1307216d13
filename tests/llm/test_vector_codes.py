import hashlib
import math

import numpy as np
import pytest

from civiclens.llm import vector_codes as vc

from ..conftest import sf_dir


def brute_force(rows, parts, entries, rounds):
    """Plain Lloyd over Python integers: every part is compared with every entry in every round."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(near(v[p], books[p])[1], []).append(v[p])
            for k, found in members.items():
                books[p][k] = tuple(sum(x) // len(found) for x in zip(*found))
    last = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in x), [d for d, _ in x]) for i, x in last.items()}, books


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.integers(-4, 5, 8) / 2048]) for i in range(300)]  # few values, so that ties are common
    vectors += [(1000, None), (1001, [float("nan")] * 8), (1002, [float("inf")] + [0.0] * 7), (1003, [None] + [0.0] * 7), (1004, [60000.0] * 8)]
    rng.shuffle(vectors)
    vectors = [(int(i), v) for i, v in vectors]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, x int").repartition(5)
    got, books = vc.compress_vectors(df, parts=2, entries=40, rounds=3)
    expected, expected_books = brute_force(vectors, 2, 40, 3)
    assert books.tolist() == [[list(e) for e in b] for b in expected_books]
    assert {r.vec_id: (bytes(r.code), r.errors) for r in got.collect()} == expected
    assert vc.compress_vectors(df.limit(0))[0].count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_registered_codes(spark, tables):
    source = spark.read.parquet(f"{sf_dir(tables)}/embeddings.parquet").collect()
    labels = {r.vec_id: r.label for r in source}
    expected, books = brute_force([(r.vec_id, r.embedding) for r in source], 4, 256, 4)
    totals = {}
    for i, (_, errors) in expected.items():
        totals[labels[i]] = totals.get(labels[i], 0) + sum(errors)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vc.vector_codes(spark, sf_dir(tables)).collect()}
    assert got == {i: (code.hex(), sum(e), totals[labels[i]], digest) for i, (code, e) in expected.items()}
