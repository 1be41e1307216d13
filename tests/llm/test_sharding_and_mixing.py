import numpy as np
import pytest
from pyspark.sql import functions as F

from civiclens.llm.mixing import mix_sources, mixed_documents
from civiclens.llm.running import shuffled_running_total
from civiclens.llm.sharding import _successes, communication_matrix, shard_rows


@pytest.fixture
def stored(spark, tmp_path):
    """Write rows as a table, so that its partitions are read alike each time."""
    def store(rows, schema, files=3):
        path = str(tmp_path / f"t{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.parquet(path)
    return store


def test_matrix_keeps_partition_sizes_and_balances_shards():
    sizes = {0: 100, 3: 1, 5: 57, 9: 0}
    matrix = communication_matrix(sizes, 7, seed=1)
    assert {p: sum(row) for p, row in matrix.items()} == sizes
    columns = np.array(list(matrix.values())).sum(0)
    assert columns.max() - columns.min() <= 1 and columns.sum() == 158


def test_large_decks_are_dealt_with_the_right_mean():
    rng = np.random.default_rng(0)
    drawn = [_successes(rng, 3 * 10**9, 10**9, 1000) for _ in range(300)]
    assert abs(np.mean(drawn) - 750) < 3


def test_every_row_gets_one_slot(stored):
    rows = [(i % 40, None if i % 5 == 0 else "x" * (i % 3), 9, 9) for i in range(101)]  # ids repeat
    out = shard_rows(stored(rows, "doc_id int, text string, shard int, slot int"), shards=8).toPandas()
    assert len(out) == 101 and sorted(out.doc_id) == sorted(r[0] for r in rows)
    for _, shard in out.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and len(shard) in (12, 13)


def test_shards_of_an_empty_table(stored):
    assert shard_rows(stored([], "doc_id int, text string")).count() == 0


def test_shards_mix_neighbours(stored):
    out = shard_rows(stored([(i, "") for i in range(2000)], "doc_id int, text string", 1), shards=4)
    means = [r[1] for r in out.groupBy("shard").agg(F.avg("doc_id")).collect()]
    assert len(means) == 4 and all(850 < m < 1150 for m in means)


def test_running_total_over_blocks(spark, monkeypatch):
    import civiclens.llm.running as running
    monkeypatch.setattr(running, "ROWS_PER_BLOCK", 10)
    df = spark.createDataFrame([("a" if i % 3 else "b", i, i % 4) for i in range(300)], "g string, i int, n int")
    out = shuffled_running_total(df, "g", "i", F.col("n"), 1, "before").toPandas()
    for _, group in out.groupby("g"):
        ends = sorted(zip(group.before, group.before + group.n))
        assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ("a", "b", "c", None)[i % 4]) for i in range(400)] + [(1000, None, "a"), (1001, " \t", "b")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    out = mix_sources(docs).toPandas().merge(docs.toPandas()[["doc_id", "source"]], on="doc_id")
    sizes = {s: out[out.source.isna() if s is None else out.source == s]["size"].sum() for s in ("a", "b", "c", None)}
    # By hand: weights 5, 2, 1, 5 share 1.5 times all words; what exceeds twice a source goes to the others.
    total, weights = 1.5 * sum(sizes.values()), {"a": 5, "b": 2, "c": 1, None: 5}
    target, free = {}, dict(weights)
    while True:
        level = (total - sum(target.values())) / sum(free.values())
        over = [s for s in free if level * free[s] > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 2 * sizes[s]
            del free[s]
    target |= {s: level * w for s, w in free.items()}
    for s in sizes:
        part = out[out.source.isna() if s is None else out.source == s]
        assert part.target.iloc[0] == pytest.approx(target[s])
        assert part.taken.sum() == pytest.approx(target[s], rel=0.01)
    assert (out.taken <= 2 * out["size"]).all() and len(out) == len(rows)
    again = mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(out.doc_id, out.taken))


def test_small_sources_stay_in_the_mix(spark):
    rows = [(i, "w " * 4000, "a") for i in range(50)] + [(100 + i, "w " * 5, "b") for i in range(4)] + [(200, "w", "c")]
    out = mix_sources(spark.createDataFrame(rows, "doc_id int, text string, source string"))
    taken = {r.source_size: (r.taken, r.target) for r in out.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()}
    assert taken[20] == (40, 40) and taken[1] == (2, 2)
    assert taken[200_000][0] == pytest.approx(taken[200_000][1], rel=0.01)


def test_mixed_documents_repeat_whole(spark):
    docs = spark.createDataFrame([(i, "a b c", "s" if i else "t", i) for i in range(50)], "doc_id int, text string, source string, taken int")
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    counts = {r[0]: r[1] for r in out.groupBy("doc_id").count().collect()}
    assert max(counts.values()) <= 2 and abs(sum(counts.values()) - 75) <= 2
    assert mixed_documents(docs.limit(0)).count() == 0
