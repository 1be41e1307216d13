"""Keyed merges, duplicate removal, field rules and the privacy gate."""

from pyspark.sql import functions as F

from civiclens.operators.merge import merge_nodes, replace_rows, upsert_rows
from civiclens.operators.quality import dedup_first, privacy_gate
from civiclens.sources.tables import SEQ


def _seq(df):
    return df.withColumn(SEQ, F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))


def test_three_merge_rules_on_a_null(spark):
    stored = spark.createDataFrame([(1, 1, 2)], "k int, a int, b int")
    incoming = spark.createDataFrame([(1, None)], "k int, a int")
    up = upsert_rows(stored, incoming, ["k"]).collect()[0]
    assert (up.a, up.b, up.action) == (None, 2, "update")
    rep = replace_rows(stored, incoming, ["k"]).collect()[0]
    assert (rep.a, rep.b) == (None, None)
    rows = stored.withColumn("o", F.lit(1)).unionByName(
        incoming.withColumn("b", F.lit(None).cast("int")).withColumn("o", F.lit(2)))
    node = merge_nodes(rows, ["k"], ["a", "b"], F.col("o")).collect()[0]
    assert (node.a, node.b) == (1, 2)


def test_upsert_inserts_keeps_and_key_only(spark):
    stored = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    incoming = spark.createDataFrame([(2, "z"), (3, "w")], "k int, v string")
    got = {r.k: (r.v, r.action) for r in upsert_rows(stored, incoming, ["k"]).collect()}
    assert got == {1: ("x", "keep"), 2: ("z", "update"), 3: ("w", "insert")}
    keys_only = spark.createDataFrame([(2,), (4,)], "k int")
    got = {r.k: (r.v, r.action) for r in upsert_rows(stored, keys_only, ["k"]).collect()}
    assert got[2] == ("y", "update") and got[4] == (None, "insert")


def test_merge_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    incoming = spark.createDataFrame([(2, "z")], "k int, v string")
    once = upsert_rows(stored, incoming, ["k"]).drop("action")
    twice = upsert_rows(once, incoming, ["k"]).drop("action")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_first_occurrence_wins_then_field_rules(spark):
    rows = _seq(spark.createDataFrame([(7, "XYZ"), (7, "BA")], "k int, uf string").coalesce(1))
    kept, dups = dedup_first(rows, ["k"])
    kept = kept.collect()
    assert len(kept) == 1 and kept[0].uf == "XYZ" and kept[0].dup_count == 1
    assert [r.uf for r in dups.collect()] == ["BA"]
    valid = [r for r in kept if len(r.uf) <= 2]
    assert valid == []


def test_whole_row_duplicates_are_counted_not_copied(spark):
    df = spark.createDataFrame([("a", 1)] * 5 + [("b", 2), (None, None), (None, None)], "s string, n int")
    kept, dups = dedup_first(df)
    assert {(r.s, r.n, r.dup_count) for r in kept.collect()} == {("a", 1, 4), ("b", 2, 0), (None, None, 1)}
    assert {(r.s, r.n, r.dup_count) for r in dups.collect()} == {("a", 1, 4), (None, None, 1)}
    total = sum(r.dup_count for r in kept.collect()) + kept.count()
    assert total == df.count()


def test_privacy_gate_empties_a_table_with_one_bad_hash(spark):
    good = "a" * 64
    table = spark.createDataFrame([(i, good) for i in range(99)] + [(99, "A" * 64)], "id int, cpf_hash string")
    clean = spark.createDataFrame([(1, good)], "id int, cpf_hash string")
    gated, report = privacy_gate({"bad": table, "ok": clean})
    assert gated["bad"].count() == 0
    assert gated["ok"].count() == 1
    got = {r.table_name: (r.violations, r.emptied) for r in report.collect()}
    assert got == {"bad": (1, True), "ok": (0, False)}


def test_privacy_gate_finds_raw_ids(spark):
    # made-up ids for the test
    table = spark.createDataFrame([("52601815908", "x"), (None, "y")], "cpf_socio string, nome string")
    gated, _ = privacy_gate({"t": table})
    assert gated["t"].count() == 0


def test_record_contract_rules(spark):
    from civiclens.operators.record_contracts import Field, enforce_contract
    fields = [Field("id", "int", True), Field("nome", required=True), Field("valor", "money", True),
              Field("dia", "date"), Field("url", "url"), Field("voto", "enum", values=("Sim", "Não")),
              Field("ausente_na_tabela", "text", True)]
    df = spark.createDataFrame(
        [("1", "", "1.234,50", "2024-01-31", "https://x.example.org/a", " Sim "),
         ("x", None, "n/d", "31/01/2024", "ftp://x", "sim")],
        "id string, nome string, valor string, dia string, url string, voto string")
    valid, errors = enforce_contract(df, fields)
    assert valid.count() == 0
    got = [r.reason for r in errors.orderBy("id").collect()]
    assert got[0] == "missing:ausente_na_tabela"
    assert got[1] == ("bad:id; missing:nome; bad:valor; bad:dia; bad:url; bad:voto; missing:ausente_na_tabela")


def test_stored_intermediate_reads_back_whole(spark):
    from civiclens.session import cut_lineage, get_session
    assert get_session() is spark
    df = spark.range(1000).selectExpr("id", "id % 7 as g")
    stored = cut_lineage(df, "test")
    assert stored.exceptAll(df).count() == 0 and df.exceptAll(stored).count() == 0
    assert "Scan parquet" in stored._jdf.queryExecution().executedPlan().toString()


def test_numbering_spreads_a_hot_group_and_stays_dense(spark):
    from civiclens.operators.ranking import number_rows
    rows = [("hot", i % 97, i) for i in range(3000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, d int, x int")
    out = number_rows(df, ["g"], [F.col("d").desc(), F.col("x")], "seq", partitions=8)
    got = {(r.g, r.x): r.seq for r in out.collect()}
    for g in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [got[(g, r[2])] for r in ordered] == list(range(1, len(ordered) + 1))


def test_numbering_shuffles_rows_only_into_their_ranges(spark):
    from civiclens.operators.ranking import number_rows
    rows = [("a", 2), ("a", 1), ("a", 1), ("a", None), ("b", 5), (None, 1)]
    out = number_rows(spark.createDataFrame(rows, "g string, v int"), ["g"], [F.col("v").desc_nulls_last()], "seq", partitions=4)
    # rows without a group have no list to be numbered in
    assert sorted((r.g, r.seq, r.v) for r in out.collect()) == [("a", 1, 2), ("a", 2, 1), ("a", 3, 1), ("a", 4, None), ("b", 1, 5)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan
    empty = number_rows(spark.createDataFrame([], "g string, v int"), ["g"], [F.col("v")])
    assert empty.columns == ["g", "v", "seq"] and empty.count() == 0
