"""Prefix search on a stored index of name words."""

import itertools

from civiclens.sources.name_index import search_name_index, write_name_index


def test_prefixes_without_accents(spark, tmp_path):
    long_word = "Pedro" + "a" * 70
    # made-up people for the test
    people = spark.createDataFrame([("1", "Maria da Silva", None), ("2", "Mário Silveira", "José Mário"),
                                    ("3", long_word, None), ("4", None, None)], "id string, nome string, nome_civil string")
    queries = ["maria", "SILV", "mario jose", "da x", long_word[:72], ""]
    write_name_index(people, ["id"], ["nome", "nome_civil"], str(tmp_path))
    got = {(r.query, r.id) for r in search_name_index(spark, str(tmp_path), queries, ["id"]).collect()}
    assert got == {("SILV", "1"), ("SILV", "2"), (long_word[:72], "3"), ("maria", "1"), ("mario jose", "2")}


def test_equals_a_test_of_every_person(spark, tmp_path):
    # made-up names: every pair of these words, and repeated rows
    words = ["ana", "anabela", "bruno", "10", "d'avila", "ma%"]
    people = [(i, " ".join(pair)) for i, pair in enumerate(itertools.product(words, words))]
    write_name_index(spark.createDataFrame(people + people[:5], "id int, nome string"), ["id"], ["nome"], str(tmp_path))
    queries = ["a", "an ana", "anab b", "b a", "1", "d' m", "ma% ma%", "m_", "zz", "  "]
    want = {(q, i) for q in queries for i, name in people
            if q.split() and all(any(w.startswith(t) for w in name.split()) for t in q.split())}
    got = [tuple(r) for r in search_name_index(spark, str(tmp_path), queries, ["id"]).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_scan_skips_other_words(spark, tmp_path):
    people = spark.createDataFrame([(1, "Ana Lima"), (2, "Ana Reis")], "id int, nome string")
    write_name_index(people, ["id"], ["nome"], str(tmp_path))
    found = search_name_index(spark, str(tmp_path), ["ana li"], ["id"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(word,LI)" in plan  # the rarer word is looked up
    assert [r.id for r in found.collect()] == [1]


def test_nobody(spark, tmp_path):
    write_name_index(spark.createDataFrame([], "id int, nome string"), ["id"], ["nome"], str(tmp_path))
    found = search_name_index(spark, str(tmp_path), ["ana"], ["id"])
    assert found.columns == ["query", "id"] and found.count() == 0
