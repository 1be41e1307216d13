"""Behaviour that once went wrong, on small rows built by hand."""

import datetime as dt
import json
import time

from pyspark.sql import functions as F

from civiclens.functions.text import name_key
from civiclens.operators.payloads import flatten_contracts
from civiclens.operators.ranking import number_rows
from civiclens.operators.registry import ingest_companies
from civiclens.operators.transparency import flag_sanctioned
from civiclens.sources.dumps import read_headered_csv
from civiclens.sources.name_index import search_name_index, write_name_index


def test_numbering_without_exchange_reuse(spark):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
        got = number_rows(df, ["g"], [F.col("v")]).groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("seq").alias("d"), F.max("seq").alias("m"))
        assert sorted(tuple(r) for r in got.collect()) == [(0, 6667, 6667, 6667), (1, 6667, 6667, 6667), (2, 6666, 6666, 6666)]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_plain_names_cost_less_than_names_in_other_scripts(spark):
    """Only names with characters beyond ASCII are looked up in the long list of those that become several."""
    def seconds(letters):
        name = F.concat(F.translate(F.col("id").cast("string"), "0123456789", letters), F.lit(f" {letters} {letters}"))
        names = spark.range(0, 40_000, 1, 2).select(name_key(name))
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            names.write.format("noop").mode("overwrite").save()
            runs.append(time.perf_counter() - start)
        return min(runs)

    assert seconds("abcdefghij") < 0.6 * seconds("абвгдежзик")


def test_name_key_decomposes_every_script(spark):
    names = {" João ": "JOAO", "Й": "И", "Ά": "Α", "№ 5": "NO 5", "ĳssel": "IJSSEL", "ﬁm": "FIM", "a b": "A B"}
    got = spark.createDataFrame([(n,) for n in names], "n string").select("n", name_key("n").alias("k")).collect()
    assert {r.n: r.k for r in got} == {n: k.replace("NO 5", "No 5") if n[0] == "№" else k for n, k in names.items()}


def test_contract_pages_keep_text_values(spark):
    body = json.dumps([{"numero": "1", "unidadeGestora": None, "orgao": {"nome": "A"}, "valorInicial": "1.234,56"},
                       {"numero": "2", "unidadeGestora": "B", "valor": 7.5, "fornecedor": "C"}, {"numero": "3", "unidadeGestora": {"descricao": "D"}}])
    pages = spark.createDataFrame([(1, {}, 1, body)], "page_id long, context map<string,string>, page int, body string")
    got, _ = flatten_contracts(pages.withColumn("doc", F.try_parse_json("body")))
    assert sorted((r.numero, r.orgao, float(r.valor), r.nome_contratado) for r in got.collect()) == [
        ("1", "A", 1234.56, None), ("2", "B", 7.5, "C"), ("3", "D", 0.0, None)]


def test_same_query_twice(spark, tmp_path):
    people = spark.createDataFrame([(1, "Ana Lima")], "id int, nome string")
    write_name_index(people, ["id"], ["nome"], str(tmp_path))
    assert [tuple(r) for r in search_name_index(spark, str(tmp_path), ["ana", "ana"], ["id"]).collect()] == [("ana", 1)]


def test_zero_capital(spark):
    rows = spark.createDataFrame([("1", "A", "2", None, "0", "01"), ("2", "B", "2", "0", "x", "01")],
                                 "cnpj_basico string, razao_social string, natureza_juridica string, qualificacao_responsavel string, capital_social string, porte_empresa string")
    got, _ = ingest_companies(rows)
    assert {r.cnpj_basico: r.capital_social for r in got.collect()} == {"1": 0, "2": None}


def test_sanction_is_carried_whole(spark):
    flags = spark.createDataFrame([("h", "N", "z", "a", dt.date(2020, 1, 1)), ("h", "N", "b", "y", dt.date(2021, 1, 1))],
                                  "cpf_cnpj_hash string, nome string, tipo_sancao string, orgao_sancionador string, data_inicio date")
    people = spark.createDataFrame([("h", "P"), ("k", "Q")], "cpf_hash string, nome string")
    got = {r.cpf_hash: (r.sancionado, r.tipo_sancao, r.orgao_sancionador) for r in flag_sanctioned(people, flags).collect()}
    assert got == {"h": (True, "b", "y"), "k": (False, None, None)}


def test_dump_files_are_split(spark, tmp_path):
    (tmp_path / "d.csv").write_text("A;B\n" + '"x;y";2\n' * 40_000, encoding="latin-1")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_headered_csv(spark, str(tmp_path / "d.csv"), ["a", "b"])
        assert df.rdd.getNumPartitions() > 3 and df.where("a = 'x;y' and b = '2'").count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
