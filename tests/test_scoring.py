"""The consistency score, its parts, and the transparency jobs that feed it."""

import datetime as dt
import hashlib
import json

import pytest

from civiclens.operators import scoring as S
from civiclens.plans import scoring, transparency

DAY = dt.date(2024, 6, 1)


def test_vote_shift_leaves_the_day_itself_out(spark):
    at = lambda days: dt.datetime(2024, 6, 1) + dt.timedelta(days=days)
    votes = [("p", "01", at(-181), "Sim"), ("p", "01", at(-180), "Não"), ("p", "01", at(-1), "Sim"), ("p", "01", at(0), "Não"), ("p", "01", at(180), "Sim"),
             ("q", "01", at(-1), "Sim")]
    given = [("p", "01", DAY), ("p", "01", DAY), ("q", "01", DAY), ("p", "02", DAY), ("p", "01", None)]
    got = S.vote_shift(spark.createDataFrame(votes, "person_id string, setor string, data timestamp, voto string"),
                       spark.createDataFrame(given, "person_id string, setor string, data date")).collect()
    assert [tuple(r) for r in got] == [("p", "01", DAY, 0.5, 1.0)]


def test_changes_between_scores(spark):
    rows = [("p", DAY, 900), ("p", dt.date(2024, 5, 1), 1000), ("q", DAY, 10)]
    got = S.with_changes(spark.createDataFrame(rows, "person_id string, as_of date, score int")).collect()
    assert {(r.person_id, r.score): r.variacao for r in got} == {("p", 1000): None, ("p", 900): -100, ("q", 10): None}


@pytest.fixture
def small_score(spark, tmp_path, monkeypatch):
    """Three officials and one candidate with deductions worked out by hand."""
    people = spark.createDataFrame([("camara", "1", "a"), ("senado", "2", "a"), ("camara", "3", "b"), ("senado", "4", "c"), ("tse", "5", "t")],
                                   "source string, id_externo string, person_id string")
    taken = spark.createDataFrame([("a", "patrimonio", 250, "x=1"), ("a", "voto_doador", 250, "x=2"), ("a", "contrato_familiar", 150, "x=3"),
                                   ("b", "gabinete_familiar", 50, "x=4"), ("t", "patrimonio", 9, "x=5")], "person_id string, dimensao string, points int, metrica string")
    monkeypatch.setattr(scoring, "person_records", lambda *a: people)
    monkeypatch.setattr(scoring, "deductions", lambda *a: taken)
    spark.createDataFrame([(DAY,)], "run_date date").write.parquet(f"{tmp_path}/legislators.parquet")
    return str(tmp_path)


def test_every_score_job_agrees(spark, small_score):
    job = {r.person_id: (r.score, r.banda) for r in scoring.consistency_score_job(spark, small_score).collect()}
    assert job == {"a": (350, "Baixo"), "b": (950, "Alto"), "c": (1000, "Alto")}
    assert {r.person_id: (r.score, r.banda) for r in scoring.consistency_score(spark, small_score).collect()} == job
    assert {(r.ponta, r.person_id) for r in scoring.score_extremes(spark, small_score, 1).collect()} == {("maior", "c"), ("menor", "a")}
    found = scoring.score_findings(spark, small_score).collect()
    assert {(r.person_id, r.dimensao, r.score_impacto) for r in found} == {
        ("a", "patrimonio", 250), ("a", "voto_doador", 250), ("a", "contrato_familiar", 150), ("b", "gabinete_familiar", 50)}


def test_history_builds_up_and_replaces_a_date(spark, small_score, tmp_path):
    for day in (dt.date(2024, 1, 1), DAY, DAY):
        got = scoring.score_history(spark, small_score, f"{tmp_path}/history", day)
    assert sorted((r.as_of.month, r.variacao) for r in got.filter("person_id = 'a'").collect()) == [(1, None), (6, 0)]


def pages(spark, folder, rows):
    # People, acts and ids made up for these tests.
    rows = [(i, "x", endpoint, context, 1, dt.datetime(2024, 1, day), body if isinstance(body, str) else json.dumps(body))
            for i, (endpoint, context, day, body) in enumerate(rows)]
    spark.createDataFrame(rows, "page_id long, source string, endpoint string, context map<string,string>, page int, fetched_at timestamp, body string") \
        .write.mode("overwrite").parquet(f"{folder}/portal_pages.parquet")


def test_only_relatives_in_the_own_office_count(spark, tmp_path):
    act = lambda cpf, office, kind="Nomeacao": {"nome": " Ana ", "cpf": cpf, "cargo": "X", "tipo": kind, "orgao": office, "data_publicacao": "2024-01-02"}
    pages(spark, tmp_path, [("atos-pessoal", {}, 1, [
        act("111.111.111-11", "GABINETE DO DEPUTADO JOÃO LIMA "), act("11111111111", "Gabinete do Deputado João Lima"), act("22222222222", "Gabinete do Senador João Lima"),
        act("33333333333", "Agência Nacional"), act("44444444444", "Gabinete do Deputado João Lima"), act("123", None), act(None, None)]), ("atos-pessoal", {}, 1, "[{")])
    spark.createDataFrame([("camara", 1, "João Lima"), ("senado", 9, "Rui Reis")], "source string, legislator_id long, nome string").write.parquet(f"{tmp_path}/legislators.parquet")
    kin = [(1, "camara", c) for c in ("11111111111", "22222222222", "33333333333", "55555555555")] + [(9, "senado", "44444444444")]
    spark.createDataFrame(kin, "official_id long, official_source string, relative_cpf string").write.parquet(f"{tmp_path}/relatives.parquet")
    got = transparency.family_hiring(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("camara", 1, 1, 0.2, 50)]
    assert transparency.conform_appointments(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 5
    assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()) == ["corpo nao e JSON", "cpf invalido"]


def test_amendments_keep_the_latest_record(spark, tmp_path):
    one = lambda paid, author: {"codigoEmenda": "1", "autor": author, "valorPago": paid, "beneficiario": {"cnpjCpf": "12.345.678/0001-99"}}
    pages(spark, tmp_path, [("emendas", {"ano": "2020"}, 2, [one("1.000,50", None), {"autor": "sem numero"}]), ("emendas", {"ano": "2020"}, 1, [one(7, "A")])])
    for version, action in ((1, "insert"), (2, "update")):
        got = [(r.numero, float(r.valor_pago), r.autor_nome, r.beneficiario_raiz) for r in transparency.amendment_refresh(spark, str(tmp_path), f"{tmp_path}/store").collect()]
        assert got == [("1", 1000.5, None, "12345678")]
        counts = spark.read.parquet(f"{tmp_path}/store/counts/v={version:06d}").collect()
        assert {r.action: r.rows for r in counts} == {action: 1, "reject": 1}


def test_caucus_members_over_pages(spark, tmp_path):
    head = lambda title: {"frente_id": "5", "titulo": title, "id_legislatura": "57"}
    pages(spark, tmp_path, [("frentes/membros", head("old"), 1, {"dados": [{"id": 3}, {"id": 0}, {"id": None}]}), ("frentes/membros", head("new"), 2, {"dados": [{"id": 3}, {"id": 1}]}),
                            ("frentes/membros", {"frente_id": "6", "titulo": "t", "id_legislatura": "57"}, 1, {"dados": []}), ("frentes/membros", {"frente_id": "7"}, 1, "{")])
    got = {r.frente_id: (r.titulo, r.membros) for r in transparency.assemble_caucuses(spark, str(tmp_path)).collect()}
    assert got == {5: ("new", [1, 3]), 6: ("t", [])}


def test_wealth_reads_assets_and_candidates_once(spark, tmp_path):
    # People, ids and amounts made up for this test.
    spark.createDataFrame([("10", 2018, "2018", "Ana", "11111111111", "1", "SENADOR", "P", "SP", "APTO", "ELEITO")],
                          "sq_candidato string, dump_year int, ano_eleicao string, nm_candidato string, nr_cpf_candidato string, nr_candidato string, ds_cargo string, "
                          "sg_partido string, sg_uf string, ds_situacao_candidatura string, ds_sit_tot_turno string").write.parquet(f"{tmp_path}/candidates.parquet")
    spark.createDataFrame([("10", 2018, "2018", "Casa", "x", "100,00"), ("10", 2018, "2022", "Casa", "x", "300,00")],
                          "sq_candidato string, dump_year int, ano_eleicao string, ds_tipo_bem_candidato string, ds_bem_candidato string, vr_bem_candidato string") \
        .write.parquet(f"{tmp_path}/assets.parquet")
    spark.sql("select '11111111111' cpf, 2020 ano, 'x' orgao, 50.00bd valor_bruto").write.parquet(f"{tmp_path}/salaries.parquet")
    people = spark.createDataFrame([("tse", "10", "p", hashlib.sha256(b"s:11111111111").hexdigest())], "source string, id_externo string, person_id string, cpf_hash string")
    got = scoring.wealth_vs_income(spark, str(tmp_path), "s", people)
    assert [(r.person_id, r.crescimento, r.remuneracao, r.points) for r in got.collect()] == [("p", 200, 50, 188)]
    assert not [f for f in got.inputFiles() if "assets.parquet" in f or "candidates.parquet" in f]


def test_only_votes_on_bills_with_an_industry_are_conformed(spark, tmp_path, monkeypatch):
    at = dt.datetime(2024, 6, 1)
    votes = [(1, "camara", "a", at, 7, "Sim", 1, 0, DAY), (1, "camara", "b", at, 8, "Sim", 1, 0, DAY), (1, "camara", "c", at, None, "Sim", 1, 0, DAY),
             (1, "camara", "d", at, 7, "Sim", 1, 0, DAY), (2, "camara", "d", at, None, "?", 1, 1, DAY)]
    spark.createDataFrame(votes, "legislator_id long, source string, id_votacao string, data timestamp, id_proposicao long, voto string, page int, pos int, run_date date") \
        .write.parquet(f"{tmp_path}/votes.parquet")
    spark.createDataFrame([(7, "01"), (7, "02"), (7, "02")], "id_proposicao long, divisao_cnae string").write.parquet(f"{tmp_path}/bill_sectors.parquet")
    people = spark.createDataFrame([("camara", "1", "p"), ("camara", "2", "q")], "source string, id_externo string, person_id string")
    conform, seen = scoring.V.conform_votes, []
    monkeypatch.setattr(scoring.V, "conform_votes", lambda v: seen.append(v) or conform(v))
    got = scoring.sector_votes(spark, str(tmp_path), people).collect()
    # The unknown vote rejects the whole roll call d, though its own row names no bill.
    assert sorted((r.person_id, r.setor, r.voto) for r in got) == [("p", "01", "Sim"), ("p", "02", "Sim")]
    assert {r.id_votacao for r in seen[0].collect()} == {"a", "d"}


def test_staff_acts_are_parsed_once(spark, tmp_path):
    pages(spark, tmp_path, [("atos-pessoal", {}, 1, [{"nome": "Ana", "cpf": "11111111111"}, {"nome": "Rui", "cpf": "12"}, {"nome": "Eva", "cpf": " "}]), ("atos-pessoal", {}, 1, "[{")])
    got = transparency.conform_appointments(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert [r.pessoa_nome for r in got.collect()] == ["Ana"]
    assert {(r.page_id, r.pos, r.reason) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()} == {(0, 1, "cpf invalido"), (1, None, "corpo nao e JSON")}
    assert not [f for f in got.inputFiles() if "portal_pages" in f]
