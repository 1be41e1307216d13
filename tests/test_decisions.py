"""One case per documented decision where the library departs from, or
pins down, the behaviour of the sources."""

import datetime as dt

from civiclens.operators import votes as V
from civiclens.operators.elections import restrict_to_candidates


def _votes(spark, rows):
    return spark.createDataFrame(
        [(lid, src, vid, dt.datetime(2024, 5, 1, 10), "d", bill, voto, 1, pos, dt.date(2024, 5, 2))
         for lid, src, vid, bill, voto, pos in rows],
        "legislator_id long, source string, id_votacao string, data timestamp, descricao string, "
        "id_proposicao long, voto string, page int, pos int, run_date date")


def test_senate_codes_are_kept_and_recoded(spark):
    rows = [(1, "senado", "S1", None, "P-NRV", 1), (2, "senado", "S1", None, "Votou", 2),
            (3, "camara", "C1", 7, "Sim", 1), (4, "camara", "C1", 7, " Não ", 2)]
    accepted, bad = V.conform_votes(_votes(spark, rows))
    got = {r.mandatario_id_externo: r.voto for r in accepted.collect()}
    assert got == {"1": "Abstenção", "2": "Votou", "3": "Sim", "4": "Não"}
    assert bad.count() == 0


def test_one_bad_vote_rejects_its_roll_call(spark):
    rows = [(1, "camara", "C1", 7, "Sim", 1), (2, "camara", "C1", 7, "talvez", 2), (3, "camara", "C2", 8, "Não", 1)]
    accepted, bad = V.conform_votes(_votes(spark, rows))
    assert [r.votacao_id_externo for r in accepted.collect()] == ["C2"]
    assert [r.id_votacao for r in bad.collect()] == ["C1"]


def test_roll_call_headers_keep_the_bill(spark):
    rows = [(1, "camara", "C1", None, "Sim", 1), (2, "camara", "C1", 7, "Sim", 2)]
    h = V.roll_call_headers(_votes(spark, rows)).collect()[0]
    assert (h.id_externo, h.id_proposicao, h.n_votos) == ("C1", 7, 2)


def test_empty_candidate_set_keeps_every_fact_with_an_id(spark):
    facts = spark.createDataFrame([(2022, "1"), (2022, "2"), (2022, None), (2018, "1"), (2018, "9")],
                                  "dump_year int, sq_candidato string")
    sets = spark.createDataFrame([(2018, "1")], "_year int, _sq string")
    got = sorted((r.dump_year, r.sq_candidato) for r in restrict_to_candidates(facts, sets).collect())
    assert got == [(2018, "1"), (2022, "1"), (2022, "2")]


def test_vote_edges_are_typed_by_value(spark):
    rows = [(1, "camara", "C1", 7, "Sim", 1), (2, "camara", "C1", 7, "Obstrução", 2),
            (3, "senado", "S1", None, "Votou", 1)]
    accepted, _ = V.conform_votes(_votes(spark, rows))
    got = {r.mandatario_id_externo: r.edge_type for r in V.vote_edges(accepted).collect()}
    assert got == {"1": "VOTOU_SIM", "2": "VOTOU_OBSTRUCAO", "3": "VOTOU"}
