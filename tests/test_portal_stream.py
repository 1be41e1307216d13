"""Three tables from one stream, each page applied exactly once.
The pages are made up for the test."""

import datetime as dt
import json
import tempfile

import pytest

from civiclens.plans.transparency import portal_stream
from civiclens.sources.tables import read_table
from civiclens.streaming import portal
from civiclens.streaming.portal import TABLES, PortalTables, refresh_portal_tables

from .conftest import sf_dir

SCHEMA = "page_id long, source string, endpoint string, context map<string,string>, page int, fetched_at timestamp, body string"


def page(page_id, endpoint, body, hour, **context):
    return (page_id, "x", endpoint, context, 1, dt.datetime(2026, 1, 1, hour), body if isinstance(body, str) else json.dumps(body))


PAGES = [
    page(1, "emendas", [{"codigoEmenda": 5, "v": 1}, {"numero": "6"}, {"codigoEmenda": None, "numero": "7"}, {"codigoEmenda": " "}], 3),
    page(2, "emendas", [{"codigoEmenda": "5", "v": 2}, {"codigoEmenda": "5", "v": 3}], 2),
    page(3, "proposicoes", {"dados": [{"id": 10}, {"id": 11}, {"x": 1}]}, 1),
    page(4, "proposicoes", {"dados": [{"id": 10}]}, 1),
    page(5, "frentes/membros", {"dados": []}, 4, frente_id="9"),
    page(6, "frentes/membros", {"dados": [{"id": 1}]}, 3, frente_id="9"),
    page(7, "frentes/membros", "{broken", 5, frente_id="9"),
]
EXPECTED = {("emendas", "5", 1, 3), ("emendas", "6", 1, 1), ("proposicoes", "10", 4, 2), ("proposicoes", "11", 3, 1), ("frentes", "9", 5, 2)}


def stored(tables):
    return {(name, r.chave, r.page_id, r.n_registros) for name in TABLES for r in tables.current(name).collect()}


@pytest.mark.parametrize("merge_every", [2, 32])
def test_any_order_and_split(spark, monkeypatch, merge_every):
    monkeypatch.setattr(portal, "MERGE_EVERY", merge_every)
    root = tempfile.mkdtemp(prefix="portal-")
    schema = spark.createDataFrame([], SCHEMA).schema
    for some in (PAGES[4:], PAGES[1:4], PAGES[:1]):
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        tables = refresh_portal_tables(spark, f"{root}/landing", schema, root)
    assert stored(tables) == EXPECTED
    assert stored(refresh_portal_tables(spark, f"{root}/landing", schema, root)) == EXPECTED
    assert spark.read.parquet(f"{root}/tables/quarantine/*").count() == 1
    assert json.loads(tables.current("emendas").filter("chave = '5'").first().registro)["v"] == 1


def test_stop_between_two_tables(spark, monkeypatch):
    tables = PortalTables(spark, tempfile.mkdtemp(prefix="portal-"))
    first, second = spark.createDataFrame(PAGES[:3], SCHEMA), spark.createDataFrame(PAGES[3:], SCHEMA)
    tables(first, 0)
    before = stored(tables)
    folder = PortalTables._folder

    def stop(self, table, batch_id):
        if table == "frentes" and batch_id == 1:
            raise RuntimeError("stopped")
        return folder(self, table, batch_id)

    monkeypatch.setattr(PortalTables, "_folder", stop)
    with pytest.raises(RuntimeError):
        tables(second, 1)
    monkeypatch.setattr(PortalTables, "_folder", folder)
    assert stored(tables) == before
    for _ in range(2):
        tables(second, 1)
        assert stored(tables) == EXPECTED


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
def test_landed_pages_one_by_one(spark, tables_dir):
    found = {}
    for r in read_table(spark, sf_dir(tables_dir), "portal_pages").collect():
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        if r.endpoint == "emendas":
            keys = [e.get("codigoEmenda", e.get("numero")) for e in doc]
        elif r.endpoint == "proposicoes":
            keys = [e.get("id") for e in doc["dados"]]
        else:
            keys = [dict(r.context).get("frente_id")] if r.endpoint == "frentes/membros" else []
        name = {"emendas": "emendas", "proposicoes": "proposicoes"}.get(r.endpoint, "frentes")
        for key in keys:
            if key is not None and str(key).strip():
                at, n = found.get((name, str(key).strip()), ((r.fetched_at, r.page_id), 0))
                found[name, str(key).strip()] = max(at, (r.fetched_at, r.page_id)), n + 1
    got = {(r.tabela, r.chave): ((r.fetched_at, r.page_id), r.n_registros) for r in portal_stream(spark, sf_dir(tables_dir)).collect()}
    assert got == found
