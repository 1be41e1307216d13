"""Linking one person across chamber, senate and election records."""

from civiclens.operators.officials import link_officials


def _brute_force(rows):
    """The linking rule applied record by record over all pairs."""
    rid = {(r[0], r[1]): f"{r[0]}:{r[1]}" for r in rows}
    by_hash = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        if r[5] is not None:
            by_hash.setdefault(r[5], rid[(r[0], r[1])])
    out = {}
    for r in rows:
        me = (r[0], r[1])
        if r[5] is not None:
            out[me] = (by_hash[r[5]], "cpf_hash")
            continue
        others = [o for o in rows if (o[0], o[1]) != me and r[2] is not None and o[2] == r[2]
                  and r[3] is not None and o[3] is not None and o[3].upper() == r[3].upper()]
        if len(others) == 1:
            o = others[0]
            pid = by_hash[o[5]] if o[5] is not None else min(rid[me], rid[(o[0], o[1])])
            out[me] = (pid, "name")
        else:
            out[me] = (rid[me], "none")
    # The person's id is the smallest of all its records.
    smallest = {}
    for me in sorted(out):
        smallest.setdefault(out[me][0], rid[me])
    return {me: (smallest[pid], how) for me, (pid, how) in out.items()}


def test_link_matches_the_rule(spark):
    # made-up people for the test
    rows = [("camara", "10", "SP", "ANA LIMA", None, "h1"),
            ("tse", "900", "SP", "ANA LIMA", None, "h1"),
            ("senado", "5", "SP", "ANA LIMA", None, None),        # two others share the name: alone
            ("senado", "6", "RJ", "BRUNO REIS", None, None),
            ("tse", "901", "RJ", "BRUNO REIS", None, None),       # two unhashed: smaller id of the pair
            ("senado", "7", "MG", "CARLA DIAS", None, None),
            ("tse", "902", "MG", "CARLA DIAS", None, "h2"),        # unhashed joins a hashed person, whose id it lowers
            ("senado", "8", None, "DANI", None, None),             # no state: alone
            ("camara", "11", "BA", "E", None, None),
            ("camara", "12", "BA", "E", None, None),
            ("camara", "13", "BA", "E", None, None)]               # three of a name: all alone
    df = spark.createDataFrame(rows, "source string, id_externo string, uf string, nome string, "
                                     "nome_civil string, cpf_hash string")
    got = {(r.source, r.id_externo): (r.person_id, r.matched_by) for r in link_officials(df).collect()}
    assert got == _brute_force(rows)
    assert got[("senado", "6")] == ("senado:6", "name") and got[("tse", "901")] == ("senado:6", "name")
    assert got[("senado", "7")] == ("senado:7", "name")


def test_graph_properties_are_text_without_nulls(spark):
    import datetime as dt
    from decimal import Decimal

    from civiclens.operators import graph as GR
    nodes = spark.createDataFrame([("a", 1, Decimal("2.50"), dt.date(2024, 1, 2), None)],
                                  "k string, n int, v decimal(18,2), d date, e string")
    v = GR.vertices(nodes, "L", ["k", "n"], ["v", "d", "e"]).collect()[0]
    assert v.id == "L:a|1"
    assert v.propriedades == {"v": "2.50", "d": "2024-01-02"}
    e = GR.edges(nodes, "T", "L", ["k"], "M", ["n"], []).collect()[0]
    assert (e.origem, e.destino, e.propriedades) == ("L:a", "M:1", {})


def test_exported_edges_have_both_endpoints(spark):
    from pyspark.sql import functions as F

    from civiclens.plans.graph import export_graph

    from .conftest import sf_dir
    g = export_graph(spark, sf_dir("sf0.01"))
    ids = g.filter(F.col("elemento") == "vertice").select(F.col("id").alias("vid"))
    e = g.filter(F.col("elemento") == "aresta").select("origem", "destino")
    assert e.count() > 0
    assert e.join(ids, F.col("origem") == F.col("vid"), "left_anti").count() == 0
    assert e.join(ids, F.col("destino") == F.col("vid"), "left_anti").count() == 0
    assert g.filter(F.col("elemento") == "vertice").groupBy("id").count().filter("count > 1").count() == 0


def test_resolve_by_name_priorities(spark):
    from pyspark.sql import functions as F

    from civiclens.operators.linking import resolve_by_name
    # names made up for the test
    rows = spark.createDataFrame([("r1", "Ana Lima"), ("r2", "BRUNO REIS"), ("r3", "Caio"), ("r4", None)],
                                 "rid string, nome string")
    batch = spark.createDataFrame([("camara", "9", "ANA LIMA", 1), ("camara", "8", "Ana  Lima", 2),
                                   ("camara", "7", "ana lima", 3)],
                                  "source string, id_externo string, nome string, o int")
    stored = spark.createDataFrame([("camara", "3", "Ana Lima"), ("senado", "5", "Bruno Réis"),
                                    ("camara", "4", "bruno reis")],
                                   "source string, id_externo string, nome string")
    out = resolve_by_name(rows, "nome", batch, stored, ["source", "id_externo"], F.col("o"))
    got = {r.rid: (r.oficial.id_externo if r.oficial else None, r.via, r.ambiguo) for r in out.collect()}
    assert got["r1"] == ("7", "lote", False)
    assert got["r2"] == ("4", "armazenado", True)
    assert got["r3"] == (None, None, False) and got["r4"] == (None, None, False)


def test_surrogate_ids_are_stable_and_resolved(spark):
    from civiclens.operators.linking import ForeignKey, resolve_foreign_keys, surrogate_id
    links = spark.createDataFrame([("camara", "1"), ("camara", "2"), (None, "1")], "s string, i string")
    dim = spark.createDataFrame([("camara", "1"), ("camara", "1")], "source string, id_externo string")
    out = resolve_foreign_keys(links, [ForeignKey(["s", "i"], dim, ["source", "id_externo"], "t", "fk")])
    got = {(r.s, r.i): r.fk for r in out.collect()}
    expected = links.select(surrogate_id("t", ["s", "i"]).alias("x")).first().x
    assert got == {("camara", "1"): expected, ("camara", "2"): None, (None, "1"): None}
    assert len(expected) == 64


def test_hiring_edges_from_agency_text(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from civiclens.operators.linking import hiring_edges
    # made-up agencies and names for the test
    hirings = spark.createDataFrame(
        [("h1", "Gabinete do Deputado Ana Lima, Câmara", "Assessor", dt.date(2024, 1, 1)),
         ("h2", "GABINETE DA SENADORA Bruna Reis", "Assessora", dt.date(2024, 2, 1)),
         ("h3", "Ministério da Educação", "Chefe", dt.date(2024, 3, 1))],
        "pessoa_cpf_hash string, orgao string, cargo string, data_publicacao date")
    batch = spark.createDataFrame([("camara", "1", "ANA LIMA", 1)], "source string, id_externo string, nome string, o int")
    stored = spark.createDataFrame([("senado", "9", "Bruna Réis")], "source string, id_externo string, nome string")
    edges, unresolved = hiring_edges(hirings, batch, stored, ["source", "id_externo"], F.col("o"))
    assert sorted((r.id_externo, r.pessoa_cpf_hash) for r in edges.collect()) == [("1", "h1"), ("9", "h2")]
    assert [r.pessoa_cpf_hash for r in unresolved.collect()] == ["h3"]


def test_profile_pages_follow_the_cursor(spark):
    from civiclens.plans.officials import official_profiles

    from .conftest import sf_dir
    first = official_profiles(spark, sf_dir("sf0.01"), n=5).collect()
    last = (first[-1].source, first[-1].id_externo)
    second = official_profiles(spark, sf_dir("sf0.01"), after=last, n=5).collect()
    keys = [(r.source, r.id_externo) for r in first + second]
    assert keys == sorted(keys) and len(set(keys)) == 10
    assert {r.total for r in first + second} == {first[0].total}
    senators = official_profiles(spark, sf_dir("sf0.01"), cargo="Senador", n=1000).collect()
    assert senators and all(r.cargo == "Senador" for r in senators) and senators[0].total == len(senators)
