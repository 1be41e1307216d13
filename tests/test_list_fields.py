"""Lists in record contracts."""

from civiclens.operators.record_contracts import LAWSUITS, enforce_contract


def test_one_bad_item_fails_the_record(spark):
    # litigants made up for the test
    ana, bad_kind, nameless = ("Ana", None, "Autor"), ("Rui", None, "Juiz"), (None, "1", "Reu")
    rows = [("ok", ["a"], [ana]), ("empty", [], []), ("absent", None, None), ("kind", None, [ana, bad_kind]),
            ("name", None, [nameless]), ("null item", None, [None]), ("null subject", ["a", None], [ana])]
    df = spark.createDataFrame([(n, "c", "t", s, p) for n, s, p in rows],
                               "numero_cnj string, classe string, tribunal string, assuntos array<string>, "
                               "partes array<struct<nome: string, cpf_cnpj: string, tipo: string>>")
    valid, errors = enforce_contract(df, LAWSUITS)
    assert {r.numero_cnj for r in valid.collect()} == {"ok", "empty", "absent"}
    assert {r.numero_cnj: r.reason for r in errors.collect()} == {
        "kind": "bad:partes", "name": "bad:partes", "null item": "bad:partes", "null subject": "bad:assuntos"}


def test_a_text_is_no_list(spark):
    df = spark.createDataFrame([("n", "c", "t", "Ana")], "numero_cnj string, classe string, tribunal string, partes string")
    assert [r.reason for r in enforce_contract(df, LAWSUITS)[1].collect()] == ["bad:partes"]
