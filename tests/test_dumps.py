"""Dump files written by the test in Latin-1 with ';' separators, read back
by the readers; raw run folders located by name."""

import os
import tempfile

import pytest

from civiclens.sources.dumps import latest_run, read_headered_csv, read_positional_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(text)
    return path


def test_headered_election_file(spark):
    d = tempfile.mkdtemp(prefix="dump-")
    # a made-up candidate row for the test
    _write(d, "consulta_cand_2022.csv",
           'ANO_ELEICAO;SQ_CANDIDATO;NM_CANDIDATO;DS_CARGO\n2022;"0001";"JOSÉ ""ZÉ"" SILVA";"DEPUTADO;FEDERAL"\n')
    df = read_headered_csv(spark, d, ["ano_eleicao", "sq_candidato", "nm_candidato", "ds_cargo", "sg_uf"])
    r = df.collect()[0]
    assert (r.ano_eleicao, r.sq_candidato, r.nm_candidato, r.ds_cargo, r.sg_uf) == \
        ("2022", "0001", 'JOSÉ "ZÉ" SILVA', "DEPUTADO;FEDERAL", None)
    assert r.source_file == "consulta_cand_2022.csv"


def test_positional_registry_file_counts_fields(spark):
    d = tempfile.mkdtemp(prefix="dump-")
    text = ('"12345678";"ACME; LTDA";"2062";"49";"1000,00";"01";""\n'   # 7 fields
            '"11111111";"B";"2062";"49";"0,00";""\n'                    # 6 fields, last empty
            '"22222222";"C";"2062"\n'                                   # 3 fields: too short
            '"33333333";"D";"2062";"49";"5,00";"03";"";"x";"y"\n')      # 9 fields: extra ignored
    _write(d, "Empresas0.csv", text)
    layout = ["cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel", "capital_social",
              "porte_empresa", "ente_federativo"]
    rows, short = read_positional_csv(spark, d, layout, minimum=6)
    got = {r.cnpj_basico: r for r in rows.collect()}
    assert set(got) == {"12345678", "11111111", "33333333"}
    assert got["12345678"].razao_social == "ACME; LTDA" and got["33333333"].porte_empresa == "03"
    assert [(r.fields) for r in short.collect()] == [3]


def test_latest_run_folder(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    for run, files in (("2024-01-01", ["a.jsonl"]), ("2024-02-01", ["b.jsonl"]), ("2023-12-31", [])):
        os.makedirs(os.path.join(root, "camara", run))
        for f in files:
            _write(os.path.join(root, "camara", run), f, "{}\n")
    assert latest_run(spark, root, "camara").endswith("camara/2024-02-01")
    os.makedirs(os.path.join(root, "camara", "2024-03-01"))
    with pytest.raises(FileNotFoundError):
        latest_run(spark, root, "camara")
    with pytest.raises(FileNotFoundError):
        latest_run(spark, root, "senado")
