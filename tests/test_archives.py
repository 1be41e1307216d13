"""ZIP archives give the rows of their files, and a damaged one is reported alone.
All rows are made up for the test."""

import os
import tempfile
import zipfile

from civiclens.plans.accounts import campaign_accounts
from civiclens.sources.archives import read_zipped_csv

GIFTS = 'SQ_CANDIDATO;VR_RECEITA;NM_DOADOR;DS_RECEITA\n1;"10,00";"Ana; ""A""";"two\r\nlines"\n2; 5 ;;"' + "x" * 200_000 + '"\n'
COSTS = 'NM_FORNECEDOR;SQ_CANDIDATO;VR_DESPESA_CONTRATADA\n"Gráfica";3;7\n3\n'


def _write(folder, name, files):
    with zipfile.ZipFile(os.path.join(folder, name), "w", zipfile.ZIP_DEFLATED) as archive:
        for file, text in files.items():
            archive.writestr(file, text.encode("latin-1"))
    return os.path.join(folder, name)


def test_rows_of_all_files_and_damaged_archives(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    _write(folder, "contas_2020.zip", {"a.csv": GIFTS, "dir/b.csv": COSTS, "empty.csv": ""})
    _write(folder, "contas_2022.zip", {"a.csv": GIFTS})
    cut = _write(folder, "cut.zip", {"a.csv": GIFTS})
    with open(cut, "r+b") as file:
        file.truncate(100)
    changed = _write(folder, "changed.zip", {"a.csv": COSTS, "b.csv": "SQ_CANDIDATO;VR_RECEITA\n" + "".join(f"{i};{i * i}\n" for i in range(20_000))})
    with open(changed, "r+b") as file:  # the last file is damaged in its middle
        file.seek(os.path.getsize(changed) * 2 // 3)
        file.write(b"\0" * 40)
    rows, damaged = read_zipped_csv(spark, folder, ["sq_candidato", "nm_doador"])
    assert {r.archive for r in damaged.collect()} == {"cut.zip", "changed.zip"}
    got = sorted((r.archive, r.file, r.sq_candidato or "", r.nm_doador or "") for r in rows.collect())
    gifts = [("a.csv", "1", 'Ana; "A"'), ("a.csv", "2", "")]
    assert got == sorted([("contas_2020.zip", *g) for g in gifts] + [("contas_2022.zip", *g) for g in gifts]
                         + [("contas_2020.zip", "dir/b.csv", "3", ""), ("contas_2020.zip", "dir/b.csv", "", "")])


def test_accounts_of_both_tables(spark):
    folder, out = tempfile.mkdtemp(prefix="archives-"), tempfile.mkdtemp(prefix="accounts-")
    _write(folder, "contas_2020.zip", {"a.csv": GIFTS, "b.csv": COSTS})
    got = sorted(((r.tabela, r.dump_year, r.sq_candidato, r.valor, r.nome, len(r.descricao or "")) for r in campaign_accounts(spark, folder, out).collect()), key=str)
    assert got == [("campaign_expenses", 2020, "3", "7", "Gráfica", 0), ("campaign_expenses", 2020, None, None, "3", 0),
                   ("donations", 2020, "1", "10,00", 'Ana; "A"', 10), ("donations", 2020, "2", " 5 ", None, 200_000)]
    assert spark.read.parquet(f"{out}/damaged").count() == 0
