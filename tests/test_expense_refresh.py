"""The expense job's reports: repeats, rejected rows and counts per house."""

from datetime import date

from pyspark.sql.readwriter import DataFrameWriter

from civiclens.plans.expenses import expense_refresh

SCHEMA = ("legislator_id bigint, source string, run_date date, ano int, mes int, tipo_despesa string, valor_liquido string, "
          "cnpj_cpf_fornecedor string, nome_fornecedor string, numero_documento string, url_documento string")


def _row(source, legislator, mes=1, amount="10,00", url=None):
    return legislator, source, date(2024, 1, 1), 2024, mes, "Taxi", amount, "11222333000181", "Taxi Ltda", "NF-1", url  # a made-up id


def _refresh(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/expenses.parquet")
    stored = expense_refresh(spark, str(tmp_path), f"{tmp_path}/out")
    return stored, lambda name: spark.read.parquet(f"{tmp_path}/out/{name}/v=000001")


def test_reports_of_repeated_rejected_and_null_rows(spark, tmp_path):
    rows = ([_row("camara", 1)] * 3 + [_row("camara", 2), _row("camara", 3)] + [_row("camara", 4, mes=13)] * 2
            + [_row("camara", 5, amount=None), _row("camara", None), _row("senado", 6, amount=None), _row("senado", 7, url="nota")]
            + [_row(None, 8)] * 2 + [_row(None, 9)])
    stored, report = _refresh(spark, tmp_path, rows)
    assert sorted((r.source or "", r.id_externo) for r in stored.collect()) == [
        ("", "8"), ("", "9"), ("camara", "1"), ("camara", "2"), ("camara", "3"), ("senado", "6")]
    assert {tuple(r) for r in report("contagens").select("source", "validas", "repetidas", "rejeitadas").collect()} == {
        ("camara", 3, 3, 3), ("senado", 1, 0, 1), (None, 2, 1, 0)}
    repeats = report("repetidas")
    assert "cnpj_cpf_fornecedor" not in repeats.columns
    assert {(r.source, r.legislator_id, r.dup_count, len(r.fornecedor_hash)) for r in repeats.collect()} == {
        ("camara", 1, 2, 64), ("camara", 4, 1, 64), (None, 8, 1, 64)}
    assert {(r.source, r.legislator_id, r.reason) for r in report("quarantine").collect()} == {
        ("camara", 4, "mes"), ("camara", 5, "required"), ("camara", None, "required"), ("senado", 7, "url")}


def test_no_expenses_give_empty_reports(spark, tmp_path):
    stored, report = _refresh(spark, tmp_path, [])
    assert stored.count() == report("contagens").count() == report("repetidas").count() == report("quarantine").count() == 0


def test_the_expense_table_is_read_by_one_write_only(spark, tmp_path, monkeypatch):
    read, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        read.extend(f for f in self._df.inputFiles() if "/expenses.parquet/" in f)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    _refresh(spark, tmp_path, [_row("camara", 1)] * 2)
    assert read and len(read) == len(set(read))
