"""Expense anomaly tests against hand-derived answers."""

import math
from decimal import Decimal

import pytest

from civiclens.operators import anomalies as A
from civiclens.operators.findings import expense_findings

GROUP = ["source", "legislator_id"]


def _expenses(spark, rows):
    return spark.createDataFrame(
        [("camara", off, sup, Decimal(str(v)) if v is not None else None) for off, sup, v in rows],
        "source string, legislator_id long, supplier string, amount decimal(18,2)")


def _profile(spark, rows):
    return A.expense_profile(_expenses(spark, rows), GROUP, "supplier", "amount")


def _with_first_digits(counts):
    rows = []
    for d, n in zip(range(1, 10), counts):
        rows += [(1, "11111111000100", d * 10 + 0.5)] * n
    return rows


def test_benford_uniform_digits_deviate(spark):
    bf = A.benford_from_profile(_profile(spark, _with_first_digits([10] * 9)), GROUP).collect()[0]
    assert bf.n == 90
    assert bf.chi2 == pytest.approx(36.1528, abs=1e-4)
    assert bf.p == pytest.approx(1.646e-5, rel=1e-3)
    assert bf.significant
    assert list(bf.observed) == [10] * 9


def test_benford_conforming_digits_and_minimum(spark):
    bf = A.benford_from_profile(_profile(spark, _with_first_digits([30, 18, 12, 10, 8, 7, 6, 5, 4])),
                                GROUP).collect()[0]
    assert bf.chi2 == pytest.approx(0.1352, abs=1e-4)
    assert not bf.significant
    few = _with_first_digits([10, 10, 10, 10, 9, 0, 0, 0, 0])
    assert A.benford_from_profile(_profile(spark, few), GROUP).count() == 0


def test_benford_ignores_zero_and_uses_absolute_values(spark):
    rows = [(1, "1", -0.05), (1, "1", 0), (1, "1", 900)]
    prof = _profile(spark, rows).collect()[0]
    assert prof.n_values == 2 and prof.d5 == 1 and prof.d9 == 1


def test_chi2_tail_at_known_points(spark):
    df = spark.createDataFrame([(15.507,), (20.090,), (26.124,)], "x double")
    ps = [r.p for r in df.select(A.chi2_p_value_8df(df.x).alias("p")).collect()]
    assert ps == pytest.approx([0.05, 0.01, 0.001], rel=2e-3)


@pytest.mark.parametrize("amounts,hhi,level", [
    ([100], 10000, "VERY_HIGH"),
    ([10] * 10, 1000, "LOW"),
    ([80, 20], 6800, "VERY_HIGH"),
    ([25] * 4, 2500, "MODERATE"),
])
def test_supplier_concentration(spark, amounts, hhi, level):
    rows = [(7, f"{i:014d}", a) for i, a in enumerate(amounts)]
    out = A.concentration_from_profile(_profile(spark, rows), GROUP).collect()[0]
    assert out.hhi == pytest.approx(hhi)
    assert out.level == level
    assert out.n_suppliers == len(amounts)


def test_concentration_skips_missing_and_refunded_suppliers(spark):
    rows = [(7, "11.111.111/0001-00", 60), (7, "22222222000100", 40), (7, None, 500), (7, "", 500),
            (7, "33333333000100", 10), (7, "33333333000100", -10)]
    out = A.concentration_from_profile(_profile(spark, rows), GROUP).collect()[0]
    assert out.n_suppliers == 2
    assert out.hhi == pytest.approx(10000 * (0.36 + 0.16))
    assert out.top1_pct == pytest.approx(60.0) and out.top3_pct == pytest.approx(100.0)


def test_round_amounts_and_their_finding(spark):
    rows = [(3, "1", 500), (3, "1", 3000), (3, "1", 499.99), (3, "1", 72.10), (3, "1", 0)]
    prof = _profile(spark, rows)
    rs = A.round_share_from_profile(prof, GROUP).collect()[0]
    assert (rs.total, rs.round_count) == (4, 2)
    assert rs.pct_round == pytest.approx(50.0) and rs.flagged
    f = expense_findings(A.benford_from_profile(prof, GROUP), A.concentration_from_profile(prof, GROUP),
                         A.round_share_from_profile(prof, GROUP), GROUP)
    found = {r.tipo: r for r in f.collect()}
    assert found["valores_redondos"].score_impacto == 120
    assert found["valores_redondos"].metrica == "pct_redondos=50.0;n=4"
    assert found["hhi_concentracao"].score_impacto == 200


def test_monthly_running_total(spark):
    df = spark.createDataFrame(
        [("camara", 1, 2023, 1, Decimal("10.00")), ("camara", 1, 2023, 1, Decimal("5.00")),
         ("camara", 1, 2023, 3, Decimal("-2.50")), ("camara", 2, 2024, 1, Decimal("1.00"))],
        "source string, legislator_id long, ano int, mes int, amount decimal(18,2)")
    rows = A.monthly_totals(df, GROUP, "amount").orderBy("legislator_id", "ano", "mes").collect()
    assert [(r.n, float(r.total), float(r.running_total)) for r in rows] == \
        [(2, 15.0, 15.0), (1, -2.5, 12.5), (1, 1.0, 1.0)]


def test_top_suppliers_keeps_k_per_type(spark):
    rows = [("A", f"{i:014d}", Decimal(i)) for i in range(1, 15)] + [("B", "99999999000199", Decimal(5))]
    df = spark.createDataFrame(rows, "tipo_despesa string, fornecedor string, amount decimal(18,2)")
    out = A.top_suppliers_by_type(df, "tipo_despesa", "fornecedor", "amount", k=10)
    got = {(r.tipo_despesa, r.rank): r.supplier for r in out.collect()}
    assert len([k for k in got if k[0] == "A"]) == 10
    assert got[("A", 1)] == f"{14:014d}" and got[("B", 1)] == "99999999000199"
    assert math.isclose(float(out.filter("rank = 10").first().total), 5.0)


def test_findings_job_rerun_replaces_its_date(spark):
    import datetime as dt
    import tempfile

    from civiclens.plans.expenses import expense_findings_job

    from .conftest import sf_dir
    out = tempfile.mkdtemp(prefix="findings-")
    first = expense_findings_job(spark, sf_dir("sf0.01"), as_of=dt.date(2026, 1, 1), out_dir=out)
    n = first.count()
    assert n > 0
    again = expense_findings_job(spark, sf_dir("sf0.01"), as_of=dt.date(2026, 1, 1), out_dir=out)
    assert again.count() == n
    expense_findings_job(spark, sf_dir("sf0.01"), as_of=dt.date(2026, 2, 1), out_dir=out)
    stored = spark.read.parquet(f"{out}/findings")
    assert stored.count() == 2 * n
    assert {r.as_of for r in stored.select("as_of").distinct().collect()} == {dt.date(2026, 1, 1), dt.date(2026, 2, 1)}
