"""Pages of a table stored in key order."""

import datetime as dt
import re

import pytest

from civiclens.plans.officials import link_officials, official_profiles, store_profiles
from civiclens.sources.paged_table import read_page, write_paged

from .conftest import sf_dir

KEYS = ["house", "id"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("paged"))
    rows = [("ab"[i % 2], f"{i * 7 % 100:02d}", None if i % 11 == 0 else "xyz"[i % 3]) for i in range(100)]
    write_paged(spark.createDataFrame(rows, "house string, id string, state string"), KEYS, ["state"], path, rows_per_part=10)
    return path, rows


@pytest.mark.parametrize("state", [None, "x", "none"])
@pytest.mark.parametrize("n", [1, 7, 200])
def test_pages_equal_the_sorted_rows(spark, table, state, n):
    path, rows = table
    want = sorted(r for r in rows if state is None or r[2] == state)
    for after in (None, ("", ""), ("a", "50"), ("a", "505"), ("b", "00"), ("b", "99")):
        got = read_page(spark, path, KEYS, {"state": state}, after, n).collect()
        assert [tuple(r)[:3] for r in got] == [r for r in want if after is None or r[:2] > after][:n]
        assert all(r.total == len(want) for r in got)


def test_page_reads_its_own_part(spark, table):
    page = read_page(spark, table[0], KEYS, {}, ("a", "50"), 3)
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    parts = re.search(r"part#\d+ (?:=|IN) \(?([\d,]+)", plan).group(1).split(",")
    assert len(parts) <= 2  # of 11


def test_profiles_show_the_latest_score(spark, tmp_path):
    people = [r.person_id for r in link_officials(spark, sf_dir("sf0.001")).filter("source = 'camara'").orderBy("person_id").limit(2).collect()]
    runs = [(people[0], dt.date(2024, 1, 1), 400), (people[0], dt.date(2024, 2, 1), 700), (people[1], dt.date(2024, 1, 1), 300)]
    spark.createDataFrame(runs, "person_id string, as_of date, score int").write.partitionBy("as_of").parquet(str(tmp_path / "runs/scores"))
    store_profiles(spark, sf_dir("sf0.001"), str(tmp_path / "profiles"), str(tmp_path / "runs"))
    rows = official_profiles(spark, sf_dir("sf0.001"), n=100_000, profiles_dir=str(tmp_path / "profiles")).collect()
    assert len(rows) == rows[0].total
    scored = {f"{r.source}:{r.id_externo}": r.sci_score for r in rows if r.sci_score is not None}
    assert scored[people[0]] == 700 and set(scored.values()) == {700}
