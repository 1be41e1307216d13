"""Each job with reference SQL returns the same rows as that SQL run by
DuckDB over the same tables."""

import importlib
import pkgutil

import pytest

import civiclens.plans
from civiclens.plans.reference import available, reference_sql

from .compare import diff_rows, duck, run_sql
from .conftest import sf_dir


def _jobs():
    found = {}
    for mod in pkgutil.iter_modules(civiclens.plans.__path__):
        m = importlib.import_module(f"civiclens.plans.{mod.name}")
        for name in available():
            fn = getattr(m, name, None)
            if callable(fn) and getattr(fn, "__module__", None) == m.__name__:
                found[name] = fn
    return found


JOBS = _jobs()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, tables):
    path = sf_dir(tables)
    rows = JOBS[name](spark, path).collect()
    _, expected = run_sql(duck(path), reference_sql(name))
    assert not diff_rows(rows, expected), diff_rows(rows, expected)
