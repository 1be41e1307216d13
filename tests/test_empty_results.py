"""Jobs that store their result return an empty table where there is none."""

import os
import tempfile

from civiclens.plans.expenses import expense_findings_job
from civiclens.sources.tables import read_table, store_partitioned


def test_no_rows_and_later_rows(spark):
    path = tempfile.mkdtemp(prefix="stored-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, part string")
    assert store_partitioned(rows.limit(0), path, "part", keep_others=True).collect() == []
    store_partitioned(rows, path, "part", keep_others=True)
    assert store_partitioned(rows.filter("x = 1").selectExpr("x + 5 as x", "part"), path, "part", keep_others=True).count() == 2
