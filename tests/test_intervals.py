"""The sweep over starts and ends equals a comparison of every day with every period."""

import datetime as dt
import random

from civiclens.operators.intervals import covering_periods
from civiclens.plans.transparency import conform_sanctions, sanctioned_contracts


def covers(period, day):
    return period[0] <= day and (period[1] is None or day <= period[1])


def test_counts_and_first_start(spark):
    rng = random.Random(1)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(rng.randrange(40))
    points = [(k, day()) for k in "abc" for _ in range(60)] + [("d", day())]
    periods = [(k, day(), rng.choice([None, day(), day(), day()])) for k in "abc" for _ in range(12)] * 2 + [("e", day(), None)]
    got = covering_periods(spark.createDataFrame(points, "k string, day date"), spark.createDataFrame(periods, "k string, start date, end date"), "k")
    expected = set()
    for k, d in set(points):
        found = [p[1] for p in periods if p[0] == k and covers(p[1:], d)]
        if found:
            expected.add((k, d, len(found), min(found)))
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
