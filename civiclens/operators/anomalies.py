"""Spending anomaly tests: Benford's first-digit law, supplier
concentration (HHI), round amounts, monthly totals and top suppliers.

The three per-official tests share one pre-aggregation, ``expense_profile``:
one row per (group, supplier) with the amount total, the nine first-digit
counts and the round-amount count. The raw expense rows are shuffled once;
every test then reads the much smaller profile. A supplier that holds a
large share of all rows is combined map-side, so it does not skew the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclens.functions.privacy import digits_only
from civiclens.functions.text import strip_ws
from civiclens.operators.ranking import top_k

SUM_MONEY = "decimal(28,2)"
DIGITS = range(1, 10)

# Thresholds of the tests and of their finding tiers.
BENFORD_MIN_VALUES = 50
BENFORD_ALPHA = 0.05
HHI_LEVELS = [(5000, "VERY_HIGH"), (2500, "HIGH"), (1500, "MODERATE")]
ROUND_UNIT = 500
ROUND_TOLERANCE = 0.01
ROUND_FLAG_PCT = 30.0


def first_digit(amount: Column) -> Column:
    """First significant digit of a decimal's absolute value (null for 0)."""
    d = F.regexp_extract(F.abs(amount).cast("string"), "[1-9]", 0)
    return F.when(d != "", d.cast("int"))


def is_round(amount: Column, unit: int = ROUND_UNIT, tol: float = ROUND_TOLERANCE) -> Column:
    """Distance from |amount| to the nearest multiple of ``unit`` is below ``tol``."""
    r = F.pmod(F.abs(amount), F.lit(unit))
    return F.least(r, F.lit(unit) - r) < F.lit(tol)


def expense_profile(df: DataFrame, group: Sequence[str], supplier: str, amount: str) -> DataFrame:
    """Aggregate expense rows per (group, supplier digits).

    Columns: group..., ``supplier`` (digits, null when none), ``total``
    (sum of amounts, refunds negative), ``n_values`` (non-zero amounts),
    ``d1``..``d9`` (first-digit counts) and ``n_round``.
    """
    sup = digits_only(F.col(supplier))
    a = F.col(amount)
    return (df.select(*group, F.when(sup != "", sup).alias("supplier"), a.alias("_a"))
            .withColumn("_nz", F.col("_a") != 0)
            .withColumn("_d", first_digit(F.col("_a")))
            .groupBy(*group, "supplier")
            .agg(F.sum("_a").cast(SUM_MONEY).alias("total"),
                 F.count_if(F.col("_nz")).alias("n_values"),
                 *[F.count_if(F.col("_d") == k).alias(f"d{k}") for k in DIGITS],
                 F.count_if(F.col("_nz") & is_round(F.col("_a"))).alias("n_round")))


def chi2_p_value_8df(chi2: Column) -> Column:
    """Upper tail of the chi-squared distribution with 8 degrees of freedom.

    For even degrees of freedom the tail is a finite sum:
    p = exp(-h) * (1 + h + h^2/2 + h^3/6) with h = chi2 / 2.
    """
    h = chi2 / 2
    return F.exp(-h) * (1 + h + h * h / 2 + h * h * h / 6)


def benford_from_profile(profile: DataFrame, group: Sequence[str],
                         min_n: int = BENFORD_MIN_VALUES) -> DataFrame:
    """Pearson chi-squared test of first digits against log10(1 + 1/d)."""
    g = profile.groupBy(*group).agg(F.sum("n_values").alias("n"),
                                    *[F.sum(f"d{k}").alias(f"d{k}") for k in DIGITS])
    g = g.filter(F.col("n") >= min_n)
    terms = []
    for k in DIGITS:
        expected = F.col("n") * F.lit(math.log10(1 + 1 / k))
        terms.append(F.pow(F.col(f"d{k}") - expected, 2) / expected)
    chi2 = terms[0]
    for t in terms[1:]:
        chi2 = chi2 + t
    out = (g.withColumn("chi2", chi2.cast("double"))
           .withColumn("p", chi2_p_value_8df(F.col("chi2")))
           .withColumn("significant", F.col("p") < BENFORD_ALPHA)
           .withColumn("observed", F.array(*[F.col(f"d{k}").cast("bigint") for k in DIGITS])))
    return out.select(*group, F.col("n").cast("bigint").alias("n"), "observed", "chi2", "p", "significant")


def hhi_level(hhi: Column) -> Column:
    out = None
    for limit, label in HHI_LEVELS:
        out = F.when(hhi > limit, label) if out is None else out.when(hhi > limit, label)
    return out.otherwise("LOW")


def concentration_from_profile(profile: DataFrame, group: Sequence[str]) -> DataFrame:
    """Herfindahl-Hirschman index of spending over suppliers.

    Suppliers without an id and suppliers whose total is not positive are
    left out. HHI = 10000 x sum(share^2); top1/3/5_pct are the percentages
    held by the largest suppliers. Sums, squares and counts combine before
    the shuffle, and only the five largest suppliers of a group are ranked.
    """
    per = (profile.filter(F.col("supplier").isNotNull() & (F.col("total") > 0))
           .select(*group, "supplier", F.col("total").alias("t")))
    amount = F.col("t").cast("double")
    sums = per.groupBy(*group).agg(F.sum("t").cast("double").alias("all"), F.sum(amount * amount).alias("squares"),
                                   F.count(F.lit(1)).alias("n_suppliers"))
    largest = top_k(per, group, [F.col("t").desc(), F.col("supplier")], 5)
    tops = largest.groupBy(*group).agg(*[F.sum(F.when(F.col("rank") <= k, amount)).alias(f"top{k}") for k in (1, 3, 5)])
    hhi = F.col("squares") / (F.col("all") * F.col("all")) * 10000
    return sums.join(tops, list(group)).select(
        *group, hhi.alias("hhi"), hhi_level(hhi).alias("level"), F.col("n_suppliers").cast("bigint").alias("n_suppliers"),
        *[(F.col(f"top{k}") / F.col("all") * 100).alias(f"top{k}_pct") for k in (1, 3, 5)])


def round_share_from_profile(profile: DataFrame, group: Sequence[str]) -> DataFrame:
    """Share of non-zero amounts that are round (see ``is_round``)."""
    g = (profile.groupBy(*group)
         .agg(F.sum("n_values").cast("bigint").alias("total"),
              F.sum("n_round").cast("bigint").alias("round_count"))
         .filter(F.col("total") > 0))
    pct = F.col("round_count") * 100.0 / F.col("total")
    return g.select(*group, "total", "round_count", pct.alias("pct_round"),
                    (pct > ROUND_FLAG_PCT).alias("flagged"))


def monthly_totals(df: DataFrame, group: Sequence[str], amount: str,
                   year: str = "ano", month: str = "mes") -> DataFrame:
    """Per group and month: row count, amount total and running total.

    The running total is a window over the group's months, which are
    already aggregated, so its partitions stay small whatever the number of
    raw rows.
    """
    m = df.groupBy(*group, year, month).agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(amount).cast(SUM_MONEY).alias("total"))
    w = (Window.partitionBy(*group).orderBy(year, month)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.withColumn("running_total", F.sum("total").over(w).cast(SUM_MONEY)) \
            .select(*group, year, month, "n", "total", "running_total")


def top_suppliers_by_type(df: DataFrame, kind: str, supplier: str, amount: str,
                          k: int = 10) -> DataFrame:
    """The ``k`` largest suppliers by amount total per expense type."""
    sup = digits_only(F.col(supplier))
    agg = (df.select(strip_ws(F.col(kind)).alias(kind), sup.alias("supplier"), F.col(amount))
           .filter(F.col("supplier").isNotNull() & (F.col("supplier") != ""))
           .groupBy(kind, "supplier")
           .agg(F.sum(amount).cast(SUM_MONEY).alias("total"), F.count(F.lit(1)).alias("n")))
    ranked = top_k(agg, [kind], [F.col("total").desc(), F.col("supplier")], k)
    return ranked.select(kind, F.col("rank").cast("int").alias("rank"), "supplier", "total", "n")
