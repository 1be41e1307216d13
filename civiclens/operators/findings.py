"""Neutral findings from the expense anomaly tests.

A finding states a fact, a metric and its source, never an accusation.
Points follow three tiers per test (50, 120, 200).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINDING_COLUMNS = ["tipo", "metrica", "score_impacto", "descricao_neutra", "fontes"]

# Tier ladders: (threshold, points), tested from the most severe down.
BENFORD_TIERS = [(0.001, 200), (0.01, 120), (0.05, 50)]   # p below
HHI_TIERS = [(5000, 200), (2500, 120), (1500, 50)]          # hhi above
ROUND_TIERS = [(60.0, 200), (45.0, 120), (30.0, 50)]        # pct above


def fixed(c: Column, places: int) -> Column:
    """Decimal text with ``places`` decimals, rounded half up."""
    return c.cast(f"decimal(38,{places})").cast("string")


def _ladder(value: Column, tiers, below: bool) -> Column:
    out = None
    for limit, pts in tiers:
        cond = value < limit if below else value > limit
        out = F.when(cond, F.lit(pts)) if out is None else out.when(cond, F.lit(pts))
    return out


def _sources(group: Sequence[str]) -> Column:
    return F.array(F.concat_ws("/", F.lit("despesas"), *[F.col(g).cast("string") for g in group]))


def benford_findings(bf: DataFrame, group: Sequence[str]) -> DataFrame:
    metric = F.concat(F.lit("chi2="), fixed(F.col("chi2"), 1), F.lit(";p="), fixed(F.col("p"), 4),
                      F.lit(";n="), F.col("n").cast("string"))
    text = F.concat(F.lit("A distribuição do primeiro dígito de "), F.col("n").cast("string"),
                    F.lit(" valores de despesa difere da esperada pela lei de Benford (qui-quadrado "),
                    fixed(F.col("chi2"), 1), F.lit(", p "), fixed(F.col("p"), 4), F.lit(")."))
    return bf.filter("significant").select(
        *group, F.lit("benford_desvio").alias("tipo"), metric.alias("metrica"),
        _ladder(F.col("p"), BENFORD_TIERS, below=True).alias("score_impacto"),
        text.alias("descricao_neutra"), _sources(group).alias("fontes"))


def concentration_findings(hhi: DataFrame, group: Sequence[str]) -> DataFrame:
    metric = F.concat(F.lit("hhi="), fixed(F.col("hhi"), 0), F.lit(";top1="), fixed(F.col("top1_pct"), 1),
                      F.lit("%;n_fornecedores="), F.col("n_suppliers").cast("string"))
    text = F.concat(F.lit("Os gastos se concentram em poucos fornecedores: índice HHI de "),
                    fixed(F.col("hhi"), 0), F.lit(" entre "), F.col("n_suppliers").cast("string"),
                    F.lit(" fornecedores; o maior recebe "), fixed(F.col("top1_pct"), 1),
                    F.lit("% do total."))
    return hhi.filter(F.col("hhi") > HHI_TIERS[-1][0]).select(
        *group, F.lit("hhi_concentracao").alias("tipo"), metric.alias("metrica"),
        _ladder(F.col("hhi"), HHI_TIERS, below=False).alias("score_impacto"),
        text.alias("descricao_neutra"), _sources(group).alias("fontes"))


def round_findings(rs: DataFrame, group: Sequence[str]) -> DataFrame:
    metric = F.concat(F.lit("pct_redondos="), fixed(F.col("pct_round"), 1),
                      F.lit(";n="), F.col("total").cast("string"))
    text = F.concat(fixed(F.col("pct_round"), 1), F.lit("% de "), F.col("total").cast("string"),
                    F.lit(" valores de despesa são múltiplos redondos de 500."))
    return rs.filter(F.col("pct_round") > ROUND_TIERS[-1][0]).select(
        *group, F.lit("valores_redondos").alias("tipo"), metric.alias("metrica"),
        _ladder(F.col("pct_round"), ROUND_TIERS, below=False).alias("score_impacto"),
        text.alias("descricao_neutra"), _sources(group).alias("fontes"))


def expense_findings(bf: DataFrame, hhi: DataFrame, rs: DataFrame, group: Sequence[str]) -> DataFrame:
    """All findings of the three tests as one table."""
    out = (benford_findings(bf, group)
           .unionByName(concentration_findings(hhi, group))
           .unionByName(round_findings(rs, group)))
    return out.withColumn("score_impacto", F.col("score_impacto").cast("int"))
