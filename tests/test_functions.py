"""Column functions on small hand-built values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from civiclens.functions.categories import company_size, donor_class, litigant_role
from civiclens.functions.dates import parse_br_date, parse_compact_date
from civiclens.functions.numbers import parse_number
from civiclens.functions.privacy import hash_id
from civiclens.functions.text import ELECTION_NULLS, REGISTRY_NULLS, clean_sentinel, name_key


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_clean_sentinels_per_profile(spark):
    df = _one_col(spark, ["#NE", "-1", "0", ' "ABC" ', None])
    rows = df.select(clean_sentinel("v", ELECTION_NULLS).alias("e"),
                     clean_sentinel("v", REGISTRY_NULLS).alias("r")).collect()
    assert [r.e for r in rows] == [None, None, "0", "ABC", None]
    assert [r.r for r in rows] == ["#NE", "-1", None, "ABC", None]


def test_number_dialects(spark):
    df = _one_col(spark, ["7.250,40", "7.25", "n/d", " -12,5 ", None])
    rows = df.select(*[parse_number("v", d).alias(d) for d in ("strict", "auto", "comma")]).collect()
    assert [r.strict for r in rows] == [Decimal("7250.40"), Decimal("725.00"), None, Decimal("-12.50"), None]
    assert [r.auto for r in rows] == [Decimal("7250.40"), Decimal("7.25"), None, Decimal("-12.50"), None]
    assert [r.comma for r in rows] == [Decimal("0.00"), Decimal("7.25"), Decimal("0.00"), Decimal("-12.50"),
                                       Decimal("0.00")]


def test_day_month_year_dates(spark):
    df = _one_col(spark, ["09/03/2021", "31/02/2021", "ontem", "#NULO#", "Sem data", "2020-01-31", None])
    date, ok = parse_br_date("v")
    rows = df.select(date.alias("d"), ok.alias("ok")).collect()
    assert [r.d for r in rows] == [dt.date(2021, 3, 9), None, None, None, None, dt.date(2020, 1, 31), None]
    assert [r.ok for r in rows] == [True, True, False, True, True, True, True]


def test_compact_dates(spark):
    df = _one_col(spark, ["20200131", "00000000", "20201301", "", None])
    assert [r.d for r in df.select(parse_compact_date("v").alias("d")).collect()] == \
        [dt.date(2020, 1, 31), None, None, None, None]


def test_hash_of_a_punctuated_cpf(spark):
    # a made-up CPF for the test
    df = _one_col(spark, ["526.018.159-08", "52601815908", "123", None])
    rows = df.select(hash_id("v", "fixture-salt", "cpf").alias("h")).collect()
    expected = "2b6b10a74fd4ff0fe3a19ebbbc25d3d98eab353c1c32018322ffea567d5ff1de"
    assert [r.h for r in rows] == [expected, expected, None, None]


def test_cnpj_needs_fourteen_digits(spark):
    # made-up company ids for the test
    df = _one_col(spark, ["12.345.678/0001-90", "1234567800019"])
    rows = df.select(hash_id("v", "s", "cpf_or_cnpj").alias("h")).collect()
    assert rows[0].h is not None and len(rows[0].h) == 64
    assert rows[1].h is None


def test_name_key(spark):
    df = _one_col(spark, ["  Inês Brandão\t", "joão  da silva", None])
    assert [r.k for r in df.select(name_key("v").alias("k")).collect()] == \
        ["INES BRANDAO", "JOAO  DA SILVA", None]


def test_recoding(spark):
    origins = _one_col(spark, ["Recursos de pessoas físicas", "RECURSOS DE PESSOAS JURIDICAS",
                               "Recursos de partido político", "Recursos de outros candidatos", "PIX", None])
    assert [r.c for r in origins.select(donor_class("v").alias("c")).collect()] == \
        ["PF", "PJ", "Partido", "Candidato", None, None]
    sizes = _one_col(spark, ["00", "01", "03", "05", "07", ""])
    assert [r.c for r in sizes.select(company_size("v").alias("c")).collect()] == \
        ["NAO_INFORMADO", "ME", "EPP", "DEMAIS", None, None]
    poles = _one_col(spark, ["AT", " pa ", "RQ", "RE", "rd", "TC", None])
    assert [r.c for r in poles.select(litigant_role("v").alias("c")).collect()] == \
        ["Autor", "Autor", "Autor", "Reu", "Reu", "Terceiro", "Terceiro"]


def test_functions_stay_on_the_jvm(spark):
    df = _one_col(spark, ["1.234,56"]).select(parse_number("v", "auto").alias("x"), name_key(F.col("v")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_strip_matches_the_unicode_white_space_class(spark):
    from civiclens.functions.text import strip_ws
    chars = [chr(cp) for cp in range(0x0, 0x3100) if cp not in range(0xD800, 0xE000)]
    df = spark.createDataFrame([(f"{c}{c}x{c}y{c}",) for c in chars], "v string")
    diff = df.filter(strip_ws("v") != F.regexp_replace("v", r"(?U)^\s+|\s+$", ""))
    assert diff.count() == 0
