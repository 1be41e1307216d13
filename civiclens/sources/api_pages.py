"""Landed API responses: one row per fetched page, the body as JSON text.

Bodies are parsed once into Spark's VARIANT type, which keeps the shape of
each value (object, array, string, JSON null, absent), so fields that are
sometimes an object and sometimes a string can be told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.sources.tables import read_table


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``doc``, the body parsed as VARIANT (null when the
    body is not valid JSON)."""
    return pages.withColumn("doc", F.try_parse_json("body"))


def read_pages(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """Pages of one API source with ``doc``, the parsed body."""
    return parse_pages(read_table(spark, tables_dir, "api_pages").filter(F.col("source") == source))


def shape(v: Column) -> Column:
    """The JSON type of a variant value: OBJECT, ARRAY, STRING, ... or null."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def text_or_field(v: Column, field: str) -> Column:
    """A string value, or the ``field`` of an object value, as text."""
    s = shape(v)
    return (F.when(s == "OBJECT", F.try_variant_get(v, f"$.{field}", "string"))
            .when(s.isin("STRING", "BIGINT", "DECIMAL", "DOUBLE", "INT", "BOOLEAN"),
                  F.try_variant_get(v, "$", "string")))


def as_array(v: Column) -> Column:
    """An array value as array<variant>; a single object counts as a list
    of one; anything else is empty."""
    s = shape(v)
    return (F.when(s == "ARRAY", F.try_variant_get(v, "$", "array<variant>"))
            .when(s == "OBJECT", F.array(v))
            .otherwise(F.array().cast("array<variant>")))
