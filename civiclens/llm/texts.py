"""Column expressions over texts that several corpus jobs share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space and the control characters tab to carriage return.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
_BLANK_CHARS = " \t\n\x0b\x0c\r"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    inner = F.btrim(text, F.lit(_BLANK_CHARS))
    return F.when(inner != "", F.split(inner, BLANK + "+")).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row. An array that a
    lambda reads by position would otherwise be computed for every element."""
    return F.transform(F.array(value), use)[0]


_SUM_BLOCK = 256


def running_sums(values: Column) -> Column:
    """The sum of an array's numbers up to each of them. Results grow block by
    block, since adding to a long array copies it each time."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _SUM_BLOCK).cast("int")),
                         lambda b: F.slice(values, b * _SUM_BLOCK + 1, _SUM_BLOCK))
    none = F.array().cast("array<int>")

    def add(done: Column, value: Column) -> Column:
        upto = done["upto"] + value
        return F.struct(upto.alias("upto"), F.concat(done["sums"], F.array(upto)).alias("sums"))

    def sums(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.struct(start.alias("upto"), none.alias("sums")), add, lambda done: done["sums"])

    def joined(x: Column) -> Column:
        ends = lambda blocks: sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, n: total + n)), F.lit(0))
        return bound(F.struct(x.alias("blocks"), ends(x).alias("ends")), lambda y: F.flatten(F.transform(
            y["blocks"], lambda b, i: sums(b, F.coalesce(F.get(y["ends"], i - 1), F.lit(0))))))

    return F.when(F.size(values) > 0, bound(blocks, joined)).otherwise(none)
