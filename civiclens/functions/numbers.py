"""Money and number parsing in the dialects the sources deliver."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.functions.text import strip_ws

MONEY = "decimal(18,2)"


def parse_number(c, dialect: str = "auto", type_: str = MONEY) -> Column:
    """Parse text as a number.

    * ``strict``  drop every '.', read ',' as the point ('1.5' -> 15)
    * ``auto``    drop '.' only when a ',' is present ('1.5' -> 1.5)
    * ``comma``   replace ',' by '.' only; a failure gives 0
    * ``integer`` a trimmed integer

    Outer white space is ignored and a leading '-' is kept. Except for
    ``comma``, empty, null or unparseable text gives null.
    """
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    no_dots = F.translate(s, ".", "")
    if dialect == "strict":
        return _try(F.translate(no_dots, ",", "."), type_)
    if dialect == "auto":
        return _try(F.when(s.contains(","), F.translate(no_dots, ",", ".")).otherwise(s), type_)
    if dialect == "comma":
        return F.coalesce(_try(F.translate(s, ",", "."), type_), F.lit(0).cast(type_))
    if dialect == "integer":
        return _try(s, "bigint")
    raise ValueError(f"unknown number dialect {dialect!r}")


def _try(c: Column, type_: str) -> Column:
    return c.try_cast(type_)
