"""Date parsing for the source formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.functions.text import strip_ws

_ISO = r"^\d{4}-\d{2}-\d{2}$"
_BR = r"^\d{1,2}/\d{1,2}/\d{4}$"
_MARKER_OR_BR = rf"^#|^[Ss][Ee][Mm] |{_BR}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """A yyyy-mm-dd date; anything else (or an impossible date) is null."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd"))


def parse_compact_date(c) -> Column:
    """Registry dates written yyyymmdd; all zeros, empty or impossible give null."""
    s = strip_ws(_col(c))
    return F.when(s.rlike(r"^\d{8}$") & (s != "00000000"), F.try_to_date(s, "yyyyMMdd"))


def parse_br_date(c) -> tuple[Column, Column]:
    """Day/month/year dates of the election and sanction sources.

    Returns ``(date, ok)``. A value starting with '#' or, in any case, with
    'sem ' is a deliberate null. d/m/yyyy gives that date, or null when the
    date does not exist. yyyy-mm-dd is accepted too. Anything else fails
    the record: ``ok`` is false and the date is null. A null value is null
    and ok.
    """
    s = strip_ws(_col(c))
    iso = s.rlike(_ISO)
    iso_date = F.try_to_date(s, "yyyy-MM-dd")
    date = F.when(s.rlike(_BR), F.try_to_date(s, "d/M/yyyy")).when(iso, iso_date)
    # One look for all usual forms: a filter on ``ok`` cleans the text anew for each time that it is named here.
    ok = F.coalesce(s.rlike(_MARKER_OR_BR), F.lit(True)) | (iso & iso_date.isNotNull())
    return date, ok
