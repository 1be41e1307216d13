"""Recoding of free-text and coded categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclens.functions.text import strip_ws

# Donation origin text -> donor class; the first substring that matches
# the case-folded text wins.
DONOR_CLASS_RULES = [
    (("fisic", "físic"), "PF"),
    (("jurid", "juríd"), "PJ"),
    (("partido",), "Partido"),
    (("candidato",), "Candidato"),
]

# Registry company size codes.
COMPANY_SIZES = {"00": "NAO_INFORMADO", "01": "ME", "03": "EPP", "05": "DEMAIS"}

# Court litigant poles -> role; anything else is a third party.
LITIGANT_ROLES = {"AT": "Autor", "PA": "Autor", "RQ": "Autor", "RE": "Reu", "RD": "Reu"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def donor_class(c) -> Column:
    folded = F.lower(_col(c))
    out = None
    for needles, label in DONOR_CLASS_RULES:
        cond = None
        for n in needles:
            cond = folded.contains(n) if cond is None else (cond | folded.contains(n))
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def company_size(c) -> Column:
    m = F.create_map(*[F.lit(x) for kv in COMPANY_SIZES.items() for x in kv])
    return F.try_element_at(m, strip_ws(_col(c)))


def litigant_role(c) -> Column:
    m = F.create_map(*[F.lit(x) for kv in LITIGANT_ROLES.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.upper(strip_ws(_col(c)))), F.lit("Terceiro"))
