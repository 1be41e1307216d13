"""Pseudonymisation of taxpayer ids (CPF, CNPJ)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid digit counts per id kind: a CPF has 11 digits, a CNPJ 14.
ID_LENGTHS = {"cpf": (11,), "cnpj": (14,), "cpf_or_cnpj": (11, 14)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c) -> Column:
    """Keep only the ASCII digits."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def id_is_valid(c, kind: str = "cpf") -> Column:
    """True when the digits of the id have a valid length for ``kind``."""
    return F.length(digits_only(c)).isin(*ID_LENGTHS[kind])


def hash_id(c, salt: str, kind: str = "cpf") -> Column:
    """Lowercase hex SHA-256 of ``salt:digits`` for a valid id, else null.

    ``concat`` (not ``concat_ws``) keeps a null id null instead of hashing
    the salt alone. No check-digit test is made.
    """
    if not salt:
        raise ValueError("a non-empty salt is required")
    d = digits_only(c)
    return F.when(id_is_valid(c, kind), F.sha2(F.concat(F.lit(salt + ":"), d), 256))
