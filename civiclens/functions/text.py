"""String cleaning: white space, null markers and name match keys."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, Ogham space mark, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space. Spark's trim only removes the plain space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
               "\u200a\u2028\u2029\u202f\u205f\u3000")

NOT_ASCII = r"[^\x00-\x7F]"

# Null markers of the election dumps, compared after stripping.
ELECTION_NULLS = ["", "#NULO#", "#NULO", "#NE#", "#NE", "-1"]
# Null markers of the company registry dumps.
REGISTRY_NULLS = ["", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove outer white space of any kind (tabs, newlines, Unicode spaces).
    A character-set trim, not a regular expression, so it stays cheap where
    the optimizer repeats it inside pushed-down filters."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def null_if_blank(c) -> Column:
    """Strip outer white space; an empty result becomes null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def clean_sentinel(c, markers: list[str] = ELECTION_NULLS) -> Column:
    """Strip outer white space and double quotes (together, so nothing is
    left for a second pass); a null marker becomes null."""
    s = F.btrim(_col(c), F.lit(WHITE_SPACE + '"'))
    return F.when(~s.isin(*markers), s)


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str, str]:
    """Characters that a compatibility decomposition without combining marks
    changes, generated from the Unicode database: those that become one other
    character, what each becomes, and "x=yz" entries, split by a private-use
    character, for those that become several. Hangul syllables, which
    decompose by rule into letters of their own, stay whole."""
    src, dst, several = [], [], []
    for cp in range(0xA0, 0x10000):
        ch = chr(cp)
        if 0xAC00 <= cp < 0xD7A4 or 0xD800 <= cp < 0xE000 or unicodedata.combining(ch):
            continue
        base = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
        elif len(base) > 1:
            several.append(f"{ch}={base}")
    return "".join(src), "".join(dst), "\ue000".join(several)


def name_key(c) -> Column:
    """Match key for names: outer white space stripped, upper case, accents
    removed (compatibility decomposition, combining marks dropped). Inner
    spaces stay as they are."""
    upper = F.upper(strip_ws(c))
    src, dst, several = _fold_table()
    key = F.regexp_replace(F.translate(upper, src, dst), r"\p{M}+", "")
    # Few names hold a character that becomes several, so the look-up by character is for these alone.
    parts = F.str_to_map(F.lit(several), F.lit("\ue000"), F.lit("="))
    spread = F.array_join(F.transform(F.split(key, ""), lambda x: F.coalesce(F.try_element_at(parts, x), x)), "")
    wide = "[" + "".join(f"\\x{{{ord(e[0]):X}}}" for e in several.split("\ue000")) + "]"
    # That pattern names over a thousand characters, so only a name that isn't plain ASCII without its accents is tested for it.
    return F.when(~upper.rlike(NOT_ASCII), upper).when(~key.rlike(NOT_ASCII), key).when(key.rlike(wide), spread).otherwise(key)
