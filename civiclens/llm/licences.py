"""Recognise licences by the digest of a canonical form of the text.

Case, punctuation, white space, copyright lines and spellings that mean the
same are levelled, then the SHA-256 digest of what remains is joined to the
digests of known licence texts and notices. A whole document can be a licence,
and any line or paragraph of it can be a notice such as "Released under the MIT
License." or the header that a licence recommends for source files.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.texts import bound
from civiclens.sources.tables import read_table

#: Lines that name the owner and the year, which differ between copies of one licence.
_OWNER_LINE = r"(?m)^[^\w\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©)[^\n]*$|^all rights reserved\.?$"
#: Spellings that count as the same; the right-hand form is kept.
SPELLINGS = {
    "licence": "license", "sublicence": "sublicense", "acknowledgement": "acknowledgment", "merchantibility": "merchantability",
    "noncommercial": "non commercial", "non infringement": "noninfringement", "whilst": "while", "organisation": "organization",
    "recognise": "recognize", "favour": "favor", "judgement": "judgment", "per cent": "percent", "v": "version", "https": "http",
}
#: What follows the terms of a licence; copies often lack it.
_TERMS_END = "END OF TERMS AND CONDITIONS"
#: Addresses that the Free Software Foundation has had; copies of a licence name any of them.
_ADDRESSES = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307", "59 Temple Place - Suite 330, Boston, MA 02111-1307", "675 Mass Ave, Cambridge, MA 02139")
_GNU_HEADER = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License "
               "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
#: Sentences that name a licence; {version} stands for each listed version.
NOTICES = {
    "Apache-{version}": (["2.0"], ["Licensed under the Apache License, Version {version}.",
                                    'Licensed under the Apache License, Version {version} (the "License");',
                                    'Licensed under the Apache License, Version {version} (the "License"); you may not use this file except in compliance '
                                    "with the License. You may obtain a copy of the License at"]),
    "MIT": ([""], ["Released under the MIT License.", "Licensed under the MIT License."]),
    "GPL-{version}": (["2", "3"], ["This work is licensed under the GNU General Public License, version {version}.",
                                   "Licensed under the GNU General Public License, version {version}.",
                                   _GNU_HEADER.format(what="program", kind="", version="{version}")]),
    "LGPL-{version}": (["2", "2.1", "3"], [_GNU_HEADER.format(what=what, kind=kind, version="{version}")
                                           for what in ("library", "program") for kind in ("Lesser ", "Library ")]),
    "MPL-{version}": (["2.0"], ["This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.",
                                "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}. If a copy of the MPL was not "
                                "distributed with this file, You can obtain one at http://mozilla.org/MPL/{version}/."]),
    "CC-BY-{version}": (["3.0", "4.0"], ["Licensed under CC BY {version}."]),
    "CC-BY-SA-{version}": (["3.0", "4.0"], ["Licensed under CC BY-SA {version}."]),
    "CC-BY-NC-{version}": (["3.0", "4.0"], ["Licensed under CC BY-NC {version}."]),
}


def canonical_text(text: Column) -> Column:
    """``text`` with everything levelled that does not change a licence's meaning."""
    def without_owners(text: Column) -> Column:
        marked = [F.contains(text, F.lit(mark)) for mark in ("copyright", "(c)", "©", "all rights")]
        return F.when(reduce(Column.__or__, marked), F.regexp_replace(text, _OWNER_LINE, "")).otherwise(text)
    text = F.regexp_replace(bound(F.lower(text), without_owners), r"[^\p{L}\p{N}]+", " ")
    text = F.concat(F.lit(" "), F.btrim(text), F.lit(" "))
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.btrim(text)


def text_variants(text: str) -> set[str]:
    """``text`` as copies of it occur: with each address, with the owner's line filled in, and without what follows the terms."""
    found = {text, re.sub(r"(?m)^ *Copyright \[yyyy\].*$", "", text)}
    if _TERMS_END in text:
        terms = text[:text.index(_TERMS_END)]
        found |= {terms, terms + _TERMS_END}
    address = re.compile("|".join(re.escape(a).replace(r"\ ", r"\s+") for a in _ADDRESSES))
    return found | {address.sub(a, t) for t in found if address.search(t) for a in _ADDRESSES}


def known_licences(spark: SparkSession) -> DataFrame:
    """(digest, licence) of the shipped licence texts and notices."""
    rows = [(file.name.removesuffix(".txt"), text) for file in resources.files("civiclens.llm").joinpath("licence_texts").iterdir()
            for text in sorted(text_variants(file.read_text("utf-8")))]
    for name, (versions, notices) in NOTICES.items():
        rows += [(name.format(version=v), n.format(version=v)) for v in versions for n in notices]
    return (spark.createDataFrame(rows, "licence string, text string")
            .select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "licence").distinct())


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences of each document.

    Returns doc_id, licence (the known text that the whole document is, else
    null) and notices (sorted names of the licences that single lines or paragraphs name).
    Null and empty texts, and texts without letters or digits, have neither.
    ``known`` has digest and licence; of several names with one digest the
    first in order is returned for a whole text and all of them for a notice.
    """
    # A document's lines hold a notice only if they speak of a licence, so others need no digest.
    named = lambda part: part.rlike("(?i)licen[sc]e")
    # A header is wrapped over several lines, which comment marks may begin.
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*+\n"), lambda part: F.contains(part, F.lit("\n")) & named(part))
    lines = F.when(named(F.col("text")), F.concat(F.filter(F.split("text", "\n"), named), paragraphs))
    # explode() would make Spark build the array twice, to filter out empty ones.
    units = (docs.select("doc_id", F.explode_outer(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text"))),
        F.transform(F.coalesce(lines, F.array().cast("array<string>")),
                    lambda line: F.struct(F.lit(False).alias("whole"), line.alias("text"))))).alias("unit"))
             .select("doc_id", "unit.whole", F.sha2(canonical_text(F.col("unit.text")), 256).alias("digest")))
    return units.join(known, "digest", "left").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))
