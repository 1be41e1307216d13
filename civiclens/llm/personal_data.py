"""Personal data in texts: strict patterns, and boosted trees for the rest.

E-mail addresses, IP addresses, card numbers and phone numbers in full form are
found by pattern and checksum. Generators with a high recall also propose every
number and address-like string, overlapping or not. Gradient-boosted trees
judge these by their format and the text around them; they learn from the
corpus itself, in which proposals that overlap a strict match are examples of
personal data, and dates, digits inside hexadecimal tokens and the like are
examples of harmless text. Any other proposal is added where it scores above
nearly all harmless ones and no lower than nearly all strict matches, measured
on documents that the trees have not learnt from.

Credentials and bank account numbers have forms or check digits of their own,
which tell them without the trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.texts import bound, running_sums
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

#: Kinds in the order in which spans with one start are listed, and a character that each needs. A match
#: begins where the one before ended or where no longer match could begin, which spares useless attempts.
PATTERNS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Further kinds, told by form: values assigned to a name such as password, keys of well-known services, private keys, and bank
#: accounts (IBAN) by their check digits. Each comes with a cheap test that every text with a match passes.
FORMS = {
    "secret": (r"(?i)(?:passw|pwd|secret|token|key)[^=:]{0,8}[=:]|AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk-|eyJ|PRIVATE KEY",
               r"(?i:(?<![\p{L}\p{N}])(?:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?)[^\s\"',;<>]{8,}+"
               r"|(?<![\p{L}\p{N}])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}+|sk-[A-Za-z0-9_-]{20,}+"
               r"|eyJ[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}+)(?![\p{L}\p{N}])|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    "iban": (r"[A-Z]{2}[0-9]{2}\x20?[0-9A-Z]{4}", r"(?<![\p{L}\p{N}])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])"),
}
#: Kind of the spans that the trees add.
OTHER = "other"
#: Numbers written like a card's, which are none if the check digit is wrong.
CARD_LIKE = r"^[0-9](?:[\x20-]?[0-9]){11,18}$"
PROPOSALS = {"number": ("", r"\(?[0-9](?:[\x20().\x2D/]{0,2}[0-9]){6,}+"), "address": ("@", r"[^\s@<>]{1,64}+@[^\s@<>]++")}
#: A cheap test that every text with a card number or a proposed number passes.
TWO_DIGITS = r"[0-9][\x20().\x2D/]{0,2}[0-9]"
#: Words near a number or address that tell what it is.
HINTS = ("phone", "tel", "call", "mail", "contact", "card", "ssn", "iban")
CONTEXT = 24
#: Proposals that are harmless by their form: dates, and addresses without a letter after the at sign.
HARMLESS = (r"^(?:(?:19|20)[0-9]{2}([./-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])(?![0-9])"
            r"|[0-3]?[0-9]([./-])[0-3]?[0-9]\2(?:19|20)[0-9]{2}(?![0-9])|[^@]*@[^\p{L}]*$)")
#: The rest of a hexadecimal token before and after digits.
HEX_BEFORE, HEX_AFTER = r"(?:^|[^\p{L}\p{N}_-])[0-9A-Fa-f-]*[A-Fa-f][0-9A-Fa-f-]*$", r"^[0-9A-Fa-f-]*[A-Fa-f][0-9A-Fa-f-]*(?:$|[^\p{L}\p{N}_-])"
#: Proposals that the trees are fitted on, at most, and shares of harmless ones above the threshold and of strict matches below it.
TRAINING_PROPOSALS, FALSE_ALARMS, MISSES = 20_000, 0.001, 0.01


def find_spans(text: Column, pattern: str, needs: str = "", test: str = TWO_DIGITS) -> Column:
    """(start, end, value, before, after) of every match, places in code points,
    end exclusive; before and after hold up to ``CONTEXT`` characters between it
    and its neighbours. A text without ``needs``, or where that is empty one that
    fails ``test``, gives null."""
    def placed(parts: Column) -> Column:
        sizes = F.transform(parts["found"], lambda value, i: F.length(F.get(parts["between"], i)) + F.length(value))
        return bound(F.struct(running_sums(sizes).alias("ends"), parts.alias("parts")), lambda x: F.transform(x["parts"]["found"], lambda value, i: F.struct(
            (F.get(x["ends"], i) - F.length(value)).alias("start"), F.get(x["ends"], i).alias("end"), value.alias("value"),
            F.right(F.get(x["parts"]["between"], i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(x["parts"]["between"], i + 1), F.lit(CONTEXT)).alias("after"))))
    found = bound(F.struct(F.regexp_extract_all(text, F.lit(pattern), 0).alias("found"), F.split(text, pattern, -1).alias("between")), placed)
    return F.when(F.contains(text, F.lit(needs)) if needs else text.rlike(test), found)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def doubled(digit: Column, i: Column) -> Column:
        n = digit.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)
    each = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda d: d != ""), doubled)
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10 == 0


def passes_iban(value: Column) -> Column:
    """Whether the check digits of a bank account number are right."""
    plain = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 40), F.left(plain, F.lit(4)))
    letters = F.filter(F.split(moved, ""), lambda c: c != "")
    number = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    return F.aggregate(letters, F.lit(0), lambda rest, c: (rest * F.when(c.rlike("[0-9]"), 10).otherwise(100) + number(c)) % 97) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "iban":
        return passes_iban(value)
    if kind == "ip":
        plain = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(plain(p)) <= 3) & (F.left(plain(p), F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _features(p: Column) -> dict[str, Column]:
    """Format and context of a proposal. None of them is the plus sign that strict phone numbers have, so that others can be like them, or a letter beside it, which tells hexadecimal tokens."""
    value, near = p["value"], F.lower(F.concat(p["before"], F.lit(" "), p["after"]))
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    return {
        "length": F.length(value), "digits": count("[0-9]"), "letters": count(r"\p{L}"), "dots": count(r"\."), "dashes": count("-"),
        "blanks": count(" "), "brackets": count("[()]"), "slashes": count("/"), "groups": F.size(F.split(value, "[^0-9]+")),
        "luhn": passes_luhn(_digits(value)).cast("int"), "at": F.contains(value, F.lit("@")).cast("int"),
        "hinted": reduce(Column.__or__, [F.contains(near, F.lit(h)) for h in HINTS]).cast("int"),
    }


def _harmless(p: Column) -> Column:
    """Whether a proposal is known to be no personal data."""
    in_hex = p["value"].rlike("^[0-9]+$") & (p["before"].rlike(HEX_BEFORE) | p["after"].rlike(HEX_AFTER))
    return p["value"].rlike(HARMLESS) | in_hex


SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _strict(text: Column, order: int, kind: str) -> Column:
    """The valid matches of one kind."""
    found = find_spans(text, PATTERNS[kind][1], PATTERNS[kind][0]) if kind in PATTERNS else find_spans(text, FORMS[kind][1], test=FORMS[kind][0])
    valid = F.filter(found, lambda s: _valid(kind, s["value"]))
    spans = F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))
    return F.coalesce(spans, F.array().cast(SPANS))


def _is_known(p: Column) -> Column:
    """Whether a proposal holds a strict match. Proposals take in all that surrounds a number, but for a plus sign before it."""
    value = F.concat(F.when(p["before"].endswith("+"), "+").otherwise(""), p["value"])
    holds = lambda kind: F.exists(F.regexp_extract_all(value, F.lit(PATTERNS[kind][1]), 0), lambda v: _valid(kind, v))
    return reduce(Column.__or__, map(holds, PATTERNS))


def _proposed(text: Column) -> Column:
    """Every proposal with the text around it and whether it holds a strict match."""
    found = F.concat(*[F.coalesce(find_spans(text, pattern, needs), F.array().cast(
        "array<struct<start:int,end:int,value:string,before:string,after:string>>")) for needs, pattern in PROPOSALS.values()])
    return F.transform(found, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "value", "before", "after")], _is_known(s).alias("known")))


def accept_proposals(proposals: DataFrame) -> DataFrame:
    """(doc_id, start, end) of the proposals that the trees accept, of those not known to be personal data or harmless."""
    names = list(_features(F.col("p")))
    rows = proposals.select("doc_id", "p.start", "p.end", F.when(F.col("p.known"), 1.0).when(_harmless(F.col("p")), 0.0).alias("label"),
                            *[x.cast("double").alias(name) for name, x in _features(F.col("p")).items()])
    fails = F.col("p.value").rlike(CARD_LIKE) & ~F.col("p.known")
    rows = cut_lineage(rows.where(~fails), "proposals")
    learnt = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    some = lambda label: rows.where(learnt & (F.col("label") == label)).orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start").limit(TRAINING_PROPOSALS // 2)
    sample = cut_lineage(some(0).unionByName(some(1)), "proposal_sample")
    if sample.select("label").distinct().count() < 2:
        return rows.select("doc_id", "start", "end").limit(0)
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, checkpointInterval=-1).fit(vectors.transform(sample))
    score = lambda df: trees.transform(vectors.transform(df)).withColumn("score", F.get(vector_to_array("probability"), 1))
    bound_of = lambda label, share: F.percentile_approx(F.when(F.col("label") == label, F.col("score")), share, 100_000)
    harmless, strict = score(rows.where(~learnt & F.col("label").isNotNull())).select(bound_of(0, 1 - FALSE_ALARMS), bound_of(1, MISSES)).first()
    if harmless is None or strict is None:
        return rows.select("doc_id", "start", "end").limit(0)
    return score(rows.where("label is null")).where((F.col("score") > harmless) & (F.col("score") >= strict)).select("doc_id", "start", "end")


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for every document, as arrays of start, order, end and kind.

    ``base`` has the strict matches, for each kind from left to right without
    overlap; ``spans`` has these, the matches of ``FORMS`` and the proposals that
    the trees accept, of kind ``OTHER``. Both are sorted by start, then by kind as
    listed. Null and empty texts have none. Where the corpus lacks examples of
    either sort, the trees add nothing. ``doc_id`` identifies a document.
    """
    text = F.coalesce("text", F.lit(""))
    strict, forms = (F.array_sort(F.concat(*[_strict(text, order, kind) for order, kind in enumerate([*PATTERNS, *FORMS]) if kind in kinds]))
                     for kinds in (PATTERNS, FORMS))
    found = cut_lineage(docs.select("doc_id", strict.alias("base"), forms.alias("forms"), _proposed(text).alias("proposed")), "personal_data")
    added = accept_proposals(found.select("doc_id", F.explode_outer("proposed").alias("p")).where("p is not null"))
    added = added.groupBy("doc_id").agg(F.collect_list(F.struct(  # at most the proposals of one document
        "start", F.lit(len(PATTERNS) + len(FORMS)).alias("order"), "end", F.lit(OTHER).alias("kind"))).alias("added"))
    return found.join(added, "doc_id", "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", "forms", F.coalesce("added", F.array().cast(SPANS)))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the strict matches of each kind and the places of all spans, for every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return scan_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(F.filter("base", lambda s: s["order"] == order)).cast("long").alias(f"n_{kind}") for order, kind in enumerate(PATTERNS)],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
