"""Allow and block rules for URLs, matched by hashed expressions.

A rule names a host and a path prefix. A URL is expanded into every pair of a
host suffix and a path prefix that a rule could name; the pairs are joined to
the rules on the first four bytes of their SHA-256 digests and confirmed by the
whole digests. Of several rules that fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.texts import lower_ascii
from civiclens.sources.tables import read_table

#: The shipped rules: action, host, path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DEFAULT_VERDICT = "allow"
_PREFIX = 8  # hexadecimal digits, four bytes


def _digest(host, path):
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """``pages`` with host, path, rule and verdict of their ``url``.

    ``rules`` has action, host and path. A rule fits its host and all its
    subdomains if the URL's path starts with the rule's. The longest rule wins;
    among equally long ones that with the longer host. The same rule given
    twice with different actions blocks. A URL that no rule fits gets
    ``default`` and a null rule; a null URL or one without ``://`` has an empty
    host and path, which no rule fits. Columns of ``pages`` with the names of
    the result are replaced. Every input row gives one row.
    """
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path")
             .agg(F.max("action").alias("action"))  # block sorts after allow
             .select(_digest(F.col("host"), F.col("path")).alias("_digest"), F.struct(
                 (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "action").alias("_match"))
             .withColumn("_prefix", F.left("_digest", F.lit(_PREFIX))))
    # Only prefixes as long as some rule's path can match: a few distinct numbers.
    sizes = [r[0] for r in rules.select((F.col("_match.size") - F.col("_match.host_size"))).distinct().collect()]
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    split = (pages.select(*keep, rest.alias("_rest"))
             .withColumn("host", lower_ascii(F.regexp_extract("_rest", r"^[^/?#]*", 0)))
             .withColumn("path", F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1))
             .withColumn("_row", F.monotonically_increasing_id()))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in sorted(sizes)])
                        .cast("array<string>"), lambda p: p.isNotNull())
    pairs = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    best = (split.select("_row", F.explode(pairs).alias("_digest"))
            .withColumn("_prefix", F.left("_digest", F.lit(_PREFIX)))
            .join(rules, ["_prefix", "_digest"]).groupBy("_row").agg(F.max("_match").alias("_match")))
    return (split.join(best, "_row", "left")
            .select(*keep, "host", "path", F.col("_match.rule").alias("rule"),
                    F.coalesce("_match.action", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shipped rules applied to every crawled page."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
