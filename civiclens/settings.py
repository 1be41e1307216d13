"""Job parameters shared across modules."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Salt of the id hashes when neither the caller nor the session names one.
# Production runs set ``spark.civiclens.salt`` to a secret value.
DEFAULT_SALT = "fixture-salt"


def salt_of(spark: SparkSession, salt: str | None = None) -> str:
    """The salt to hash ids with: the argument, else the session setting
    ``spark.civiclens.salt``, else the default."""
    return salt or spark.conf.get("spark.civiclens.salt", None) or DEFAULT_SALT
