"""Landing of raw source rows as immutable per-run folders.

A file stream only sees whole new files, so every crawl run is written
once, as its own ``run_date=`` folder, and never appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def land_runs(df: DataFrame, root: str, run_col: str = "run_date") -> None:
    """Write ``df`` below ``root`` with one folder per run. Runs already
    landed are replaced whole, so re-landing a run does not duplicate it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(run_col).parquet(root))
