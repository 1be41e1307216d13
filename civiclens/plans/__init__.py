"""Whole jobs. Each public job takes ``(spark, tables_dir, ...)``, reads the
source tables it needs from ``tables_dir`` and returns its result table."""
