"""civiclens: Spark jobs for public-accountability records.

The package turns raw legislative, electoral, registry, contract, gazette and
court records into validated, pseudonymised tables, merges them into
snapshots, links them into a graph of officials, people and companies, and
computes spending anomaly tests and a consistency score.

Layout:

* ``functions``  column expressions (cleaning, numbers, dates, hashing, names)
* ``sources``    readers and writers (Parquet tables, JSON lines, CSV dumps, API pages)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      whole jobs that read source tables and return result tables
* ``streaming``  incremental ingestion with Structured Streaming
"""

__version__ = "0.1.0"
