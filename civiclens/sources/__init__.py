"""Readers and writers: Parquet source tables, JSON lines, CSV dumps and
landed API pages."""
