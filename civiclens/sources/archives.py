"""ZIP archives of delimited text files, read as they are delivered.

An archive's directory lies at its end, so tasks open archives through the
file system and seek. One job lists the files in all archives; then each file is
a task of its own that unpacks and parses it piece by piece, so neither an
archive nor a file is ever held in memory or unpacked to disk.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.session import cut_lineage

_ROWS_PER_BATCH = 5_000
#: What a broken archive or file raises while it is read.
_DAMAGE = (zipfile.BadZipFile, EOFError, OSError, ValueError, NotImplementedError, RuntimeError, csv.Error, zipfile.zlib.error)


def open_archive(path: str) -> zipfile.ZipFile:
    """The archive at ``path``, a URI of any file system that tasks can reach."""
    system, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
    return zipfile.ZipFile(system.open_input_file(name))


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path in batch.column("path").to_pylist():
            try:
                with open_archive(path) as archive:
                    rows += [(path, item.filename, item.file_size, None) for item in archive.infolist() if not item.is_dir()]
            except _DAMAGE as error:
                rows.append((path, None, 0, str(error) or type(error).__name__))
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "file", "size", "error"), r)) for r in rows],
                                         schema=pa.schema([("path", pa.string()), ("file", pa.string()), ("size", pa.int64()), ("error", pa.string())]))


def read_zipped_csv(spark: SparkSession, folder: str, columns: Sequence[str], encoding: str = "latin-1",
                    separator: str = ";") -> tuple[DataFrame, DataFrame]:
    """``(rows, damaged)`` of all ``*.zip`` archives in ``folder``.

    ``rows`` has archive and file (their names), header (the file's column names
    in upper case) and the wanted ``columns``, matched by name whatever the case.
    Values are text as delivered; an empty one and one of a column that the file
    lacks are null. Quoted values may hold separators and line breaks. ``damaged``
    names each archive that can't be read to its end, with the reason; none of
    its rows are returned, and it doesn't affect the others.
    """
    names = [c.upper() for c in columns]
    schema = pa.schema([("archive", pa.string()), ("file", pa.string()), ("header", pa.list_(pa.string())), ("error", pa.string()),
                        *[(c, pa.string()) for c in columns]])

    def parse(path: str, file: str) -> Iterator[pa.RecordBatch]:
        archive_name = path.rsplit("/", 1)[-1]
        header: list[str] = []

        def batch(found: list[list[str]], error: str | None = None) -> pa.RecordBatch:
            places = [header.index(n) if n in header else None for n in names]
            values = [[(r[p] or None) if p is not None and p < len(r) else None for r in found] for p in places]
            return pa.RecordBatch.from_arrays([pa.array([x] * len(found), field.type) for x, field in zip((archive_name, file, header, error), schema)]
                                              + [pa.array(v, pa.string()) for v in values], schema=schema)

        try:
            with open_archive(path) as archive, archive.open(file) as member:
                lines = csv.reader(io.TextIOWrapper(member, encoding, newline=""), delimiter=separator)
                header = [name.strip().upper() for name in next(lines, [])]
                found = []
                for row in lines:
                    if row:
                        found.append(row)
                    if len(found) == _ROWS_PER_BATCH:
                        yield batch(found)
                        found = []
                yield batch(found)
        except _DAMAGE as error:
            yield batch([[]], str(error) or type(error).__name__)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)  # descriptions can be long
        for files in batches:
            for path, file in zip(files.column("path").to_pylist(), files.column("file").to_pylist()):
                yield from parse(path, file)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path")  # the content isn't read
    listed = cut_lineage(archives.mapInArrow(_list_files, "path string, file string, size long, error string"), "archive_files")
    files = listed.filter("file is not null")
    ddl = ", ".join(f"`{f.name}` {'array<string>' if f.name == 'header' else 'string'}" for f in schema)
    # Each file is dealt to a partition of its own, the largest first.
    tasks = files.repartitionByRange(max(1, files.count()), F.col("size").desc(), "path", "file").select("path", "file")
    read = cut_lineage(tasks.mapInArrow(parse_files, ddl), "archive_rows")
    name = F.element_at(F.split("path", "/"), -1)
    damaged = (listed.filter("error is not null").select(name.alias("archive"), "error")
               .unionByName(read.filter("error is not null").select("archive", "error")).groupBy("archive").agg(F.min("error").alias("error")))
    return read.filter("error is null").join(damaged.select("archive"), "archive", "left_anti").drop("error"), damaged
