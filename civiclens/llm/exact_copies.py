"""Documents with equal texts, found with a Bloom filter.

A first pass counts how many texts fall on each cell of the filter and keeps a
bit for every cell with several. A second pass looks each text up: one whose
cell has no bit is unique and passes straight through, and only the others are
shuffled and grouped by their whole digest. The filter never misses a copy, so
the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.llm.similar import small_side
from civiclens.operators.groups import join_group_values
from civiclens.session import cut_lineage
from civiclens.sources.tables import read_table

#: Cells for each document: about 3 % of the unique ones share theirs with another text and are shuffled in vain.
CELLS_PER_DOC = 32
#: The filter is broadcast, so it has at most 2^31 cells (256 MB). More than 67 million documents fill it more densely; then more
#: unique ones are shuffled, and the result stays the same.
MAX_CELL_BITS = 31
#: What one space replaces: longer blanks, and single ones other than a space.
_OTHER_BLANKS = r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text`` with every run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _OTHER_BLANKS, " "), 256)


def crowded_cells(cells: DataFrame) -> DataFrame:
    """(bucket, bits): a bit for every ``cell`` that occurs more than once, in bitmaps of 4 KB."""
    several = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    return several.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))


def is_crowded(cell: Column, bits: Column) -> Column:
    """Whether ``cell`` has its bit in the bitmap of its bucket."""
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def exact_copies(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every document.

    Texts that differ only in the length and kind of white space are equal;
    null and empty texts are equal too. Of equal texts the one with the smallest
    doc_id is kept. ``doc_id`` identifies a document; other columns don't matter.
    """
    digests = cut_lineage(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text_digests")
    n_docs = digests.count()
    bits = min(MAX_CELL_BITS, max(1, n_docs * CELLS_PER_DOC).bit_length())
    placed = digests.withColumn("cell", F.shiftrightunsigned(F.xxhash64("text_sha256"), 64 - bits) + 1)
    bloom = F.broadcast(cut_lineage(crowded_cells(placed.select("cell")), "crowded_cells"))
    seen = placed.withColumn("bucket", F.bitmap_bucket_number("cell")).join(bloom, "bucket", "left")
    seen = seen.select("doc_id", "text_sha256", is_crowded(F.col("cell"), F.col("bits")).alias("maybe"))
    unique = seen.where(~F.col("maybe")).select("doc_id", "text_sha256", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    others = cut_lineage(seen.where("maybe").select("doc_id", "text_sha256"), "maybe_repeated")
    groups = cut_lineage(others.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text_groups")
    found = unique.unionByName(join_group_values(others, groups, "text_sha256", "group_size", n_docs))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The first of equal documents, with all its columns."""
    dropped = cut_lineage(exact_copies(docs).where("not kept").select("doc_id"), "dropped_copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document."""
    return exact_copies(read_table(spark, tables_dir, "documents"))
