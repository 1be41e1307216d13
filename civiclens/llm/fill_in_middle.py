"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, which are written
with marks before them and the middle last. Some documents stay as they are.
Form and cuts come from a hash of the document's id, so a rerun agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Percentage of documents that stay plain, and of the others that begin with their suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Characters that are held as separate values at once, which bounds the memory.
_BLOCK = 1 << 20


def split_characters(texts: pa.StringArray) -> pa.ListArray:
    """Each text as the list of its characters. They share the texts' bytes: only the places where characters begin are new."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data)).astype(np.int32)
    characters = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pa.ListArray.from_arrays(np.searchsorted(starts, ends - ends[0]).astype(np.int32), characters)


def cut_texts(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> list[pa.StringArray]:
    """Prefix, middle and suffix of each text, cut after ``first`` and after ``second`` characters."""
    lists = split_characters(texts)
    characters, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    starts = lists.offsets.to_numpy()[:-1]
    ordinals = pc.subtract(pa.array(np.arange(len(characters))), pc.take(pa.array(starts), parents))
    roles = pc.add(pc.greater_equal(ordinals, pc.take(pa.array(first), parents)).cast(pa.int8()),
                   pc.greater_equal(ordinals, pc.take(pa.array(second), parents)).cast(pa.int8()))
    parts = []
    for role in range(3):
        chosen = pc.equal(roles, pa.scalar(role, pa.int8()))
        sizes = np.bincount(pc.filter(parents, chosen).to_numpy(), minlength=len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, pc.filter(characters, chosen)), ""))
    return parts


def _cut_bounded(texts: pa.StringArray, first: np.ndarray, second: np.ndarray) -> Iterator[list[pa.StringArray]]:
    """``cut_texts`` for runs of texts that fit a block; a longer text is cut block by block."""
    sizes, at = pc.utf8_length(texts).to_numpy(), 0
    while at < len(texts):
        if sizes[at] > _BLOCK:
            text, found = texts[at].as_py(), []
            for start in range(0, len(text), _BLOCK):
                places = [np.clip(cut[at:at + 1] - start, 0, _BLOCK) for cut in (first, second)]
                found.append([part[0].as_py() for part in cut_texts(pa.array([text[start:start + _BLOCK]]), *places)])
            yield [pa.array(["".join(pieces)]) for pieces in zip(*found)]
            at += 1
            continue
        end = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), _BLOCK, "right")))
        yield cut_texts(texts[at:end], first[at:end], second[at:end])
        at = end


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The output text of every row, from id, text, form, first and second."""
    for batch in batches:
        texts, form = batch.column("text"), batch.column("form")
        cut = pc.not_equal(form, "plain")
        rows = pc.indices_nonzero(cut)
        moved = [pa.array([], pa.string())]
        if len(rows):
            chosen = batch.take(rows)
            places = [chosen.column(name).to_numpy() for name in ("first", "second")]
            at = 0
            for prefix, middle, suffix in _cut_bounded(chosen.column("text"), *places):
                head = pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, "")
                turned = pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, "")
                first_suffix = pc.equal(chosen.column("form")[at:at + len(prefix)], "spm")
                moved.append(pc.binary_join_element_wise(pc.if_else(first_suffix, turned, head), MIDDLE, middle, ""))
                at += len(prefix)
        output = pc.replace_with_mask(texts, cut, pa.concat_arrays(moved))
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], output], names=[*batch.schema.names[:-2], "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """``docs`` with form, output, n, prefix_chars and middle_chars; columns of these names are replaced.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or
    plain. Empty and null texts and those that hold a mark already stay plain,
    with null lengths; a null text becomes an empty one. ``n`` is the length in
    code points. ``doc_id`` identifies a document.
    """
    rest = [c for c in docs.columns if c not in ("text", "form", "output", "n", "prefix_chars", "middle_chars")]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    docs = docs.select(F.struct(*rest).alias("kept"), F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    docs = docs.withColumn("n", F.char_length("text").cast("long"))
    number = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("n") == 0) | marked | (number(2) % 100 >= 100 - PLAIN), "plain")
            .when(number(3) % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    cuts = [number(i) % (F.col("n") + 1) for i in range(2)]
    planned = docs.select("kept", "text", "n", form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second"))
    lengths = [F.when(F.col("form") != "plain", x).alias(name) for name, x in
               (("prefix_chars", F.col("first")), ("middle_chars", F.col("second") - F.col("first")))]
    planned = planned.select("kept", "text", "n", "form", *lengths, "first", "second")
    schema = planned.drop("first", "second").withColumn("output", F.lit("")).schema
    return planned.mapInArrow(_arrange, schema).select("kept.*", "text", "n", "form", "prefix_chars", "middle_chars", "output")


def restored_text(output: Column, form: Column) -> Column:
    """The text that was rearranged, from the output and its form."""
    before = F.substring_index(output, MIDDLE, 1)
    middle = F.substring_index(output, MIDDLE, -1)
    parts = lambda mark: (F.substring_index(before, mark, 1), F.substring_index(before, mark, -1))
    head, suffix = parts(SUFFIX)
    turned, prefix = parts(PREFIX)
    skip = lambda part: F.substr(part, F.lit(len(PREFIX) + 1))
    return (F.when(form == "psm", F.concat(skip(head), middle, suffix))
            .when(form == "spm", F.concat(prefix, middle, skip(turned))).otherwise(output))


def document_arrangement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of the rearranged text of every document."""
    docs = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
