import hashlib
import re

import pytest

from civiclens.llm import exact_copies
from civiclens.llm.exact_copies import document_copies, without_copies

from ..conftest import sf_dir


def expected(rows):
    digests = {r["doc_id"]: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "").encode()).hexdigest() for r in rows}
    groups = {}
    for doc_id, digest in digests.items():
        groups.setdefault(digest, []).append(doc_id)
    return {i: (min(groups[d]), len(groups[d]), i == min(groups[d]), d) for i, d in digests.items()}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_groups_equal_those_of_a_dictionary(spark, tables):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf_dir(tables)}/documents.parquet").collect()]
    assert found(document_copies(spark, sf_dir(tables))) == expected(rows)


def test_full_filter_and_large_groups(spark, monkeypatch):
    """Every cell is shared, and a third of the rows have one text."""
    monkeypatch.setattr(exact_copies, "MAX_CELL_BITS", 4)
    texts = ["same  text", "same\n text", None, "", " ", "\t\n", "same text ", " same text", "é x", "é x", "x" * 100_000]
    texts = texts + ["hot"] * 150 + [f"unique {i}" for i in range(150)]
    rows = [{"doc_id": i, "text": t, "cell": i, "kept": "x", "bits": None} for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cell long, kept string, bits string")
    assert found(exact_copies.exact_copies(docs)) == expected(rows)
    left = without_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, x in expected(rows).items() if x[2])
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
