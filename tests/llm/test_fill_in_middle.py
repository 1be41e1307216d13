import hashlib

import pytest
from pyspark.sql import functions as F

from civiclens.llm import fill_in_middle as fim

from ..conftest import sf_dir


def arranged(doc_id, text):
    """form, prefix, middle and suffix of a text, cut character by character."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs, rows):
    got = {r.doc_id: r for r in fim.fill_in_middle(docs).withColumn("restored", fim.restored_text(F.col("output"), F.col("form"))).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == arranged(doc_id, text)
        assert r.restored == r.text == (text or "") and r.n == len(text or "")


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_every_character_keeps_its_place(spark, monkeypatch, block):
    monkeypatch.setattr(fim, "_BLOCK", block)
    texts = [None, "", "a", "é", "日本語 text", "👍🏽 é", "with <P> mark", "<", "<S", "S>", "<M<M", "line\nline\r\n", "x<S>y", "ab" * 40]
    rows = list(enumerate(texts * 12))
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, form string, second long")
    check(docs, rows)
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
    assert fim.fill_in_middle(docs).first().second is not None


def test_documents_and_a_long_text(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir()}/documents.parquet").collect()]
    rows += [(10**9 + i, "long té " * 300_000) for i in range(3)]
    check(spark.createDataFrame(rows, "doc_id long, text string"), rows)
