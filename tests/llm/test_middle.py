"""Fill-in-the-middle texts against plain slicing of a token list."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from jobsift.llm import middle, queries
from tests.conftest import tables


def plain_cut(doc_id, text):
    """The same by listing all tokens."""
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=300))
def test_ranks_are_counts(symbols):
    matrix = middle.WaveletMatrix(np.array(symbols, np.uint8), 2)
    for symbol in range(4):
        for end in {0, len(symbols) // 2, len(symbols)}:
            assert matrix.rank(symbol, end) == symbols[:end].count(symbol)


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.text("aZ0 é😀\n<>PSM[`{@", max_size=200))
def test_cuts_fall_between_tokens(doc_id, text):
    got = middle.cut(text, f"1:{doc_id}", 90, 20, middle.MARKERS)
    assert got == plain_cut(doc_id, text)


def test_odd_rows_come_back(spark):
    texts = [None, "", "a", "<P>x", "<<S", "é\U0001F600 ab\r\n", "x<" * 9, "word " * 50_000]
    rows = [(i, t, "x", "kept") for i, t in enumerate(texts * 4)]
    rows += [(None, "a b c", None, None), (5, "twice", "x", None), (5, "twice", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `odd.name` string")
    made = middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "odd.name", "n", "form", "prefix_chars",
                            "middle_chars", "output"]
    got = made.withColumn("back", middle.restored(made.output, made.form)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.back == (r.text or "")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, r.text)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert middle.fill_in_middle(docs.limit(0)).collect() == []


def test_whole_table(spark):
    given_docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    want = {r.doc_id: plain_cut(r.doc_id, r.text) for r in given_docs.collect()}
    texts = {r.doc_id: r.text or "" for r in given_docs.collect()}
    got = queries.middle_texts(spark, tables("sf0.01")).collect()
    assert len(got) == len(want)
    for r in got:
        *parts, output = want[r.doc_id]
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == parts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
