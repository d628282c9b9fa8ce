"""Language model: exact base scores, and better than them on held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.llm import language_model as lm
from jobsift.llm.queries import language_model_scores
from tests.conftest import tables


def tokens(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", text) + [None]


@pytest.mark.parametrize("listed", [1 << 18, 300])
def test_scores_of_the_sample_tables(spark, monkeypatch, listed):
    monkeypatch.setattr(lm, "COMMON_WORDS", listed)
    d = tables("odd")
    texts = {r.doc_id: tokens(r.text) for r in
             spark.read.parquet(f"{d}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i in texts if i not in held for t in texts[i])
    n, v = sum(counts.values()), len(counts)
    rows = language_model_scores(spark, d).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), n)
        assert r.n_known == sum(counts[t] > 0 for t in own)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    out = [r for r in rows if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


@pytest.mark.parametrize("listed", [1 << 18, 8])
def test_probabilities_after_each_word_add_up(spark, monkeypatch, listed):
    monkeypatch.setattr(lm, "COMMON_WORDS", listed)
    rng = np.random.default_rng(1)
    texts = [" ".join(f"w{int(x)}" for x in rng.exponential(6, 40)) for _ in range(30)]
    docs = spark.createDataFrame([(t, True) for t in texts], "text string, known boolean")
    counts = lm.count_words(docs)
    vocab = lm.vocabulary(counts)
    codes = vocab.codes()
    n = Counter(c for t in texts for c in lm.neighbours(t, codes)[1:].tolist())
    pairs = Counter(p for t in texts for c in [lm.neighbours(t, codes).tolist()] for p in zip(c, c[1:]))
    model = lm.fit(spark.createDataFrame(list(n.items()), "word long, n long"),
                   lm.count_pairs(docs, vocab), vocab)
    seats = {(r.context, r.word): r for r in model.seats.collect()}
    assert {p: r.n for p, r in seats.items()} == {p: k for p, k in pairs.items() if k > 1}
    words = {r.word: r for r in model.words.collect()}
    assert sum(r.parent for r in words.values()) + model.unseen == pytest.approx(1, abs=1e-4)
    for context, c in words.items():
        own = sum(k - model.discount * (seats[context, w].tables if k > 1 else 1)
                  for (before, w), k in pairs.items() if before == context)
        rest = lm.STRENGTH + model.discount * c.opened
        assert (own + rest) / (lm.STRENGTH + c.n) == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("listed", [1 << 18, 1100])
def test_order_of_rare_words_counts(spark, monkeypatch, listed):
    monkeypatch.setattr(lm, "COMMON_WORDS", listed)
    frequent = " ".join(f"w{i}" for i in range(1100))
    rows = [(i, frequent) for i in range(4)] + [(4, "left right up"), (5, "left right down")]
    docs = spark.createDataFrame([*rows, (10, "left right"), (11, "right left")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") < 10).collect()}
    assert got[10] > got[11] + 1


def test_tables_like_seating_one_by_one():
    rng, n, pull, d = np.random.default_rng(3), 500, 2.0, 0.6
    got = lm.seat(np.full(400, n), np.full(400, pull), d, lambda _: rng.random(400)).mean()
    total = 0
    for _ in range(400):
        t = 1
        for seated in range(1, n):
            t += rng.random() < pull / (pull + seated - d * t)
        total += t
    assert got == pytest.approx(total / 400, rel=0.1)


def test_odd_rows(spark):
    rows = [(1, None, 1.0), (1, "", 1.0), (None, "a B", 1.0), (3, "x " * 30000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = lm.score_texts(docs, F.lit(True)).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 30001]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert all(math.isfinite(r.score) for r in lm.score_texts(docs, F.lit(False)).collect())
    assert lm.score_texts(docs.limit(0), F.lit(True)).collect() == []
