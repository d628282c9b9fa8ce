"""Hard negatives against comparing every anchor with every row."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from jobsift.llm import hard_negatives
from tests.conftest import tables

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows, every, k=5):
    """All pairs in plain integers."""
    used = {}
    for vec_id, label, vector, *_ in rows:
        if None in (vec_id, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        used[vec_id] = min(used.get(vec_id, (label, vector)), (label, vector))
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in used.items()}
    out = set()
    for anchor, (label, vector) in used.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label)
                        for i, (other, v) in used.items() if i != anchor)
        for ps, positive, _ in [s for s in scored if s[2]][:k]:
            hard = [(-s, i) for s, i, same in scored if not same and 80 * -ps <= 100 * -s <= 100 * -ps]
            out |= {(anchor, positive, n + 1, i, -ps, s) for n, (s, i) in enumerate(hard[:k])}
    return out


def rounded(spark, rows):
    """The rows as Spark holds them, in single precision."""
    df = spark.createDataFrame(rows, SCHEMA)
    return df, [tuple(r) for r in df.collect()]


def test_close_groups_ties_and_odd_rows(spark, monkeypatch):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(15)]
    rows = [(i, i % 4, [x * size + rng.gauss(0, 0.05) for x in centre], "x")
            for i in range(1500) for centre in [rng.choice(centres)] for size in [rng.choice([0.1, 1, 9])]]
    rows += [(2000 + i, i % 3, [1.0] * 12, None) for i in range(300)]  # many equal vectors
    rows += [(None, 1, [1.0], ""), (10, None, [9.0], ""), (4000, 1, None, ""), (4001, 1, [], ""),
             (4002, 1, [math.nan], ""), (4010, 1, [1.0, None], ""), (4020, 2, [math.inf], ""),
             (4030, 0, [2.0, 1.0], ""), (4040, 1, [0.0] * 12, ""), (20, 0, [1.0] * 12, ""), rows[30], rows[30],
             (4050, 99, [1.0] * 12, "no other of this label")]
    df, rows = rounded(spark, rows)
    want = plain(rows, 10)
    assert {tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0).collect()} == want
    assert hard_negatives.mine(df.limit(0), F.lit(True)).collect() == []


def test_narrow_ranges_lose_nothing():
    """Small buckets, so that most rows are left out by their coordinates."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 8))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = np.floor(256 * (centres[rng.integers(0, 40, 3000)] + rng.normal(0, .001, (3000, 8))))
    ids = np.arange(3000)
    bucket = hard_negatives.buckets(ids, ids % 3, vectors)[0]
    asked = vectors[:50]
    lengths = np.sqrt((asked ** 2).sum(axis=1))
    least = (0.999 * lengths ** 2).astype(int)
    got, verified = set(), 0
    for anchor, row, score in bucket.candidates(asked, lengths, least):
        verified += len(np.unique(anchor)) == 1
        got |= {(a, bucket.ids[r], s) for a, r, s in zip(anchor, row, score)}
    exact = asked @ vectors.T
    assert got == {(a, r, exact[a, r]) for a, r in zip(*np.nonzero(exact >= least[:, None]))}
    assert verified > 25


def test_whole_table(spark):
    df = spark.read.parquet(f"{tables('sf0.01')}/embeddings.parquet")
    want = plain([tuple(r) for r in df.select("vec_id", "label", "embedding").collect()], 20)
    got = [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 20 == 0).collect()]
    assert len(got) == len(want) and set(got) == want
