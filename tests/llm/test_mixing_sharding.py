"""Mixing and sharding against plain Python on small tables with odd rows."""

import re
import zlib
from collections import defaultdict

import pytest

from jobsift.llm import mixing, queries, sharding
from tests.conftest import tables


def plain_targets(sizes):
    """Share by weight again and again, fixing each source that reaches its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, free, target = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_mix_meets_its_targets(spark, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet")
    texts = {r.doc_id: r for r in docs.select("doc_id", "text", "source").collect()}
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in texts.items()}
    per_source, taken, largest = defaultdict(int), defaultdict(int), max(sizes.values())
    for i, r in texts.items():
        per_source[r.source] += sizes[i]
    want = plain_targets(per_source)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        source = texts[r.doc_id].source
        assert (r.size, r.source_size) == (sizes[r.doc_id], per_source[source])
        assert r.target == pytest.approx(want[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= largest
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_report(docs).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.taken // r.size for r in rows if r.size) + sum(
        1 for r in mixed.collect() if not sizes[r.doc_id])


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b", "x", 5), (1, "a b", "x", 5), (None, "c", None, 6), (3, None, "y", 7),
            (4, "", "y", 8), (5, "d " * 500, "z", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    assert mixing.mix_report(docs).count() == 6
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs.limit(0)).collect() == []
    assert mixing.mix_report(docs.limit(0)).collect() == []


def test_least_loaded_takes_the_largest_first():
    assert least([7, 6, 5, 4, 3, 2], 3) == [9, 9, 9]
    assert least([100, 1, 1, 1], 2) == [3, 100]


def least(sizes, shards):
    placed = sharding.least_loaded(list(enumerate(sizes)), shards)
    return sorted(sum(s for i, s in enumerate(sizes) if placed[i] == k) for k in range(shards))


def test_shards_are_even_and_keep_copies_together(spark):
    docs = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    rows = queries.document_shards(spark, tables("sf0.1")).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    shard_of, slots, loads = {}, defaultdict(list), defaultdict(int)
    for r in rows:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(loads) == 40 and max(loads.values()) < 1.01 * min(loads.values())


def test_shards_of_odd_rows(spark, tmp_path):
    rows = [(1, "x" * 9000, 1), (2, None, 2), (3, "", 3), (4, "a", 4), (4, "a", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.shard_documents(docs, 3).collect()
    assert sorted(r.doc_id for r in got) == [1, 2, 3, 4, 4]
    assert len({r.shard for r in got if r.doc_id in (2, 3)}) == 1
    assert sharding.shard_documents(docs.limit(0), 3).collect() == []
    given = docs.drop("shard").union(spark.createDataFrame([(4, "another text"), (None, "a")],
                                                           "doc_id long, text string"))
    sharding.write_shards(given, str(tmp_path / "out"), 3)
    written = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text")
    assert sorted(map(str, written.collect())) == sorted(map(str, given.collect()))
