"""Near-duplicates: signatures estimate weighted similarity, classes match brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import near_duplicates as nd
from tests.conftest import tables


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(4)
    elements = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.choice([0.0, 0.3, 1.0, 2.5], 60), rng.choice([0.0, 0.3, 1.0, 2.5], 60)
    sets = [(elements, a), (elements, b), (elements[:1], a[:1] + 1), (elements, a)]
    owners = np.repeat(np.arange(4), [len(e) for e, _ in sets])
    kept = nd.signatures(owners, *(np.concatenate(c) for c in zip(*sets)), 5, k=4096)
    exact = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (kept[0] == kept[1]).mean() == pytest.approx(exact, abs=0.03)
    assert (kept[0] == kept[3]).all() and (kept[:4] != 0).all() and not kept[4].any()


def word_sets(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    return sets


def brute_classes(texts):
    """Union of all pairs with a similarity of 0.8 or more, found by comparing every pair."""
    sets, parent = word_sets(texts), {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            a, b = sets[i], sets[j]
            if min(len(a), len(b)) >= 0.8 * max(len(a), len(b)):
                both = len(a & b)
                if both >= 0.8 * (len(a) + len(b) - both):
                    low, high = sorted((top(i), top(j)))
                    parent[high] = low
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classes_match_brute_force(spark, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}
    assert got == brute_classes(texts)


def copies_of_copies(rng, n, words, changes, ancestors=2):
    """Texts of which each is a changed copy of an earlier one."""
    made = [[f"w{rng.randrange(10**6)}" for _ in range(words)] for _ in range(ancestors)]
    for i in range(ancestors, n):
        copy = list(made[rng.randrange(i)])
        for at in rng.sample(range(words), changes):
            copy[at] = f"x{i}-{at}"
        made.append(copy)
    return {i: " ".join(copy) for i, copy in enumerate(made)}


def classes(spark, texts, **options):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return {r.doc_id: r.class_id for r in nd.duplicate_classes(docs, **options).collect()}


def test_exact_way_finds_every_link_in_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(nd, "band_keys", lambda docs: docs.selectExpr("doc_id", "array(1L) AS keys"))
    texts = copies_of_copies(random.Random(5), 60, 200, 3)
    assert classes(spark, texts, exact=True) == brute_classes(texts)


@pytest.mark.parametrize("rare", [0, 1, nd.RARE])
def test_no_link_in_a_bucket_is_left_out(spark, monkeypatch, rare):
    monkeypatch.setattr(nd, "band_keys", lambda docs: docs.selectExpr("doc_id", "array(1L) AS keys"))
    monkeypatch.setattr(nd, "RARE", rare)
    texts = copies_of_copies(random.Random(7), 120, 200, 3)
    assert classes(spark, texts) == brute_classes(texts)


def test_one_document_of_each_class_is_kept(spark, monkeypatch):
    monkeypatch.setattr(nd, "band_keys", lambda docs: docs.selectExpr("doc_id", "array(1L) AS keys"))
    texts = copies_of_copies(random.Random(7), 120, 200, 3)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in nd.keep_one(docs).collect()} == set(brute_classes(texts).values())


def test_recall_on_copies_of_copies(spark):
    texts = copies_of_copies(random.Random(6), 900, 120, 2, ancestors=6)
    want, got = brute_classes(texts), classes(spark, texts)
    linked = [i for i in texts if want[i] != i]
    assert len(linked) > 700
    assert sum(got[i] == want[i] for i in linked) >= 0.97 * len(linked)
    assert all(want[i] == want[got[i]] for i in texts)  # never joins what is apart


def test_copies_of_a_later_document_and_odd_rows(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = {100: " ".join(base)}
    for i in range(40):  # each close to document 100, less close to the others
        words = list(base)
        for at in rng.sample(range(300), 5):
            words[at] = f"x{rng.random()}"
        texts[i] = " ".join(words)
    texts |= {200: None, 201: "", 202: "one two", 203: "One  two", 204: "other"}
    rows = [(i, t, "c") for i, t in texts.items()] + [(204, "other", "c"), (None, "other", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}
    assert {got[i] for i in [*range(40), 100]} == {0}
    assert [got[i] for i in (200, 201, 202, 203, 204, None)] == [200, 200, 202, 202, 204, None]
    kept = nd.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 0, 200, 202, 204]
    assert nd.keep_one(docs.limit(0)).collect() == []


def test_links_that_no_band_finds_are_found(spark, monkeypatch):
    monkeypatch.setattr(nd, "band_keys", lambda docs: docs.selectExpr("doc_id", "array(doc_id) AS keys"))
    texts = copies_of_copies(random.Random(9), 150, 200, 4)
    rng = random.Random(10)
    for i in range(200, 260):  # short texts, also at the limit itself
        words = [f"s{i // 4}-{k}" for k in range(rng.choice([1, 4, 5, 8, 13, 40]))]
        texts |= {i: " ".join(words), i + 100: " ".join([*words, "more"])}
    assert classes(spark, texts) == brute_classes(texts)


@pytest.mark.parametrize("similar", [0.5, 0.8, 0.95])
def test_similar_texts_share_enough_low_shingles(spark, similar):
    rng, texts, hashes = random.Random(11), [], nd.WordHashes()
    for i in range(300):
        words = [f"w{i}-{k}" for k in range(rng.randrange(1, 300))]
        start = rng.randrange(1 + len(words) // 5)
        texts += [" ".join(words), " ".join(words[start:] + [f"x{k}" for k in range(rng.randrange(9))])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    low = {r.doc_id: r for r in nd.low_shingles(docs, similar).collect()}
    met = 0
    for i in range(0, len(texts), 2):
        a, b = (set(nd.shingles(t, hashes)[0].tolist()) for t in texts[i:i + 2])
        if a | b and len(a & b) >= similar * len(a | b):
            met += 1
            shared = len(set(low[i]["keys"]) & set(low[i + 1]["keys"]))
            assert shared >= max(low[i].least, low[i + 1].least)
    assert met > 10


def test_documents_that_share_many_buckets_are_paired_once(spark):
    """Five documents of class 0 and five of their own meet in 60 buckets, and lack one each."""
    rows = [(doc, key, 0, 300, doc if doc > 5 else 0, 300)
            for doc in range(1, 11) for key in range(60) if key != 5 * doc]
    members = spark.createDataFrame(rows, "doc long, key long, main long, size long, class long, common long")
    pairs = [tuple(r) for r in nd.bucket_pairs(nd.with_earlier(members), 0.8).collect()]
    assert sorted(pairs) == [(a, b) for a in range(1, 11) for b in range(max(a + 1, 6), 11)]


@pytest.mark.parametrize("size", [1, 3, 7, 1000])
def test_owners_of_rare_shingles_are_found_across_batches(size):
    owners = {shingle: list(range(shingle % 12 + 1)) for shingle in range(-20, 20)} | {20: list(range(500))}
    rows = [(shingle, doc) for shingle, docs in owners.items() for doc in docs]
    table = pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], names=["shingle", "doc"])
    got = [docs for batch in nd.owner_lists(table.to_batches(size), most=8) for docs in batch.column(0).to_pylist()]
    assert got == [docs for docs in owners.values() if len(docs) <= 8]
    assert list(nd.owner_lists([], most=8)) == []
