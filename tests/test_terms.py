"""Term counts and vocabularies against a plain-Python tokenizer."""

from collections import Counter

import pytest

from jobsift.operators import terms
from jobsift.schema import TFIDF_WIDTHS
from jobsift.sources.postings import read_raw_postings
from tests.brute import distinct_postings, term_counts
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_term_counts_and_vocabulary(spark, folder):
    d = tables(folder)
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    got = {(r.job_id, r.field, r.term): r.tf for r in terms.term_counts(postings).collect()}
    pdf = distinct_postings(d)
    want = term_counts(pdf)
    assert got == dict(want)

    train = pdf[pdf.fraudulent.notna()]
    n = len(train)
    kept = set(train.job_id)
    totals, dfs = Counter(), Counter()
    for (job, field, term), tf in want.items():
        if job in kept:
            totals[(field, term)] += tf
            dfs[(field, term)] += 1
    vocab = terms.fit_vocabulary(postings).collect()
    for field, k in TFIDF_WIDTHS.items():
        ranked = sorted(((-c, t) for (f, t), c in totals.items() if f == field))[:k]
        expect = sorted(t for _, t in ranked)
        rows = sorted((r for r in vocab if r.field == field), key=lambda r: r.slot)
        assert [r.term for r in rows] == expect
        for r in rows:
            assert r.total == totals[(field, r.term)] and r.df == dfs[(field, r.term)]
            assert r.idf == pytest.approx(terms.idf_weight(n, r.df))


def test_stop_terms_are_never_kept(spark):
    d = tables("sf0.01")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    stops = spark.read.parquet(f"{d}/stop_terms.parquet")
    stop_rows = [(r.term.strip().lower(), r.field) for r in stops.collect()]
    vocab = terms.fit_vocabulary(postings, stop_terms=stops).collect()
    for r in vocab:
        assert not any(t == r.term and (f is None or f == r.field) for t, f in stop_rows)
    assert len(vocab) == sum(TFIDF_WIDTHS.values())


def test_approx_top_terms_against_exact(spark):
    d = tables("sf0.01")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    exact = Counter()
    for (_, field, term), tf in term_counts(distinct_postings(d)).items():
        exact[(field, term)] += tf
    got = terms.approx_top_terms(postings, k=20).collect()
    for field in TFIDF_WIDTHS:
        rows = sorted((r for r in got if r.field == field), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 21))
        kth = sorted((c for (f, _), c in exact.items() if f == field), reverse=True)[19]
        for r in rows:
            assert abs(r.approx_total - exact[(field, r.term)]) <= 0.01 * exact[(field, r.term)]
            assert exact[(field, r.term)] >= 0.99 * kth


def test_approx_top_terms_find_a_term_of_one_posting(spark):
    rows = [(i, f"word{i} and more", None, None, None) for i in range(3000)]
    rows.append((9000, "concentrated " * 5000, None, None, None))
    df = spark.createDataFrame(rows, "job_id long, description string, company_profile string, "
                                     "requirements string, benefits string")
    top = terms.approx_top_terms(df, k=1).collect()
    assert [(r.field, r.term, r.approx_total) for r in top] == [("description", "concentrated", 5000)]


def test_counts_of_repeated_missing_and_empty_texts(spark):
    rows = [(1, "b a B a, a", None), (1, "b a B a, a", None), (2, "", "x"), (3, "aa bb AA", "bb"),
            (None, "aa aa", "cc")]
    df = spark.createDataFrame(rows, "job_id long, description string, benefits string")
    got = sorted(terms.term_counts(df, ["description", "benefits"]).collect(), key=str)
    assert [tuple(r) for r in got] == [
        (3, "benefits", "bb", 1), (3, "description", "aa", 2), (3, "description", "bb", 1),
        (None, "benefits", "cc", 1), (None, "description", "aa", 2)]
