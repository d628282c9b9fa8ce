"""Properties of the 122-feature table."""

import math

import pytest

from jobsift.operators import categories, features, prepare, terms
from jobsift.schema import CATEGORY_COLUMNS, FEATURE_NAMES, TFIDF_WIDTHS, tfidf_name
from jobsift.sources.postings import read_raw_postings
from tests.conftest import tables


@pytest.fixture(scope="module")
def built(spark):
    d = tables("odd")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    encoders = features.fit_encoders(postings)
    table = {r.job_id: r for r in features.feature_table(postings, encoders).collect()}
    return postings, encoders, table


def test_names_and_values(built):
    postings, _, table = built
    row = next(iter(table.values()))
    assert list(row.asDict()) == ["job_id", "label"] + FEATURE_NAMES
    for r in table.values():
        values = [r[c] for c in FEATURE_NAMES]
        assert all(v is not None and not (isinstance(v, float) and math.isnan(v))
                   for v in values)
        for field, width in TFIDF_WIDTHS.items():
            norm = math.sqrt(sum(r[tfidf_name(field, i)] ** 2 for i in range(width)))
            assert norm == pytest.approx(0.0) or norm == pytest.approx(1.0)
    assert len(table) == postings.select("job_id").distinct().count()


def test_agrees_with_single_queries(built):
    postings, encoders, table = built
    codes = {r.job_id: r for r in categories.category_encode(
        postings, encoders.dictionaries).collect()}
    words = {r.job_id: r for r in prepare.text_word_counts(postings).collect()}
    salary = {r.job_id: r for r in prepare.salary_range_split(postings).collect()}
    flags = {r.job_id: r for r in prepare.flag_features(postings).collect()}
    for job, r in table.items():
        assert all(r[c] == codes[job][c] for c in CATEGORY_COLUMNS)
        assert all(r[f"{f}_wordsLen"] == words[job][f"{f}_wordsLen"]
                   for f in ("title", "description", "requirements", "company_profile",
                             "benefits"))
        start, end = salary[job].salary_range_start, salary[job].salary_range_end
        assert (r.salary_range_start, r.salary_range_end) == (
            -1 if start is None else start, -1 if end is None else end)
        assert all(r[c] == flags[job][c]
                   for c in ("has_company_logo", "has_questions", "telecommuting"))


def test_tfidf_features_agree_and_shuffle_no_text(built):
    postings, encoders, table = built
    weights = terms.tfidf_features(postings, encoders.vocabulary)
    rows = weights.collect()
    assert len(rows) == len(table)
    for r in rows:
        assert all(r[c] == pytest.approx(table[r.job_id][c]) for c in weights.columns[1:])
    plan = weights._jdf.queryExecution().executedPlan().toString()
    above_shuffle = plan.split("Exchange")[0]
    assert "description_tfidf" in above_shuffle and "UDF" not in above_shuffle


def test_partitioning_changes_nothing(built):
    postings, encoders, table = built
    again = features.feature_table(postings.repartition(7, "title"), encoders).collect()
    for r in again:
        assert r == table[r.job_id]
