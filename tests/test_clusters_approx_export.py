"""Repost clusters, approximate profiles and report export round trips."""

import numpy as np
import pytest

from jobsift.operators import clusters, profile
from jobsift.operators.prepare import text_word_counts
from jobsift.schema import TEXT_COLUMNS
from jobsift.sources import export
from jobsift.sources.postings import read_raw_postings, stand_in_judgements
from tests.brute import components, distinct_postings
from tests.conftest import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repost_clusters_match_union_find(spark, folder):
    d = tables(folder)
    got = {r.job_id: r.cluster_id for r in clusters.repost_clusters(
        read_raw_postings(spark, f"{d}/postings.parquet")).collect()}
    assert got == components(distinct_postings(d))


def test_clusters_chain_through_both_link_kinds(spark):
    rows = [(5, "x", "p", "t"), (3, "y", "p", "t"), (9, "y", None, "t"), (1, "", "", ""),
            (2, None, "q", "t"), (4, None, "q", "u")]
    df = spark.createDataFrame(rows, "job_id long, description string, company_profile string, "
                                     "title string")
    got = {r.job_id: r.cluster_id for r in clusters.repost_clusters(df).collect()}
    assert got == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 4}


def test_approx_distinct_within_five_percent(spark):
    d = tables("sf0.01")
    got = {r.column_name: r.approx_distinct for r in profile.approx_distinct_values(
        read_raw_postings(spark, f"{d}/postings.parquet")).collect()}
    pdf = distinct_postings(d)
    for c in TEXT_COLUMNS:
        exact = pdf[c].dropna().nunique()
        assert abs(got[c] - exact) <= 0.05 * exact


def test_word_count_quantile_ranks(spark):
    d = tables("sf0.01")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    got = profile.word_count_quantiles(postings).collect()
    counts = {}
    wc = text_word_counts(postings).toPandas()
    status = distinct_postings(d).set_index("job_id").fraudulent
    wc["label"] = wc.job_id.map(lambda j: {0: "genuine", 1: "fake"}.get(status[j], "unreviewed"))
    for r in got:
        values = np.sort(wc[wc.label == r.label][f"{r.field}_wordsLen"].to_numpy())
        n = len(values)
        counts[(r.field, r.label)] = n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
    assert len(counts) == 15


def test_sampled_fraud_rate_is_a_tenth(spark):
    d = tables("sf0.1")
    got = profile.sampled_fraud_rate_by_location(
        read_raw_postings(spark, f"{d}/postings.parquet")).collect()
    pdf = distinct_postings(d)
    labelled = pdf[pdf.fraudulent.isin([0, 1])]
    sampled = sum(r.sampled for r in got)
    assert 0.07 * len(labelled) <= sampled <= 0.13 * len(labelled)
    for r in got:
        assert 0.0 <= r.est_fake_rate <= 1.0


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_report_export_round_trip(spark, tmp_path, fmt):
    d = tables("odd")
    report = stand_in_judgements(read_raw_postings(spark, f"{d}/postings.parquet"))
    path = str(tmp_path / f"out-{fmt}")
    export.report_export(report, path, fmt)
    back = export.read_report(spark, path, report.schema, fmt)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, report.collect()),
                                                                 key=str)
    with pytest.raises(Exception):
        export.report_export(report, path, fmt)
    export.report_export(report, path, fmt, overwrite=True)
    assert export.read_report(spark, path, report.schema, fmt).count() == report.count()


def test_long_chain_collapses_to_lowest_id(spark):
    # Postings i and i+1 share a description when i is even, and a company
    # profile and title when i is odd, making one chain of 41 postings.
    rows = []
    for i in range(41):
        desc = f"d{i - i % 2}"
        prof = f"p{i - (i + 1) % 2}" if i > 0 else "p-start"
        rows.append((100 - i, desc, prof, "t"))
    rows.append((500, "alone", None, "t"))
    df = spark.createDataFrame(rows, "job_id long, description string, company_profile string, "
                                     "title string")
    got = {r.job_id: r.cluster_id for r in clusters.repost_clusters(df).collect()}
    assert got == {**{100 - i: 60 for i in range(41)}, 500: 500}


def test_csv_export_keeps_every_text(spark, tmp_path):
    texts = ['say "hi", now', " Full-time ", "a\\b", "line\nbreak", "", None, "\\", '"']
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    export.report_export(df, str(tmp_path / "out"), "csv")
    back = export.read_report(spark, str(tmp_path / "out"), df.schema, "csv")
    assert [r.text for r in back.orderBy("id").collect()] == texts
