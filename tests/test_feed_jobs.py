"""Feed jobs end to end: rerunning merges, and the exact parts of scored feeds."""

import pandas as pd
import pytest

from pyspark.sql import functions as F

from jobsift.operators import arrivals as merging
from jobsift.plans import feed, models, streams
from jobsift.sources.postings import read_arrivals, read_raw_postings
from tests.compare import spark_rows
from tests.conftest import tables


@pytest.fixture(scope="module")
def feed_frame():
    d = tables("sf0.001")
    a = pd.read_parquet(f"{d}/posting_arrivals.parquet").drop_duplicates("arrival_id")
    return d, a[a.action != "withdraw"]


def test_upsert_rerun_changes_nothing(spark):
    d = tables("odd")
    first = spark_rows(feed.arrivals_upsert(spark, d))
    second = spark_rows(feed.arrivals_upsert(spark, d))
    assert first == second


def test_stream_scoring_rows(spark, feed_frame):
    d, a = feed_frame
    got = streams.arrivals_stream_scoring(spark, d).collect()
    assert sorted((r.arrival_id, r.job_id, r.revision) for r in got) == sorted(
        zip(a.arrival_id, a.job_id, a.revision))
    assert all(0.0 <= r.probability <= 1.0 for r in got)
    assert all(r.judgement == int(r.probability >= 0.5) for r in got)
    # Running again resumes from the checkpoint and adds nothing.
    assert streams.arrivals_stream_scoring(spark, d).count() == len(got)


def test_stream_verdict_counts_per_day(spark, feed_frame):
    d, a = feed_frame
    got = {r.day.isoformat(): (r.messages, r.judged_genuine + r.judged_fake)
           for r in streams.stream_verdict_counts(spark, d).collect()}
    days = a.received_at.dt.tz_convert("UTC").dt.date.astype(str).value_counts()
    assert got == {day: (n, n) for day, n in days.items()}


def test_verdicts_by_month_counts(spark, feed_frame):
    d, a = feed_frame
    got = {r.month.isoformat(): r.messages for r in models.verdicts_by_month(spark, d).collect()}
    months = a.event_time.dt.tz_convert("UTC").dt.strftime("%Y-%m-01").value_counts()
    assert got == dict(months.items())


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_feed_merged_in_parts_equals_the_whole(spark, order):
    d = tables("odd")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    arrivals = read_arrivals(spark, f"{d}/posting_arrivals.parquet")
    whole = merging.open_postings(merging.merge_state(postings, arrivals))
    state = None
    for part in order:
        feed_part = arrivals.where(F.pmod("arrival_id", F.lit(2)) == part)
        state = merging.merge_state(postings, feed_part, state).checkpoint()
    assert spark_rows(merging.open_postings(state)) == spark_rows(whole)
