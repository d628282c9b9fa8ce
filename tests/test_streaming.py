"""Streaming jobs: restarts lose and repeat nothing, results match batch."""

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsift.operators import arrivals as feed_ops
from jobsift.plans import streams
from jobsift.sources.postings import read_arrivals
from jobsift.streaming import feed
from tests.conftest import tables


@pytest.fixture
def landing(tmp_path):
    """Feed files landing in two drops, repeats spread over both."""
    table = pq.read_table(os.path.join(tables("odd"), "posting_arrivals.parquet"))
    folder = tmp_path / "landing"
    folder.mkdir()
    half = table.num_rows // 2
    parts = [table.slice(0, half), table.slice(half)]

    def drop(i):
        pq.write_table(parts[i], folder / f"posting_arrivals-{i}.parquet")

    return str(folder), drop, table.to_pandas()


def test_intake_survives_restart(spark, tmp_path, landing):
    folder, drop, src = landing
    out, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    drop(0)
    feed.intake_stream(feed.arrivals_stream(spark, folder), out, ck)
    first = spark.read.parquet(out).count()
    feed.intake_stream(feed.arrivals_stream(spark, folder), out, ck)  # nothing new
    assert spark.read.parquet(out).count() == first
    drop(1)
    feed.intake_stream(feed.arrivals_stream(spark, folder), out, ck)
    got = spark.read.parquet(out)
    assert got.count() == src.arrival_id.nunique()
    assert got.select("arrival_id").distinct().count() == got.count()


def test_hourly_counts_match_batch(spark, tmp_path, landing):
    folder, drop, src = landing
    out, ck = str(tmp_path / "result"), str(tmp_path / "ck")
    drop(0)
    feed.hourly_counts_stream(feed.arrivals_stream(spark, folder), out, ck)
    drop(1)
    feed.hourly_counts_stream(feed.arrivals_stream(spark, folder), out, ck)
    got = {r.window_start.isoformat(): (r.upserts, r.withdrawals, r.late)
           for r in feed.read_latest_batch(spark, out).collect()}
    a = src.drop_duplicates("arrival_id").copy()
    a["late"] = (a.received_at - a.event_time) > pd.Timedelta(hours=6)
    a["w"] = a.event_time.dt.tz_convert("UTC").dt.floor("h").dt.tz_localize(None)
    want = {}
    for w, g in a.groupby("w"):
        on_time = g[~g.late]
        want[w.isoformat()] = (int((on_time.action != "withdraw").sum()),
                               int((on_time.action == "withdraw").sum()), int(g.late.sum()))
    assert got == want


def test_open_postings_match_batch_state(spark, tmp_path, landing):
    folder, drop, src = landing
    changes, ck, kept = str(tmp_path / "changes"), str(tmp_path / "ck"), str(tmp_path / "snapshots")
    drop(1)  # the later half first: older messages must not win
    feed.latest_state_stream(feed.arrivals_stream(spark, folder), changes, ck)
    first = feed.current_postings(spark, changes, kept)
    assert feed.current_postings(spark, changes, kept).inputFiles() == first.inputFiles()
    # Changes that are in a snapshot are not read again, so they can be elsewhere.
    os.rename(f"{changes}/batch=0", f"{tmp_path}/read-before")
    drop(0)
    feed.latest_state_stream(feed.arrivals_stream(spark, folder), changes, ck)
    got = {r.location: r.open_postings for r in feed.open_postings_by_location(
        feed.current_postings(spark, changes, kept)).collect()}
    state = feed_ops.open_versions(read_arrivals(spark, os.path.join(tables("odd"),
                                                                    "posting_arrivals.parquet")))
    want = {r.location: r.n for r in
            state.groupBy("location").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_changed_delivery_is_refused(spark, tmp_path):
    delivered = f"{tables('sf0.001')}/posting_arrivals.parquet"
    folder = tmp_path / "a b+c"
    folder.mkdir()
    target = folder / "posting_arrivals.parquet"
    shutil.copyfile(delivered, target)
    n = streams.arrivals_stream_intake(spark, str(folder)).count()
    assert n == pd.read_parquet(delivered).arrival_id.nunique()
    assert streams.arrivals_stream_intake(spark, str(folder)).count() == n
    os.utime(target, (1, 1))
    with pytest.raises(ValueError, match="has changed"):
        streams.arrivals_stream_intake(spark, str(folder))
