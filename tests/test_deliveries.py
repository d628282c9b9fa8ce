"""Monthly merges: equal to one merge, repeatable, and corrected from the change on."""

import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobsift.operators import arrivals as merging
from jobsift.operators import deliveries
from jobsift.plans import feed
from jobsift.schema import ARRIVALS_SCHEMA, RAW_POSTINGS_SCHEMA
from jobsift.session import child_dirs
from jobsift.sources.postings import read_arrivals, read_raw_postings
from tests.compare import spark_rows
from tests.conftest import tables


def message(arrival, job, revision, action, day, title=None):
    when = datetime.fromisoformat(f"{day}T12:00:00+00:00")
    return {"arrival_id": arrival, "job_id": job, "revision": revision, "action": action,
            "event_time": when, "received_at": when, "title": title}


# Made-up postings and messages.
POSTINGS = [{"job_id": j, "title": f"stored {j}", "fraudulent": 0} for j in (1, 2, 3, 3)]
MESSAGES = [
    message(10, 1, 1, "upsert", "2025-01-05", "edited"), message(11, 2, 2, "withdraw", "2025-01-06"),
    message(12, 9, 0, "upsert", "2025-01-07", "new"), message(12, 9, 0, "upsert", "2025-01-07", "new"),
    message(13, 2, 1, "upsert", "2025-03-01", "older than its withdrawal"),
    message(14, 9, 1, "withdraw", "2025-03-02"), message(15, 2, 3, "Withdraw", "2025-03-31", "back"),
]


def frames(spark, postings=POSTINGS, messages=MESSAGES):
    def frame(rows, schema):
        return spark.createDataFrame([[r.get(c) for c in schema.names] for r in rows], schema)
    return frame(postings, RAW_POSTINGS_SCHEMA), frame(messages, ARRIVALS_SCHEMA)


def log_rows(log):
    return [(str(r[0]), *r[1:]) for r in log.orderBy("delivery").collect()]


def test_worked_example(spark, tmp_path):
    root = str(tmp_path)
    log = deliveries.merge_deliveries(*frames(spark), root)
    assert log_rows(log) == [("2025-01-01", 3, 1, 1, 1, 3), ("2025-03-01", 3, 1, 1, 0, 3)]
    assert {(r.job_id, r.title, r.fraudulent) for r in deliveries.postings_after(log).collect()} == {
        (1, "edited", 0), (2, "back", 0), (3, "stored 3", 0)}


def test_versions_are_packed(spark, tmp_path):
    deliveries.merge_deliveries(*frames(spark), str(tmp_path))
    files = list(tmp_path.glob("*/run-*/table/*.parquet"))
    assert len({f.parent for f in files}) == 3  # the start and two deliveries
    for f in files:
        groups = pq.ParquetFile(f).metadata
        assert all(groups.row_group(g).column(0).compression == "ZSTD" for g in range(groups.num_row_groups))


def test_repeated_and_corrected_deliveries(spark, tmp_path):
    root = str(tmp_path)
    before = log_rows(deliveries.merge_deliveries(*frames(spark), root))
    folders = child_dirs(spark, root, "")
    runs = {f: child_dirs(spark, f"{root}/{f}", "run-") for f in folders}
    assert log_rows(deliveries.merge_deliveries(*frames(spark), root)) == before
    assert {f: child_dirs(spark, f"{root}/{f}", "run-") for f in child_dirs(spark, root, "")} == runs
    # One more message in March: January's version is used again, March's is made anew.
    more = MESSAGES + [message(16, 20, 0, "upsert", "2025-03-09", "late")]
    after = log_rows(deliveries.merge_deliveries(*frames(spark, messages=more), root))
    assert after == [before[0], ("2025-03-01", 4, 2, 1, 0, 4)]
    assert len(child_dirs(spark, root, "2025-01")) == 1 and len(child_dirs(spark, root, "2025-03")) == 2
    assert log_rows(deliveries.merge_deliveries(*frames(spark, messages=[]), root)) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_table_equals_one_merge(spark, tmp_path, folder):
    postings = read_raw_postings(spark, f"{tables(folder)}/postings.parquet")
    arrivals = read_arrivals(spark, f"{tables(folder)}/posting_arrivals.parquet")
    log = deliveries.merge_deliveries(postings, arrivals, str(tmp_path))
    whole = merging.open_postings(merging.merge_state(postings, arrivals))
    assert spark_rows(deliveries.postings_after(log)) == spark_rows(whole)


def test_replaced_corrected_and_removed_postings_show(spark, tmp_path):
    """The stored feed messages are applied to the postings as they are now."""
    postings, arrivals = frames(spark)

    def deliver(rows):
        new = tmp_path / "new.parquet"
        rows.coalesce(1).write.parquet(str(new))
        if (tmp_path / "postings.parquet").exists():
            (tmp_path / "postings.parquet").rename(tmp_path / f"old-{len(list(tmp_path.iterdir()))}")
        shutil.move(new, tmp_path / "postings.parquet")
        return {(r.job_id, r.title, r.fraudulent)
                for r in feed.arrivals_upsert(spark, str(tmp_path)).collect()}

    arrivals.write.parquet(str(tmp_path / "posting_arrivals.parquet"))
    assert deliver(postings) == {(1, "edited", 0), (2, "back", 0), (3, "stored 3", 0)}
    corrected = postings.where("job_id < 3").withColumns(
        {"fraudulent": F.lit(1), "title": F.lit("corrected")}).union(
        postings.where("job_id = 3").withColumn("job_id", F.lit(4)))
    assert deliver(corrected) == {(1, "edited", 1), (2, "back", 1), (4, "stored 3", 0)}
