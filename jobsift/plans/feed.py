"""Batch jobs over the arrivals feed, alone or merged with postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators import arrivals as feed
from jobsift.operators import categories, deliveries, history
from jobsift.plans.batch import saved_encoders
from jobsift.plans.common import arrivals, named_state, postings, state_path, write_output
from jobsift.session import latest_run, new_run


def arrivals_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages received more than an hour after their event."""
    return feed.late_rows(arrivals(spark, tables_dir), 3600)


def arrivals_revision_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting revisions delivered under more than one message id."""
    return feed.revision_conflicts(arrivals(spark, tables_dir))


def arrivals_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed posting's latest message, flagged when it withdraws the posting."""
    return feed.current_state(arrivals(spark, tables_dir))


def arrivals_feature_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes of the feed's open postings, with the postings' dictionaries."""
    batch = feed.open_versions(arrivals(spark, tables_dir))
    coded = categories.encode_categories(batch, saved_encoders(spark, tables_dir).dictionaries)
    return coded.select("job_id", *categories.CATEGORY_COLUMNS)


def category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category value shares of reviewed postings against the feed's open postings."""
    return feed.category_drift(postings(spark, tables_dir), arrivals(spark, tables_dir))


def arrivals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the stored postings table and return the new version.

    The stored table is named after the tables folder, so the feed messages in it outlive
    each delivery; every merge continues from the newest complete version, applies it to
    the postings as they are now, and writes the next version beside it. A failed merge leaves the current version intact, and a rerun with
    the same feed gives the same rows.
    """
    root = f"{named_state(spark, 'tables', tables_dir)}/postings"
    current = latest_run(spark, root)
    merged = feed.merge_state(postings(spark, tables_dir), arrivals(spark, tables_dir),
                              spark.read.parquet(current) if current else None)
    path = new_run(root)
    merged.write.mode("errorifexists").parquet(path)
    return feed.open_postings(spark.read.parquet(path))


def arrivals_delivery_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed month by month into a stored postings table, and log each delivery."""
    return deliveries.merge_deliveries(
        postings(spark, tables_dir), arrivals(spark, tables_dir),
        state_path(spark, "deliveries", tables_dir, "postings"))


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every posting said at any past time, written as a table."""
    periods = history.posting_history(postings(spark, tables_dir), arrivals(spark, tables_dir))
    return write_output(periods, spark, tables_dir, "posting_history", ("postings", "posting_arrivals"))
