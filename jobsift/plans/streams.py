"""Streaming jobs run over the feed files that have landed, then read back.

Each job keeps its checkpoint and output under the work folder, named after the
folder the feed lands in. Running it again resumes from the checkpoint and takes
in only new files, whether older ones are still there or not. Each delivery must be a
new file: if one that was already read has changed, the job stops with an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.plans.common import named_state
from jobsift.plans.models import fold_models
from jobsift.session import path_exists
from jobsift.streaming import feed


def feed_source(tables_dir: str) -> str:
    """Feed files landing in the tables folder."""
    return f"{tables_dir.rstrip('/')}/posting_arrivals*.parquet"


def _root(spark: SparkSession, tables_dir: str, name: str) -> str:
    root = f"{named_state(spark, 'streams', tables_dir)}/{name}"
    _refuse_changed_files(spark, feed_source(tables_dir), f"{root}/checkpoint/sources/0")
    return root


def _refuse_changed_files(spark: SparkSession, source: str, log: str) -> None:
    """Raise an error if a file has another modification time than when the stream read it."""
    if not path_exists(spark, log):
        return

    def plain(path: Column) -> Column:
        return F.regexp_replace(path, "^([^:/]+):/+", "$1:/")

    # The log holds encoded paths, and a first line that is no entry.
    encoded = F.replace("path", F.lit("+"), F.lit("%2B"))
    read = (spark.read.schema("path string, timestamp long").json(log).where("path IS NOT NULL")
            .select(plain(F.url_decode(encoded)).alias("path"), "timestamp"))
    there = spark.read.format("binaryFile").load(source).select(
        plain(F.col("path")).alias("path"), F.unix_millis("modificationTime").alias("now"))
    changed = there.join(read, "path").where("now <> timestamp").first()
    if changed:
        raise ValueError(f"{changed.path} has changed since it was read; deliver new files instead")


def arrivals_stream_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a durable table, each message once."""
    root = _root(spark, tables_dir, "intake")
    feed.intake_stream(feed.arrivals_stream(spark, feed_source(tables_dir)),
                       f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def arrivals_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream hourly event-time counts of upserts, withdrawals and late messages."""
    root = _root(spark, tables_dir, "hourly")
    feed.hourly_counts_stream(feed.arrivals_stream(spark, feed_source(tables_dir)),
                              f"{root}/result", f"{root}/checkpoint")
    return feed.read_latest_batch(spark, f"{root}/result")


def open_postings_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream per-posting latest state and count open postings per location."""
    root = _root(spark, tables_dir, "open")
    feed.latest_state_stream(feed.arrivals_stream(spark, feed_source(tables_dir)),
                             f"{root}/changes", f"{root}/checkpoint")
    return feed.open_postings_by_location(
        feed.current_postings(spark, f"{root}/changes", f"{root}/snapshots"))


def arrivals_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream verdicts of arriving posting versions into a table, exactly once."""
    models = fold_models(spark, tables_dir)
    root = _root(spark, tables_dir, "scoring")
    feed.scoring_stream(feed.arrivals_stream(spark, feed_source(tables_dir)), models,
                        f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def stream_verdict_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream per-day counts of arriving versions judged genuine and fake."""
    models = fold_models(spark, tables_dir)
    root = _root(spark, tables_dir, "verdicts")
    feed.verdict_counts_stream(feed.arrivals_stream(spark, feed_source(tables_dir)), models,
                               f"{root}/result", f"{root}/checkpoint")
    return feed.read_latest_batch(spark, f"{root}/result")
