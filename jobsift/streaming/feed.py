"""Streaming jobs over the arrivals feed.

Every job reads feed files as they land (a file source with a fixed
schema), keeps its progress and operator state in a checkpoint folder, and
writes through an exactly-once path: the file sink's commit log for
appends, or per-batch folders keyed by batch id inside ``foreachBatch``.
A replayed batch writes the same rows again under the same batch id, and
readers either take the newest batch (complete-mode results) or combine
batches with an idempotent maximum, so nothing is counted twice. So a stop
and restart at any point neither loses nor repeats rows, and no output is
ever overwritten.

Repeated deliveries share an arrival_id and are dropped with streaming
deduplication on arrival_id. That state lives in the state store (RocksDB
when the session is configured for it) and is kept for the stream's life,
since a repeat may come arbitrarily late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import utc_date
from jobsift.operators.arrivals import WITHDRAW
from jobsift.operators.model import FoldModels, score
from jobsift.schema import ARRIVALS_SCHEMA
from jobsift.session import child_dirs, latest_run, new_run, path_exists

ONE_HOUR_US = 3600 * 1_000_000


def arrivals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Feed messages as a stream from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(ARRIVALS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    """Start a stream; with ``available_now`` process what has landed and stop."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def intake_stream(stream: DataFrame, table_path: str, checkpoint: str,
                  available_now: bool = True):
    """Append each distinct message once to a Parquet table.

    Nothing is dropped for lateness; only repeated arrival_ids are.
    """
    deduped = stream.dropDuplicates(["arrival_id"])
    writer = (deduped.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def _batch_writer(path: str):
    """foreachBatch sink writing each batch to ``batch=<id>/attempt=<uuid>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={attempt}")
    return write


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch written by ``_batch_writer`` (complete mode)."""
    batches = child_dirs(spark, path, "batch=")
    if not batches:
        raise FileNotFoundError(f"no batches under {path}")
    newest = max(batches, key=lambda name: int(name.split("=", 1)[1]))
    for attempt in child_dirs(spark, f"{path}/{newest}", "attempt="):
        if path_exists(spark, f"{path}/{newest}/{attempt}/_SUCCESS"):
            return spark.read.parquet(f"{path}/{newest}/{attempt}")
    raise FileNotFoundError(f"no complete attempt of {path}/{newest}")


def hourly_counts_stream(stream: DataFrame, result_path: str, checkpoint: str,
                         max_delay_hours: int = 6, available_now: bool = True):
    """Messages per one-hour event-time window: upserts, withdrawals and late.

    A message received more than ``max_delay_hours`` after its event is
    late: it is not counted as an upsert or withdrawal but in ``late``.
    Deciding lateness from the message itself (instead of from how far the
    stream has progressed) keeps the result independent of batching. The
    aggregation state is one row per hour, so complete mode writes only a
    small table per batch; ``read_latest_batch`` reads the newest one.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    late = delay > F.lit(max_delay_hours * ONE_HOUR_US)
    withdraw = F.col("action") == WITHDRAW
    counts = (stream.dropDuplicates(["arrival_id"])
              .groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.when(~late & ~withdraw, 1)).alias("upserts"),
                   F.count(F.when(~late & withdraw, 1)).alias("withdrawals"),
                   F.count(F.when(late, 1)).alias("late"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "upserts", "withdrawals", "late"))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_batch_writer(result_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def latest_state_stream(stream: DataFrame, changes_path: str, checkpoint: str,
                        available_now: bool = True):
    """Keep each posting's latest message as streaming state.

    State per job_id is the maximum of (revision, received_at, arrival_id)
    with the message's action and location, so an older message arriving
    later never changes it and repeats are harmless. Each batch's changed
    postings are written under their batch id.
    """
    latest = stream.groupBy("job_id").agg(
        F.max(F.struct("revision", "received_at", "arrival_id", "action", "location"))
        .alias("latest"))
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(_batch_writer(changes_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_postings(spark: SparkSession, changes_path: str, snapshots_path: str) -> DataFrame:
    """(job_id, latest) of every posting, from the last snapshot and the changes since.

    If there are newer changes, they are merged into a new snapshot, which names the last
    batch it holds. So each change is read once after it was written, however long the
    stream has run. A batch may be in both, as the maximum ignores repeats.
    """
    def number(name: str) -> int:
        return int(name.split("=", 1)[1])

    held, snapshot = -1, None
    for name in sorted(child_dirs(spark, snapshots_path, "upto="), key=number, reverse=True):
        snapshot = latest_run(spark, f"{snapshots_path}/{name}")
        if snapshot:
            held = number(name)
            break
    newer = []
    for name in sorted(child_dirs(spark, changes_path, "batch="), key=number):
        if number(name) > held:
            attempts = [f"{changes_path}/{name}/{a}"
                        for a in child_dirs(spark, f"{changes_path}/{name}", "attempt=")]
            complete = [a for a in attempts if path_exists(spark, f"{a}/_SUCCESS")]
            if not complete:
                break  # being written; it and what follows belong to a later snapshot
            newer.append((number(name), complete[0]))
    if newer:
        changes = spark.read.parquet(*[path for _, path in newer])
        if snapshot:
            changes = changes.unionByName(spark.read.parquet(snapshot))
        snapshot = new_run(f"{snapshots_path}/upto={newer[-1][0]}")
        changes.groupBy("job_id").agg(F.max("latest").alias("latest")).write.parquet(snapshot)
    if snapshot is None:
        raise FileNotFoundError(f"no complete batches under {changes_path}")
    return spark.read.parquet(snapshot)


def open_postings_by_location(current: DataFrame) -> DataFrame:
    """(location, open_postings) from the latest state of every posting."""
    return (current.where(F.col("latest.action") != WITHDRAW)
            .groupBy(F.col("latest.location").alias("location"))
            .agg(F.count(F.lit(1)).alias("open_postings")))


def scoring_stream(stream: DataFrame, models: FoldModels, table_path: str, checkpoint: str,
                   available_now: bool = True):
    """Score each distinct non-withdrawal message and append its verdict once."""
    msgs = stream.dropDuplicates(["arrival_id"]).where(F.col("action") != WITHDRAW)
    scored = score(msgs, models, ["arrival_id", "job_id", "revision"])
    writer = (scored.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def verdict_counts_stream(stream: DataFrame, models: FoldModels, result_path: str,
                          checkpoint: str, available_now: bool = True):
    """Per UTC day of arrival: messages scored, judged genuine and judged fake."""
    msgs = stream.dropDuplicates(["arrival_id"]).where(F.col("action") != WITHDRAW)
    scored = score(msgs, models, ["arrival_id", "received_at"])
    counts = (scored.groupBy(utc_date("received_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count(F.when(F.col("judgement") == 1, 1)).alias("judged_genuine"),
                   F.count(F.when(F.col("judgement") == 0, 1)).alias("judged_fake")))
    writer = (counts.writeStream.outputMode("complete")
              .foreachBatch(_batch_writer(result_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)
