"""Batch operators over the feed of new, edited and withdrawn postings.

The latest version of a posting is the maximum of an ordering struct
(revision, source rank, received_at, arrival_id) per job_id. ``max`` is a
partial aggregate, so a posting with a flood of messages is reduced on the
map side; repeated deliveries are identical rows and cannot change a
maximum, so no separate deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.schema import CATEGORY_COLUMNS, LABEL_SOURCE, POSTING_COLUMNS
from jobsift.sources.postings import distinct_postings

WITHDRAW = "withdraw"


def distinct_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per arrival_id; repeats of a message are identical rows."""
    return arrivals.dropDuplicates(["arrival_id"])


def late_rows(arrivals: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Messages received more than ``max_delay_seconds`` after their event."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (distinct_arrivals(arrivals.select("arrival_id", "job_id", "event_time",
                                              "received_at"))
            .where(delay_us > F.lit(max_delay_seconds * 1_000_000))
            .select("arrival_id", "job_id", "event_time", "received_at",
                    F.floor(delay_us / F.lit(1_000_000)).cast("long").alias("delay_seconds")))


def revision_conflicts(arrivals: DataFrame) -> DataFrame:
    """(job_id, revision) pairs carried by two or more message ids.

    same_content compares action and all posting columns, NULL equal to
    NULL. Each message is reduced to a digest of its content before anything
    is shuffled; the smallest and largest digest of a group are equal exactly
    when all members are.
    """
    content = F.to_json(F.struct("action", *POSTING_COLUMNS), {"ignoreNullFields": "false"})
    messages = arrivals.select("arrival_id", "job_id", "revision", "received_at",
                               F.unhex(F.sha2(content, 256)).alias("content"))
    content = F.col("content")
    grouped = distinct_arrivals(messages).groupBy("job_id", "revision").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(content).alias("lo"), F.max(content).alias("hi"))
    return (grouped.where(F.col("messages") >= 2)
            .select("job_id", "revision", "messages", "first_received", "last_received",
                    F.col("lo").eqNullSafe(F.col("hi")).alias("same_content")))


def _latest(versions: DataFrame, order: list[str], payload: list[str]) -> DataFrame:
    """Per job_id the version with the largest ``order`` key, with its payload."""
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    return versions.groupBy("job_id").agg(best.alias("v")).select("job_id", "v.*")


def current_state(arrivals: DataFrame) -> DataFrame:
    """Each posting's latest message: highest revision, then later received_at,
    then larger arrival_id; ``withdrawn`` when that message withdraws it."""
    payload = ["action", "event_time"] + POSTING_COLUMNS
    latest = _latest(arrivals, ["revision", "received_at", "arrival_id"], payload)
    return latest.select("job_id", "revision", "arrival_id",
                         (F.col("action") == WITHDRAW).alias("withdrawn"),
                         "event_time", *POSTING_COLUMNS)


def open_versions(arrivals: DataFrame) -> DataFrame:
    """Latest state of each feed posting, kept unless it was withdrawn."""
    state = current_state(arrivals)
    return state.where(~F.col("withdrawn"))


ORDER = ["revision", "source", "received_at", "arrival_id"]
VERSION = [*ORDER, "action", "event_time", *POSTING_COLUMNS]


def plain_versions(postings: DataFrame) -> DataFrame:
    """Postings as versions: revision 0, older than any feed message of that revision."""
    return postings.select(
        "job_id", F.lit(0).alias("revision"), F.lit(0).alias("source"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("long").alias("arrival_id"), F.lit("upsert").alias("action"),
        F.lit(None).cast("timestamp").alias("event_time"), *POSTING_COLUMNS,
        F.col(LABEL_SOURCE).cast("int").alias(LABEL_SOURCE))


def merge_state(postings: DataFrame, arrivals: DataFrame, state: DataFrame | None = None
                ) -> DataFrame:
    """The latest version of every posting, withdrawn ones included.

    ``state`` is an earlier result. It keeps all that decides between messages, so a
    feed merged in parts, in any order and any number of times, gives the same as
    the whole feed at once. Only its feed messages count: plain postings and review
    flags are taken from ``postings`` each time, so corrected postings replace older ones
    and removed ones disappear. Plain postings are revision 0. On equal revision an
    arrival beats a plain posting, then later received_at, then the larger arrival_id.
    """
    plain = plain_versions(postings)
    feed = arrivals.withColumn("source", F.lit(1)).select("job_id", *VERSION)
    if state is not None:
        feed = feed.unionByName(state.where("source = 1").select("job_id", *VERSION))
    versions = plain.unionByName(feed, allowMissingColumns=True)
    merged = versions.groupBy("job_id").agg(F.max(F.struct(*VERSION)).alias("v"),
                                            F.max(LABEL_SOURCE).alias(LABEL_SOURCE))
    return merged.select("job_id", "v.*", LABEL_SOURCE)


def open_postings(state: DataFrame) -> DataFrame:
    """The postings of a merged state that are not withdrawn."""
    return (state.where(F.col("action") != WITHDRAW)
            .select("job_id", *POSTING_COLUMNS, LABEL_SOURCE, "revision",
                    F.col("event_time").alias("updated_at")))


def category_drift(postings: DataFrame, arrivals: DataFrame,
                   cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Value shares in reviewed postings against the feed's open postings.

    One row per (column_name, value) in either set; NULL is a value. Shares
    are value counts over set size; the two sets are aggregated separately
    and joined on (column_name, value), a table no larger than the distinct
    values.
    """
    ref = distinct_postings(postings, list(cols) + [LABEL_SOURCE],
                            F.col(LABEL_SOURCE).isNotNull())
    cur = open_versions(arrivals)

    def shares(df: DataFrame, name: str) -> DataFrame:
        long = df.select("job_id", *cols).unpivot(
            ids=["job_id"], values=list(cols), variableColumnName="column_name",
            valueColumnName="value")
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        # Every posting has one value per column, so the set size is the total.
        size = df.count()
        return counts.select("column_name", "value",
                             (F.col("n") / F.lit(size)).alias(name))

    r, c = shares(ref, "reference_share").alias("r"), shares(cur, "current_share").alias("c")
    cond = (F.col("r.column_name") == F.col("c.column_name")) & F.col("r.value").eqNullSafe(
        F.col("c.value"))
    return r.join(c, cond, "full_outer").select(
        F.coalesce("r.column_name", "c.column_name").alias("column_name"),
        F.when(F.col("r.column_name").isNotNull(), F.col("r.value"))
        .otherwise(F.col("c.value")).alias("value"),
        F.coalesce("reference_share", F.lit(0.0)).alias("reference_share"),
        F.coalesce("current_share", F.lit(0.0)).alias("current_share"),
        F.col("r.column_name").isNull().alias("unseen"))
