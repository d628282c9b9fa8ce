"""A postings table kept in versions, one for each monthly delivery of the feed.

A version is stored in a folder named by all that went into it: the version before
it, and the month and content of the delivery. So a delivery that was merged before is
recognised and changes nothing. If its messages have changed since, it gets a new version,
and so do all later deliveries, while the versions before it are used again. A merge that
fails leaves only a folder that no one reads.

Most of a table stays as it is from one version to the next. The delivery is first
reduced to one message per posting and compared with the narrow columns that decide
between versions. Only the postings that change are then taken out of the old table and
added anew, so the texts of all others are copied without a shuffle. As each version is a
whole table, versions are packed more tightly than Spark does by default.
"""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import utc_date
from jobsift.operators.arrivals import (
    ORDER, VERSION, WITHDRAW, distinct_arrivals, open_postings, plain_versions,
)
from jobsift.schema import LABEL_SOURCE
from jobsift.session import latest_run, new_run

LOG = ("delivery date, messages long, added long, removed long, replaced long, postings long")
# The log is written last, so a version with a complete log is complete.
COMPLETE = "log/_SUCCESS"
PACKED = {"compression": "zstd"}


def monthly_deliveries(arrivals: DataFrame) -> DataFrame:
    """(delivery, messages, content) per UTC month of arrival; one small row a month."""
    messages = distinct_arrivals(arrivals.select(
        "arrival_id", F.trunc(utc_date("received_at"), "month").alias("delivery"),
        F.xxhash64(*arrivals.columns).alias("content")))
    return messages.groupBy("delivery").agg(F.count(F.lit(1)).alias("messages"),
                                            F.bit_xor("content").alias("content"))


def of_month(arrivals: DataFrame, first_day: date) -> DataFrame:
    """The messages received in a UTC month, by a range that the scan can use."""
    start = datetime(first_day.year, first_day.month, 1, tzinfo=timezone.utc)
    end = (start + timedelta(days=31)).replace(day=1)
    return arrivals.where((F.col("received_at") >= start) & (F.col("received_at") < end))


def changed_postings(table: DataFrame, messages: DataFrame) -> DataFrame:
    """The postings whose latest version is among ``messages``, and whether they were open."""
    latest = (messages.withColumn("source", F.lit(1)).groupBy("job_id")
              .agg(F.max(F.struct(*VERSION)).alias("new")))
    held = table.select("job_id", F.struct(*ORDER).alias("held"), LABEL_SOURCE,
                        (F.col("action") != WITHDRAW).alias("was_open"))
    newer = F.struct(*[F.col("new")[c].alias(c) for c in ORDER]) > F.col("held")
    return (latest.join(held, "job_id", "left").where(F.coalesce(newer, F.lit(True)))
            .select("job_id", "new.*", LABEL_SOURCE,
                    F.coalesce("was_open", F.lit(False)).alias("was_open")))


def merge_delivery(table: DataFrame, messages: DataFrame, path: str) -> tuple[int, int, int]:
    """Write the next version of a table; postings added, removed and replaced."""
    spark = table.sparkSession
    changed_postings(table, messages).write.parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    kept = table.join(changes.select("job_id"), "job_id", "left_anti")
    kept.unionByName(changes.drop("was_open")).write.options(**PACKED).parquet(f"{path}/table")
    is_open, was_open = F.col("action") != WITHDRAW, F.col("was_open")
    return tuple(changes.agg(F.count_if(is_open & ~was_open), F.count_if(~is_open & was_open),
                             F.count_if(is_open & was_open)).first())


def merge_deliveries(postings: DataFrame, arrivals: DataFrame, root: str) -> DataFrame:
    """Merge all deliveries in order under ``root``, and return what each one changed.

    The versions start from ``postings``, so ``root`` must belong to this postings table.
    """
    spark = postings.sparkSession
    version = latest_run(spark, f"{root}/start", COMPLETE)
    if version is None:
        version = new_run(f"{root}/start")
        (plain_versions(postings).dropDuplicates(["job_id"])
         .write.options(**PACKED).parquet(f"{version}/table"))
        size = spark.read.parquet(f"{version}/table").count()
        spark.createDataFrame([(None, 0, size, 0, 0, size)], LOG).write.parquet(f"{version}/log")
    logs, name = [], ""
    for delivery, messages, content in monthly_deliveries(arrivals).orderBy("delivery").collect():
        name = hashlib.sha1(f"{name} {delivery} {messages} {content}".encode()).hexdigest()[:16]
        before, version = version, latest_run(spark, f"{root}/{delivery}-{name}", COMPLETE)
        if version is None:
            version = new_run(f"{root}/{delivery}-{name}")
            added, removed, replaced = merge_delivery(
                spark.read.parquet(f"{before}/table"), of_month(arrivals, delivery), version)
            size = spark.read.parquet(f"{before}/log").first().postings + added - removed
            row = (delivery, messages, added, removed, replaced, size)
            spark.createDataFrame([row], LOG).coalesce(1).write.parquet(f"{version}/log")
        logs.append(f"{version}/log")
    return spark.read.schema(LOG).parquet(*logs) if logs else spark.createDataFrame([], LOG)


def postings_after(log: DataFrame) -> DataFrame:
    """The open postings after the last delivery of a merge's log."""
    last = log.select("delivery", F.input_file_name().alias("file")).orderBy(F.desc("delivery"))
    version = last.first().file.rsplit("/log/", 1)[0]
    return open_postings(log.sparkSession.read.parquet(f"{version}/table"))
