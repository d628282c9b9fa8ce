"""The history of every posting: what it said, and from when until when.

A posting's versions take effect at their own times, and a lower revision never replaces
a higher one. A version is therefore in effect from its time until the first time of any
higher revision, and never if that comes first.

These times need no texts, so the periods are worked out on ids and times alone. Only
then are the texts fetched, spread by posting and revision. A posting with very many revisions
is cut into blocks of them: each block needs only the earliest time of those above.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.arrivals import WITHDRAW, plain_versions
from jobsift.schema import POSTING_COLUMNS

BLOCK_BITS = 12
MESSAGE = ["job_id", "revision", "source", "arrival_id"]


def versions(postings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stored postings (revision 0, no time) and feed messages, repeats included."""
    plain = plain_versions(postings).withColumn("arrival_id", F.lit(0).cast("long"))
    return plain.unionByName(arrivals.withColumn("source", F.lit(1)), allowMissingColumns=True)


def periods(found: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """``MESSAGE`` columns, action, valid_from and valid_to of versions in effect for some time.

    Of several versions of one revision a feed message beats the stored posting, then the later
    received_at counts, then the larger arrival_id.
    """
    order = ["source", "received_at", "arrival_id", "action", "event_time"]
    block = F.shiftright("revision", block_bits)
    counted = (found.groupBy("job_id", "revision").agg(F.max(F.struct(*order)).alias("v"))
               .select("job_id", "revision", "v.*", block.alias("block"),
                       # Stored postings have no time: they were there from the beginning.
                       F.coalesce(F.unix_micros("event_time"), F.lit(-(1 << 63))).alias("start")))
    before = (Window.unboundedPreceding, -1)
    above = Window.partitionBy("job_id").orderBy(F.desc("block")).rowsBetween(*before)
    blocks = (counted.groupBy("job_id", "block").agg(F.min("start").alias("first"))
              .select("job_id", "block", F.min("first").over(above).alias("above")))
    within = Window.partitionBy("job_id", "block").orderBy(F.desc("revision")).rowsBetween(*before)
    ended = counted.join(blocks, ["job_id", "block"]).withColumn(
        "end", F.least("above", F.min("start").over(within)))
    return (ended.where("end IS NULL OR start < end")
            .select(*MESSAGE, "action", F.col("event_time").alias("valid_from"),
                    F.timestamp_micros("end").alias("valid_to")))


def posting_history(postings: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(job_id, revision, valid_from, valid_to, posting columns) of every state of a posting.

    ``valid_from`` is inclusive and NULL for the beginning; ``valid_to`` is exclusive and NULL
    while nothing replaces the state. While a posting is withdrawn it has no row.
    """
    found = versions(postings, arrivals)
    shown = periods(found).where(F.col("action") != WITHDRAW).drop("action")
    return (found.select(*MESSAGE, *POSTING_COLUMNS).join(shown, MESSAGE)
            .dropDuplicates(MESSAGE)
            .select("job_id", "revision", "valid_from", "valid_to", *POSTING_COLUMNS))
