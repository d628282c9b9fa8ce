"""Mixing sources to target weights by weighted fair queueing.

Each source gets a share of the mix by its weight, but no more than a given
multiple of its own size; what it can't take is shared again among the others.
Every document then joins its source's queue in shuffled order, once per pass
over the source. Its virtual finish time is the number of source words up to and
including it, divided by the source's target. Sorted by finish time, the queues
merge into one stream in which all sources advance in proportion to their
targets, and the mix is that stream up to the total budget.

As a source's documents finish in shuffled order, the cut is fully described by
one shuffle key per source and pass. The texts are therefore never shuffled.

A NULL text has size 0 and a NULL source is a source of its own. Documents of size
0 don't change any total; they are taken with their neighbours. Rows with equal
doc_ids share a place in the queue and are taken or left together. An empty table
gives an empty mix. Other columns are passed through, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.running import BUCKET_ROWS, hash_fraction, running_total
from jobsift.llm.stored import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): water-filling under the caps.

    With sources ordered by cap per weight, the common level is found where
    filling up all sources before it leaves just enough for the rest.
    """
    everything = Window.partitionBy()
    named = everything.orderBy(F.asc_nulls_last("source"))
    order = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    weighed = sources.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, weights)), order + 1).cast("double"),
        "cap": F.col("source_size") * F.lit(float(most)),
        "budget": F.sum("source_size").over(everything) * F.lit(float(share))})
    filling = everything.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    rest = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.col("budget") - F.coalesce(full, F.lit(0.0))) / rest)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
    return levels.withColumn("common", level.over(everything)).select(
        "source", "source_size", "n_docs",
        F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target"))


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
             most: float = 2.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(sizes, cuts): each document's size and queue key, and each source's last key per pass."""
    sizes = stored(docs.select("doc_id", "source", words(F.col("text")).alias("size"),
                               hash_fraction("doc_id", F.lit(seed)).alias("key")), "mix-sizes")
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count("*").alias("n_docs"))
    targets = stored(source_targets(per_source, weights, share, most), "mix-targets")
    totals = targets.agg(F.sum("target").alias("budget"), F.sum("n_docs").alias("n")).first()
    buckets = math.ceil((totals.n or 0) / BUCKET_ROWS) + 1

    queued = running_total(sizes, ["source"], F.floor(F.col("key") * buckets), ["key"],
                           F.col("size"), "served", ties_together=True)
    lanes = targets.where("target > 0").withColumnRenamed("source", "_source")
    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("pass")
    finish = (F.col("pass") * F.col("source_size") + F.col("served")) / F.col("target")
    stream = (queued.join(lanes, F.col("source").eqNullSafe(F.col("_source")))
              .select("source", "key", "size", "served", "source_size", "target", passes)
              .withColumn("finish", finish))
    merged = running_total(stream, [], F.floor(F.col("finish") * buckets), ["finish", "key"],
                           F.col("size"), "total", ties_together=True)
    # A finish time of 1 is a source's target; the tolerance is for rounding only.
    last = (merged.where(F.col("total") <= (totals.budget or 0.0) * (1 + 1e-12))
            .groupBy("source", "pass").agg(F.max("key").alias("last")))
    cuts = last.groupBy("source").agg(F.collect_list("last").alias("cuts"))
    return sizes, targets.join(cuts.withColumnRenamed("source", "_source"),
                               F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def _copies(key: Column) -> Column:
    return F.coalesce(F.size(F.filter("cuts", lambda last: key <= last)), F.lit(0))


def mix_report(docs: DataFrame, **options) -> DataFrame:
    """(doc_id, size, source_size, target, taken) of every document."""
    sizes, cuts = mix_plan(docs, **options)
    rows = sizes.join(cuts.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("cuts").isNull(), 0).otherwise(_copies(F.col("key")))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * copies).alias("taken"))


def mix(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns."""
    _, cuts = mix_plan(docs, seed=seed, **options)
    lanes = cuts.where("cuts IS NOT NULL").select(F.col("source").alias("_source"), "cuts")
    copies = _copies(hash_fraction("doc.doc_id", F.lit(seed)))
    return (docs.select(F.struct("*").alias("doc"))
            .join(lanes, F.col("doc.source").eqNullSafe(F.col("_source")))
            .select("doc", F.explode(F.array_repeat(F.lit(1), copies)))
            .select("doc.*"))
