"""How far groups of values have moved away from a baseline.

The measure is the largest gap between two distributions: over all x, the difference
between the shares of both that are x or less.

Sorting a whole group in one task is avoided. Equal values are counted first. The value
range is cut into slices, the totals of the slices give each its starting shares, and
running shares are only taken within a slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1000


def largest_gap(current: DataFrame, baseline: DataFrame, group: str, value: str,
                slices: int = SLICES) -> DataFrame:
    """(group, rows, mean, baseline_mean, gap) for every group of ``current``.

    Values lie between 0 and 1. There may be many values, but few groups, as each is
    compared with the whole baseline. Without any baseline rows its mean and the gap are NULL.
    """
    counts = current.groupBy(group, value).agg(F.count(F.lit(1)).alias("own"))
    groups = counts.groupBy(group).agg(
        F.sum("own").alias("rows"), (F.sum(F.col(value) * F.col("own")) / F.sum("own")).alias("mean"))
    base = baseline.groupBy(value).agg(F.count(F.lit(1)).alias("base"))
    totals = base.agg(F.sum("base").alias("base_rows"),
                      (F.sum(F.col(value) * F.col("base")) / F.sum("base")).alias("baseline_mean"))
    # One row of totals, and one list of all groups.
    listed = groups.agg(F.collect_list(group).alias("_groups"))
    repeated = base.join(F.broadcast(listed)).select(F.explode("_groups").alias(group), value, "base")
    cells = (counts.unionByName(repeated, allowMissingColumns=True).groupBy(group, value)
             .agg(F.coalesce(F.sum("own"), F.lit(0)).alias("own"),
                  F.coalesce(F.sum("base"), F.lit(0)).alias("base"))
             .withColumn("slice", F.floor(F.col(value) * slices)))
    earlier = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.groupBy(group, "slice").agg(F.sum("own").alias("own"), F.sum("base").alias("base"))
              .select(group, "slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                        for c in ("own", "base")]))
    within = Window.partitionBy(group, "slice").orderBy(value)
    running = cells.select(group, "slice", F.sum("own").over(within).alias("own"),
                           F.sum("base").over(within).alias("base"))
    sizes = groups.join(F.broadcast(totals))
    gap = F.abs((F.col("own") + F.col("own_before")) / F.col("rows")
                - (F.col("base") + F.col("base_before")) / F.col("base_rows"))
    gaps = (running.join(starts, [group, "slice"]).join(F.broadcast(sizes), group)
            .groupBy(group).agg(F.max(gap).alias("gap")))
    return sizes.join(gaps, group).select(group, "rows", "mean", "baseline_mean", "gap")
