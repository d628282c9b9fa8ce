"""Running totals over tables of any size, without one task that sees all rows.

A plain window over a whole table, or over a source that holds a third of it,
puts those rows into one task. Here rows are first cut into buckets along their
order. Bucket sums are small; their running total gives each bucket its offset,
and a window within the bucket does the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 100_000


def running_total(df: DataFrame, groups: list[str], bucket: Column, order: list[str],
                  value: Column, name: str, ties_together: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same groups up to this one.

    ``bucket`` must rise with ``order`` and hold a bounded number of rows. Rows
    equal in ``order`` all get the sum up to the last of them if
    ``ties_together``, else one after the other.
    """
    keyed = df.withColumns({"_bucket": bucket, "_value": value})
    keys = [*groups, "_bucket"]
    sums = keyed.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                          F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order)
    frame = within.rangeBetween if ties_together else within.rowsBetween
    summed = keyed.withColumn(
        "_within", F.sum("_value").over(frame(Window.unboundedPreceding, Window.currentRow)))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (summed.join(offsets, same)
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_bucket", "_value", "_within", "_before", *[f"_k{i}" for i in range(len(keys))]))


def hash_fraction(*columns: Column | str) -> Column:
    """A number in [0, 1) that spreads rows evenly and is the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))
