"""From model scores to the real chance that a posting is genuine.

The calibration is the non-decreasing function of the score with the least squared error on
reviewed postings (isotonic regression). It is a staircase: neighbouring scores are pooled
until the share of genuine postings rises with every step. Shares are compared as whole
counts, so steps are exact.

Pooling a range of scores first and the results later gives the same steps, so every task pools
its own range, and one task pools what is left. Shares that rise all the time need ever
larger counts, so n postings leave at most about n^(2/3) steps: a million for a billion.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = pa.schema([("step", pa.int32()), ("lowest_score", pa.float64()), ("highest_score", pa.float64()),
                   ("postings", pa.int64()), ("genuine", pa.int64())])


def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbours in ascending order of score until the share of genuine postings rises."""
    steps: list[tuple] = []
    for batch in batches:
        for low, high, n, genuine in zip(*(c.to_pylist() for c in batch.columns)):
            while steps and steps[-1][3] * n >= genuine * steps[-1][2]:
                low, _, more, good = steps.pop()
                n, genuine = n + more, genuine + good
            steps.append((low, high, n, genuine))
    columns = list(zip(*steps)) or [[]] * 4
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip([range(1, len(steps) + 1), *columns], STEPS)], schema=STEPS)


def fit_calibration(scored: DataFrame) -> DataFrame:
    """The steps of the calibration, from the columns probability and label (1 is genuine).

    (step, lowest_score, highest_score, postings, genuine, calibrated); no rows without postings.
    """
    schema = "step int, lowest_score double, highest_score double, postings long, genuine long"
    score = F.col("probability")
    equal = scored.groupBy(score).agg(F.count(F.lit(1)).alias("postings"),
                                      F.sum(F.col("label").cast("long")).alias("genuine"))
    ranges = (equal.repartitionByRange("probability").sortWithinPartitions("probability")
              .select(score.alias("lowest_score"), score.alias("highest_score"), "postings", "genuine")
              .mapInArrow(pool, schema))
    steps = (ranges.drop("step").repartition(1).sortWithinPartitions("lowest_score")
             .mapInArrow(pool, schema))
    return steps.withColumn("calibrated", F.col("genuine") / F.col("postings"))


def calibrated(score: Column, steps: DataFrame) -> Column:
    """Translate scores with fitted steps; between two steps the chance rises evenly.

    The steps travel with the tasks. Without any steps the result is NULL.
    """
    rows = steps.orderBy("step").select("lowest_score", "highest_score", "calibrated").toArrow()
    if not len(rows):
        return F.lit(None).cast("double")
    low, high, value = (c.to_numpy() for c in rows.columns)
    at, chance = np.column_stack([low, high]).ravel(), np.repeat(value, 2)

    @F.pandas_udf("double")
    def translate(scores: pd.Series) -> pd.Series:
        return pd.Series(np.interp(scores, at, chance))

    return translate(score)
