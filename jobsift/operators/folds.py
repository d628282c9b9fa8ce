"""Cross-validation folds for reviewed postings.

The fold is a pure function of a posting's own description (or its id when
it has none), so it never depends on other rows, partitioning or the run,
and exact reposts of a description always land in the same fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import fold_of
from jobsift.schema import LABEL_SOURCE
from jobsift.sources.postings import distinct_postings

K_FOLDS = 5


def labelled(postings: DataFrame, columns: list[str] = ()) -> DataFrame:
    """Distinct postings whose review flag is 0 or 1."""
    cols = list(dict.fromkeys(list(columns) + [LABEL_SOURCE]))
    return distinct_postings(postings, cols, F.col(LABEL_SOURCE).isin(0, 1))


def fold_assign(postings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """(job_id, fold, label) for every reviewed posting; label 1 is genuine.

    Rows with any non-NULL review flag are kept, and only flag 0 counts as
    genuine.
    """
    label = F.when(F.col(LABEL_SOURCE) == 0, 1).otherwise(0).cast("int")
    folds = postings.where(F.col(LABEL_SOURCE).isNotNull()).select(
        "job_id", fold_of("description", "job_id", k).alias("fold"), label.alias("label"))
    return folds.dropDuplicates(["job_id"])


def fold_balance(postings: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Per fold 0..k-1: postings, genuine, fake and distinct descriptions."""
    rows = labelled(postings, ["description"]).withColumn(
        "fold", fold_of("description", "job_id", k))
    desc = F.nullif(F.col("description"), F.lit(""))
    stats = rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col(LABEL_SOURCE) == 0, 1)).alias("genuine"),
        F.count(F.when(F.col(LABEL_SOURCE) == 1, 1)).alias("fake"),
        F.count_distinct(desc).alias("descriptions"))
    # stats has at most k rows, one per fold.
    folds = rows.sparkSession.range(k).select(F.col("id").cast("int").alias("fold"))
    return (folds.join(F.broadcast(stats), "fold", "left")
            .select("fold", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ["postings", "genuine", "fake", "descriptions"]])
            .orderBy("fold"))
