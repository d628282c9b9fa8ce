"""Verdict reports: labels, two-row counts, first verdicts, held-out quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRUE_LABEL, FALSE_LABEL = "True", "False"


def label_expr(judgement):
    j = F.col(judgement) if isinstance(judgement, str) else judgement
    return F.when(j == 1, F.lit(TRUE_LABEL)).when(j == 0, F.lit(FALSE_LABEL))


def judgement_label(predictions: DataFrame) -> DataFrame:
    """Add judgement_label: 'True' for 1, 'False' for 0, NULL for anything else."""
    return predictions.withColumn("judgement_label", label_expr("judgement"))


def judgement_counts(predictions: DataFrame) -> DataFrame:
    """Exactly two rows, True then False, with the number of such verdicts.

    A partial and a final aggregate over one integer column; the two fixed
    labels are joined on so a verdict that never occurs still counts 0.
    """
    spark = predictions.sparkSession
    counts = (predictions.where(F.col("judgement").isin(0, 1))
              .groupBy("judgement").agg(F.count(F.lit(1)).alias("amount")))
    labels = spark.createDataFrame([(TRUE_LABEL, 1, 0), (FALSE_LABEL, 0, 1)],
                                   "judgement_label string, judgement int, position int")
    return (labels.join(F.broadcast(counts), "judgement", "left")
            .select("judgement_label", F.coalesce("amount", F.lit(0)).cast("long").alias("amount"),
                    "position")
            .orderBy("position").drop("position"))


def first_judgements(predictions: DataFrame, n: int = 5) -> DataFrame:
    """The verdicts of the n lowest job ids, numbered from 1 (element).

    The limit is applied before numbering, so each partition keeps only n
    candidates (a top-k), and the window runs over n rows.
    """
    first = predictions.select("job_id", "judgement").orderBy("job_id").limit(n)
    element = F.row_number().over(Window.orderBy("job_id")).cast("int")
    return first.select(element.alias("element"), "job_id", "judgement").orderBy("element")


def confusion_table(scored: DataFrame, k: int = 5) -> DataFrame:
    """(fold, label, judgement, postings) for every combination, zeros included."""
    spark = scored.sparkSession
    counts = scored.groupBy("fold", "label", "judgement").agg(F.count(F.lit(1)).alias("postings"))
    grid = spark.createDataFrame(
        [(f, lab, j) for f in range(k) for lab in (0, 1) for j in (0, 1)],
        "fold int, label int, judgement int")
    return (grid.join(F.broadcast(counts), ["fold", "label", "judgement"], "left")
            .select("fold", "label", "judgement",
                    F.coalesce("postings", F.lit(0)).cast("long").alias("postings"))
            .orderBy("fold", "label", "judgement"))


def threshold_sweep(scored: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Precision and recall of flagging fakes (probability < t) per threshold.

    One pass: each threshold is a conditional count in the same aggregate,
    so the scored rows are read once and never shuffled beyond the partials.
    """
    if thresholds is None:
        thresholds = [round(0.05 * i, 2) for i in range(1, 20)]
    p, fake = F.col("probability"), F.col("label") == 0
    aggs = [F.count(F.when(fake, 1)).alias("fakes")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(p < t, 1)).alias(f"f{i}"))
        aggs.append(F.count(F.when((p < t) & fake, 1)).alias(f"t{i}"))
    wide = scored.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"f{i}").alias("flagged"),
                 F.col(f"t{i}").alias("true_fakes"))
        for i, t in enumerate(thresholds)]))
    out = wide.select("fakes", rows.alias("r")).select("r.*", "fakes")
    return out.select(
        "threshold", F.col("flagged").cast("long"), F.col("true_fakes").cast("long"),
        F.when(F.col("flagged") > 0, F.col("true_fakes") / F.col("flagged")).alias("precision"),
        F.when(F.col("fakes") > 0, F.col("true_fakes") / F.col("fakes")).alias("recall"),
    ).orderBy("threshold")
