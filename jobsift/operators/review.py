"""What reviewers should look at: new suspects, edited postings and doubtful labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import fold_of
from jobsift.operators.arrivals import open_versions
from jobsift.operators.categories import number_sorted
from jobsift.operators.clusters import repost_clusters
from jobsift.operators.model import FoldModels, score_unseen
from jobsift.schema import LABEL_SOURCE, POSTING_COLUMNS


def review_queue(postings: DataFrame, scored: DataFrame) -> DataFrame:
    """Families of copied ads with an unreviewed posting, the most suspicious first.

    ``scored`` has job_id, fraudulent and probability of every posting. Postings belong together
    if they share a description, or both company profile and title, also through others.
    """
    label = F.col(LABEL_SOURCE)
    families = (repost_clusters(postings).withColumnRenamed("cluster_id", "family_id")
                .join(scored.select("job_id", LABEL_SOURCE, "probability"), "job_id")
                .groupBy("family_id").agg(
                    F.count(F.lit(1)).alias("postings"),
                    F.count_if(label.isNull()).alias("unreviewed"),
                    F.count_if(label == 1).alias("known_fake"),
                    F.count_if(label == 0).alias("known_genuine"),
                    F.min(F.when(label.isNull(), F.col("probability"))).alias("lowest_probability"))
                .where("unreviewed > 0"))
    # One group: numbering spreads it by range, so the whole queue is never in one task.
    queue = families.withColumns({"_all": F.lit(0), "_order": F.struct("lowest_probability", "family_id")})
    return number_sorted(queue, "_all", "_order", "position").select(
        F.col("position").cast("long").alias("position"), "family_id", "postings", "unreviewed",
        "known_fake", "known_genuine", "lowest_probability")


def edited_after_review(postings: DataFrame, arrivals: DataFrame, fold_models: FoldModels) -> DataFrame:
    """Open postings reviewed as genuine whose text has changed since, with its score.

    (job_id, revision, changed_columns, probability, judgement). The score comes from the model
    that never saw the reviewed text; the others learned that this posting is genuine.
    Reviewed texts are compared by their digests, so they are not shuffled.
    """
    def digest(column: str):
        return F.unhex(F.sha2(F.col(column).cast("string"), 256))

    reviewed = (postings.where(F.col(LABEL_SOURCE) == 0)
                .select("job_id", fold_of("description", "job_id", len(fold_models.models)).alias("fold"),
                        F.array(*map(digest, POSTING_COLUMNS)).alias("reviewed"))
                .dropDuplicates(["job_id"]))
    current = open_versions(arrivals).where("revision >= 0")
    same = [digest(c).eqNullSafe(F.get("reviewed", i)) for i, c in enumerate(POSTING_COLUMNS)]
    changed = sum(((~s).cast("int") for s in same), F.lit(0))
    edited = current.join(reviewed, "job_id").withColumn("changed_columns", changed).where("changed_columns > 0")
    return (score_unseen(edited, fold_models, ["job_id", "revision", "changed_columns"], F.col("fold"))
            .withColumn("judgement", (F.col("probability") >= 0.5).cast("int")))


def suspect_labels(heldout: DataFrame) -> DataFrame:
    """Reviewed postings that score like the other label: (job_id, fraudulent, probability, opposite_mean).

    ``heldout`` has job_id, label (1 is genuine) and the probability from a model that did not
    learn the posting. A fake is suspect from the mean score of genuine postings upwards, a
    genuine posting from the mean score of fakes downwards.
    """
    means = heldout.groupBy((1 - F.col("label")).alias("label")).agg(
        F.avg("probability").alias("opposite_mean"))  # two rows at most
    beyond = F.when(F.col("label") == 0, F.col("probability") >= F.col("opposite_mean")).otherwise(
        F.col("probability") <= F.col("opposite_mean"))
    return heldout.join(F.broadcast(means), "label").where(beyond).select(
        "job_id", (1 - F.col("label")).cast("int").alias(LABEL_SOURCE), "probability", "opposite_mean")
