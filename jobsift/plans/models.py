"""Jobs that train, load and apply the cross-validated fold models.

The fold models of a postings delivery are trained once and saved under the
work folder, keyed by a digest of the postings table; scoring and reporting
jobs load them (training first only when no complete save exists).
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import utc_date
from jobsift.operators import arrivals as feed
from jobsift.operators import drift, importance, model, reasons, reports, selection
from jobsift.operators.features import to_vector
from jobsift.operators.model import COMPLETE_MARKER, FoldModels
from jobsift.plans.batch import saved_encoders
from jobsift.plans.common import arrivals, postings, state_path, table, write_output
from jobsift.schema import LABEL_SOURCE
from jobsift.session import latest_run, new_run
from jobsift.ship import ship_code
from jobsift.sources.postings import distinct_postings, read_raw_postings, table_path


def model_base(spark: SparkSession, tables_dir: str) -> str:
    """Folder holding the training runs of this postings table with these parameters."""
    params = hashlib.sha1(repr(sorted(model.DEFAULT_PARAMS.items())).encode()).hexdigest()[:8]
    return f"{state_path(spark, 'models', tables_dir, 'postings')}/{params}"


_TRAINING_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()
# Loaded models by run folder; a run folder is never rewritten, so a loaded
# copy stays valid for the life of the application.
_LOADED: dict[tuple[str, str], FoldModels] = {}


def fold_models(spark: SparkSession, tables_dir: str) -> FoldModels:
    """The newest complete fold models of this postings table, trained if none.

    Jobs submitted from several threads of one application wait for a single
    training run instead of training the same models side by side.
    """
    base = model_base(spark, tables_dir)
    with _LOCKS_GUARD:
        lock = _TRAINING_LOCKS.setdefault(base, threading.Lock())
    with lock:
        done = latest_run(spark, base, COMPLETE_MARKER)
        key = (spark.sparkContext.applicationId, done or "")
        if done and key in _LOADED:
            return _LOADED[key]
        if done:
            loaded = FoldModels.load(spark, done)
            loaded.report = spark.read.parquet(f"{done}/report")
        else:
            loaded = model.train_fold_models(postings(spark, tables_dir), new_run(base),
                                             encoders=saved_encoders(spark, tables_dir))
            key = (spark.sparkContext.applicationId, loaded.root)
        _LOADED[key] = loaded
        return loaded


def classifier_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold: train_rows, test_rows and held-out ROC area."""
    return fold_models(spark, tables_dir).report


def model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three kinds of classifier on the same folds; the best is refitted and saved.

    The boosted trees of the comparison are the saved fold models themselves.
    """
    models = fold_models(spark, tables_dir)
    done = latest_run(spark, f"{models.root}/selection", COMPLETE_MARKER)
    if done:
        return spark.read.parquet(f"{done}/report")
    return selection.select_model(spark.read.parquet(f"{models.root}/training"), models.encoders,
                                  new_run(f"{models.root}/selection"), {"boosted": models.models})


def predict_job(spark: SparkSession, postings_path: str, model_folder: str,
                output_root: str, fmt: str = "parquet",
                loaded: FoldModels | None = None) -> DataFrame:
    """Score a postings delivery with saved fold models as one job.

    Loads the models and encoders from ``model_folder``, scores every
    distinct posting, and writes job_id, review flag, probability and
    verdict to a new run folder under ``output_root``. The newest run is the
    current predictions table, so a rerun replaces the predictions and never
    duplicates them, and no earlier output is overwritten. ``loaded`` skips
    loading when the caller already holds the models of ``model_folder``.
    """
    models = loaded if loaded is not None else FoldModels.load(spark, model_folder)
    raw = read_raw_postings(spark, postings_path, fmt)
    path = new_run(output_root)
    # Repeats are dropped after scoring, so no text is shuffled.
    (model.score(raw, models, ["job_id", LABEL_SOURCE]).dropDuplicates(["job_id"])
     .write.mode("errorifexists").parquet(path))
    return spark.read.parquet(path)


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and verdict of every distinct posting, written to a new run.

    The stored table also keeps each posting's review flag, so reports on
    unreviewed postings are a filter, not a join; reports read the stored
    table instead of scoring again.
    """
    models = fold_models(spark, tables_dir)
    return predict_job(spark, table_path(tables_dir, "postings"), models.root,
                       f"{models.root}/predictions", loaded=models)


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current predictions of this postings table, scoring them if missing."""
    run = latest_run(spark, model_base(spark, tables_dir), COMPLETE_MARKER)
    current = latest_run(spark, f"{run}/predictions") if run else None
    if current:
        return spark.read.parquet(current)
    return predictions(spark, tables_dir)


def predict_judgement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine probability and 0/1 verdict of every distinct posting."""
    return predictions(spark, tables_dir).select("job_id", "probability", "judgement")


def _unreviewed_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored verdicts of the postings with no review flag."""
    return (stored_predictions(spark, tables_dir).where(F.col(LABEL_SOURCE).isNull())
            .select("job_id", "probability", "judgement"))


def class_count_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True/False counts of the models' verdicts on unreviewed postings."""
    counts = reports.judgement_counts(_unreviewed_verdicts(spark, tables_dir))
    return write_output(counts, spark, tables_dir, "class_count_report")


def review_backlog_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreviewed postings per location and the share the models judge fake.

    Reviewers work through the locations with the most suspected fakes
    first. Verdicts come from the stored predictions; locations come from the
    distinct postings, joined on job_id (both sides are hash-partitioned by
    it). One location may hold a third of all postings: the final grouping
    is a partial aggregate, and the join on job_id is not keyed by location.
    """
    verdicts = _unreviewed_verdicts(spark, tables_dir).select("job_id", "judgement")
    places = distinct_postings(postings(spark, tables_dir), ["location"])
    return (verdicts.join(places, "job_id")
            .groupBy("location").agg(
                F.count(F.lit(1)).alias("unreviewed"),
                F.count(F.when(F.col("judgement") == 0, 1)).alias("judged_fake"))
            .withColumn("fake_share", F.col("judged_fake") / F.col("unreviewed")))


def first_verdicts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts of the five lowest-id unreviewed postings."""
    first = reports.first_judgements(_unreviewed_verdicts(spark, tables_dir), 5)
    return write_output(reports.judgement_label(first), spark, tables_dir,
                        "first_verdicts_report")


def heldout(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = fold_models(spark, tables_dir)
    train = spark.read.parquet(f"{models.root}/training")
    return model.heldout_scores(to_vector(train), models.models)


def heldout_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out verdicts against review labels per fold, all 20 combinations."""
    scored = heldout(spark, tables_dir).withColumn(
        "judgement", (F.col("probability") >= 0.5).cast("int"))
    return reports.confusion_table(scored)


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of flagging fakes at thresholds 0.05 to 0.95."""
    return reports.threshold_sweep(heldout(spark, tables_dir))


def trained_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node tables of the saved fold models, with their fold number."""
    path = fold_models(spark, tables_dir).root
    parts = [spark.read.parquet(f"{path}/fold={i}/data").select(
        F.lit(i).alias("fold"), "treeID", "nodeData") for i in range(5)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def trained_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked split importance of freshly trained fold models, written out."""
    ranked = importance.importance_ranking(importance.mean_importance(
        importance.split_importance(trained_nodes(spark, tables_dir))))
    return write_output(ranked, spark, tables_dir, "trained_importance")


def _arrival_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = (feed.distinct_arrivals(arrivals(spark, tables_dir))
            .where(F.col("action") != feed.WITHDRAW))
    return model.score(msgs, fold_models(spark, tables_dir),
                       ["arrival_id", "job_id", "revision", "event_time", "received_at"])


def verdicts_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of arriving posting versions judged fake, per event month."""
    v = _arrival_verdicts(spark, tables_dir)
    month = F.trunc(utc_date("event_time"), "month").alias("month")
    return (v.groupBy(month).agg(F.count(F.lit(1)).alias("messages"),
                                 F.count(F.when(F.col("judgement") == 0, 1)).alias("judged_fake"))
            .withColumn("fake_share", F.col("judged_fake") / F.col("messages")))


def model_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of arriving posting versions per month against those of reviewed postings."""
    current = model.score_unseen(
        arrivals(spark, tables_dir).where(F.col("action") != feed.WITHDRAW),
        fold_models(spark, tables_dir), ["arrival_id", "event_time"]).dropDuplicates(["arrival_id"])
    months = current.select(F.trunc(utc_date("event_time"), "month").alias("month"), "probability")
    return drift.largest_gap(months, heldout(spark, tables_dir), "month", "probability").select(
        "month", F.col("rows").alias("messages"), F.col("mean").alias("mean_score"),
        "baseline_mean", F.col("gap").alias("drift"))


def verdict_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three posting columns that lowered the score of each unreviewed fake most."""
    ship_code(spark)
    unreviewed = postings(spark, tables_dir).where(F.col(LABEL_SOURCE).isNull())
    return reasons.verdict_reasons(unreviewed, fold_models(spark, tables_dir),
                                   trained_nodes(spark, tables_dir))


def model_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved fold models' node table."""
    return table(spark, tables_dir, "model_nodes")


def split_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tree splits per fold model and feature, from the saved node tables."""
    return importance.split_importance(model_nodes(spark, tables_dir))


def mean_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split count of each of the 122 features over the fold models, divided by five."""
    return importance.mean_importance(importance.split_importance(model_nodes(spark, tables_dir)))


def importance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked importance report of the saved models, written out."""
    ranked = importance.importance_ranking(importance.mean_importance(
        importance.split_importance(model_nodes(spark, tables_dir))))
    return write_output(ranked, spark, tables_dir, "importance_ranking", ("model_nodes",))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five features the fold models split on most."""
    return importance.top_features(importance.mean_importance(
        importance.split_importance(model_nodes(spark, tables_dir))), 5)


def importance_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean split importance summed per feature family, with its share."""
    return importance.importance_by_family(importance.mean_importance(
        importance.split_importance(model_nodes(spark, tables_dir))))


def importance_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: fewest and most splits in a fold, folds using it, spread."""
    return importance.importance_stability(
        importance.split_importance(model_nodes(spark, tables_dir)))


def split_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits and threshold range of each feature the fold models cut."""
    return importance.split_thresholds(model_nodes(spark, tables_dir))


def model_structure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node, split and leaf counts, depth and well-formedness of every tree."""
    return importance.tree_structure(model_nodes(spark, tables_dir))

