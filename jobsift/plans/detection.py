"""The scheduled detection job: raw deliveries in, written reports out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import importance, model, reports
from jobsift.plans.common import postings, state_path, table
from jobsift.session import new_run
from jobsift.schema import LABEL_SOURCE, POSTING_COLUMNS, RAW_POSTINGS_SCHEMA
from jobsift.plans.intake import write_intake
from jobsift.sources.postings import distinct_postings


def run_detection(spark: SparkSession, postings_df: DataFrame, records_df: DataFrame,
                  root: str) -> DataFrame:
    """Intake, features, cross-validated training, scoring and reports.

    Writes under ``root``, a new folder: the intake and quarantine tables, the merged
    postings, fold models with encoders, predictions, and the importance,
    class-count and first-verdict reports. Each step reads the previous
    step's written output, so a rerun after a failure restarts from stored
    tables rather than recomputing the whole lineage. Returns one row per
    written output with its path and row count.
    """
    root = root.rstrip("/")
    valid, quarantined = write_intake(spark, records_df, f"{root}/intake")
    intake = valid.select(*RAW_POSTINGS_SCHEMA.names)
    merged = postings_df.select(*RAW_POSTINGS_SCHEMA.names).unionByName(intake)
    merged.write.mode("errorifexists").parquet(f"{root}/postings")
    all_postings = spark.read.parquet(f"{root}/postings")

    models = model.train_fold_models(all_postings, f"{root}/models")
    distinct = distinct_postings(all_postings, POSTING_COLUMNS + [LABEL_SOURCE])
    (model.score(distinct, models, ["job_id", LABEL_SOURCE])
     .write.mode("errorifexists").parquet(f"{root}/predictions"))
    predictions = spark.read.parquet(f"{root}/predictions")

    nodes = None
    for i in range(len(models.models)):
        part = spark.read.parquet(f"{root}/models/fold={i}/data").select(
            F.lit(i).alias("fold"), "treeID", "nodeData")
        nodes = part if nodes is None else nodes.unionByName(part)
    ranked = importance.importance_ranking(
        importance.mean_importance(importance.split_importance(nodes)))
    unreviewed = predictions.where(F.col(LABEL_SOURCE).isNull())
    outputs = {
        "importance_ranking": ranked,
        "class_count_report": reports.judgement_counts(unreviewed),
        "first_verdicts_report": reports.judgement_label(
            reports.first_judgements(unreviewed, 5)),
    }
    rows = [("intake", f"{root}/intake/postings", valid.count()),
            ("quarantine", f"{root}/intake/quarantine", quarantined.count()),
            ("postings", f"{root}/postings", all_postings.count()),
            ("predictions", f"{root}/predictions", predictions.count())]
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(f"{root}/reports/{name}")
        rows.append((name, f"{root}/reports/{name}",
                     spark.read.parquet(f"{root}/reports/{name}").count()))
    return spark.createDataFrame(rows, "output string, path string, rows long")


def end_to_end_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled job: intake, training, scoring and the three reports."""
    root = new_run(state_path(spark, "detection", tables_dir, "postings", "posting_records"))
    return run_detection(spark, postings(spark, tables_dir),
                         table(spark, tables_dir, "posting_records"), root)
