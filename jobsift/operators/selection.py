"""Choosing among kinds of classifier on the folds that the fold models use.

Every candidate is trained once per fold, on the reviewed postings outside it, and
scores those inside it. All candidates see the same rows, features and folds, so their
held-out ROC areas compare. The best one is then trained on all reviewed postings and
saved with the encoders it needs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import features as feat
from jobsift.operators.folds import K_FOLDS
from jobsift.operators.model import (
    COMPLETE_MARKER, DEFAULT_PARAMS, genuine_probability, heldout_report, heldout_scores,
)
from jobsift.session import path_exists, write_marker

# How to fit, with which parameters, and how to load each candidate.
CANDIDATES = {
    "boosted": (GBTClassifier, DEFAULT_PARAMS, GBTClassificationModel),
    "forest": (RandomForestClassifier, {"numTrees": 60, "maxDepth": 8, "seed": 42},
               RandomForestClassificationModel),
    "linear": (LogisticRegression, {"maxIter": 60, "regParam": 0.01}, LogisticRegressionModel),
}
REPORT = "candidate string, labelled_rows long, mean_auc double, chosen boolean"


def fit(candidate: str, train: DataFrame) -> Model:
    """Train one kind of classifier on rows with ``label`` and the vector ``features``."""
    kind, params, _ = CANDIDATES[candidate]
    return kind(labelCol="label", featuresCol="features", **params).fit(train)


def fold_fits(candidate: str, train: DataFrame, k: int = K_FOLDS) -> list[Model]:
    """For each fold, the model trained without it. The fits run side by side."""
    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(lambda i: fit(candidate, train.where(F.col("fold") != i)), range(k)))


def mean_auc(models: list[Model], train: DataFrame) -> float | None:
    """Mean held-out ROC area over the folds that hold both classes."""
    report = heldout_report(heldout_scores(train, models), train, len(models)).collect()
    areas = [r.test_auc for r in report if r.test_auc is not None]
    return sum(areas) / len(areas) if areas else None


def choose(areas: dict[str, float | None]) -> str:
    """The candidate with the highest area; ties and missing areas go to the first name."""
    return min(areas, key=lambda name: (-(areas[name] if areas[name] is not None else -1.0), name))


def select_model(training: DataFrame, encoders: feat.Encoders, path: str,
                 fitted: dict[str, list[Model]] | None = None) -> DataFrame:
    """Compare all candidates, save the best under ``path``, a new folder, and report.

    ``training`` holds fold, label and the feature array of every reviewed posting. ``fitted``
    has fold models that were trained on the same rows before, so they aren't trained again.
    """
    spark = training.sparkSession
    train = feat.to_vector(training).cache()
    try:
        models = {name: (fitted or {}).get(name) or fold_fits(name, train) for name in CANDIDATES}
        areas = {name: mean_auc(models[name], train) for name in CANDIDATES}
        best, rows = choose(areas), train.count()
        fit(best, train).write().save(f"{path}/model")
    finally:
        train.unpersist()
    encoders.save(f"{path}/encoders")
    report = [(name, rows, areas[name], name == best) for name in sorted(areas)]
    spark.createDataFrame(report, REPORT).coalesce(1).write.parquet(f"{path}/report")
    write_marker(spark, f"{path}/{COMPLETE_MARKER}")
    return spark.read.parquet(f"{path}/report")


def load_selected(spark: SparkSession, path: str) -> tuple[feat.Encoders, Model]:
    """The encoders and the model that ``select_model`` saved."""
    if not path_exists(spark, f"{path}/{COMPLETE_MARKER}"):
        raise FileNotFoundError(f"no complete selection under {path}")
    best = spark.read.parquet(f"{path}/report").where("chosen").first().candidate
    return feat.Encoders.load(spark, f"{path}/encoders"), CANDIDATES[best][2].load(f"{path}/model")


def score_selected(df: DataFrame, encoders: feat.Encoders, model: Model, keep: list[str]) -> DataFrame:
    """``keep`` columns of posting rows and their genuine probability."""
    made = feat.to_vector(feat.with_features(df, encoders, keep))
    return genuine_probability(model, made, "probability").select(*keep, "probability")
