"""Cross-validated boosted-tree classifier: train, save, load, score.

Reviewed postings are split into k folds by ``folds.fold_of``. Encoders are
fitted once on all reviewed postings, so a feature slot means the same in
every fold. For each fold a GBT classifier is trained on the other folds;
the k fits are independent Spark jobs and run concurrently from driver
threads, each one distributed over the cluster.

A posting's probability is the mean class-1 (genuine) probability of the
k models; the verdict is 1 when it reaches the threshold. Scoring is a map
over rows: the models' trees are small and travel with the tasks, so no
shuffle is needed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import features as feat
from jobsift.operators.folds import K_FOLDS, labelled
from jobsift.functions import fold_of
from jobsift.session import path_exists, stored_bytes, write_marker

DEFAULT_PARAMS = {"maxIter": 20, "maxDepth": 5, "seed": 42}
COMPLETE_MARKER = "_COMPLETE"
TRAINING_PARTITION_BYTES = 64 * 1024 * 1024


@dataclass
class FoldModels:
    """The k fold models and the encoders they were trained with."""

    encoders: feat.Encoders
    models: list[GBTClassificationModel]
    report: DataFrame | None = None
    root: str | None = None

    def save(self, path: str) -> None:
        """Write the k models; the folder is complete once ``mark_complete`` runs."""
        root = path.rstrip("/")
        for i, m in enumerate(self.models):
            m.write().save(f"{root}/fold={i}")

    def mark_complete(self, path: str) -> None:
        write_marker(self.encoders.dictionaries.sparkSession,
                     f"{path.rstrip('/')}/{COMPLETE_MARKER}")

    @staticmethod
    def load(spark: SparkSession, path: str, k: int = K_FOLDS) -> "FoldModels":
        root = path.rstrip("/")
        if not path_exists(spark, f"{root}/{COMPLETE_MARKER}"):
            raise FileNotFoundError(f"no complete fold models under {root}")
        # Each load runs a few small Spark jobs; the k loads run concurrently.
        with ThreadPoolExecutor(max_workers=k) as pool:
            models = list(pool.map(lambda i: GBTClassificationModel.load(f"{root}/fold={i}"),
                                   range(k)))
        return FoldModels(feat.Encoders.load(spark, f"{root}/encoders"), models, root=root)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path.rstrip('/')}/{COMPLETE_MARKER}")


def training_rows(postings: DataFrame, encoders: feat.Encoders, k: int = K_FOLDS) -> DataFrame:
    """job_id, fold, label and the feature array of every reviewed posting."""
    rows = (labelled(postings, feat.feature_inputs())
            .withColumn("label", feat.genuine_label())
            .withColumn("fold", fold_of("description", "job_id", k)))
    return feat.with_features(rows, encoders, ["job_id", "fold", "label"])


def _fit_one(train: DataFrame, fold: int, params: dict) -> GBTClassificationModel:
    gbt = GBTClassifier(labelCol="label", featuresCol="features", **params)
    return gbt.fit(train.where(F.col("fold") != fold))


def genuine_probability(model: Model, df: DataFrame, out: str) -> DataFrame:
    """Add ``out``: a classifier's class-1 (genuine) probability for each row.

    It is 0 if the model was trained on fakes only and so knows no second class.
    """
    tmp = [f"_{out}_{s}" for s in ("raw", "prob", "pred")]
    m = model.copy()
    m.setRawPredictionCol(tmp[0]).setProbabilityCol(tmp[1]).setPredictionCol(tmp[2])
    scored = m.transform(df)
    genuine = F.coalesce(F.get(vector_to_array(tmp[1]), 1), F.lit(0.0))
    return scored.withColumn(out, genuine).drop(*tmp)


def train_fold_models(postings: DataFrame, model_path: str, k: int = K_FOLDS,
                      params: dict | None = None, stop_terms: DataFrame | None = None,
                      parallelism: int = K_FOLDS,
                      encoders: feat.Encoders | None = None) -> FoldModels:
    """Fit encoders and the k fold models, save them, and report each fold.

    ``model_path`` must be a new folder. The report has one row per fold:
    train_rows, test_rows and the held-out ROC area (NULL when the fold lacks
    a class). Training rows are written under the model folder first, so the
    k fits read a stable table. The folder is marked complete last.
    Encoders already fitted on the same postings may be passed in; they are
    copied into the model folder so it stays self-contained.
    """
    spark = postings.sparkSession
    root = model_path.rstrip("/")
    params = {**DEFAULT_PARAMS, **(params or {})}
    if encoders is None:
        encoders = feat.fit_encoders(postings, stop_terms)
    encoders = encoders.save(f"{root}/encoders")
    training_rows(postings, encoders, k).write.mode("errorifexists").parquet(f"{root}/training")
    # One partition per TRAINING_PARTITION_BYTES of stored rows: boosting runs
    # one job per tree level, so tiny partitions only add scheduling.
    parts = max(1, -(-stored_bytes(spark, f"{root}/training") // TRAINING_PARTITION_BYTES))
    train = feat.to_vector(spark.read.parquet(f"{root}/training").repartition(parts)).cache()
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, k))) as pool:
            models = list(pool.map(lambda i: _fit_one(train, i, params), range(k)))
        fold_models = FoldModels(encoders, models, root=root)
        fold_models.save(root)
        report = heldout_report(heldout_scores(train, models), train, k)
        report.write.mode("errorifexists").parquet(f"{root}/report")
        fold_models.mark_complete(root)
    finally:
        train.unpersist()
    fold_models.report = spark.read.parquet(f"{root}/report")
    return fold_models


def heldout_scores(train: DataFrame, models: list[Model]) -> DataFrame:
    """Each reviewed posting scored only by the model that did not see its fold."""
    parts = []
    for i, m in enumerate(models):
        parts.append(genuine_probability(m, train.where(F.col("fold") == i), "probability")
                     .select("job_id", "fold", "label", "probability"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heldout_report(scored: DataFrame, train: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """(fold, train_rows, test_rows, test_auc) for folds 0..k-1."""
    spark = train.sparkSession
    sizes = {r["fold"]: (r["n"], r["pos"]) for r in
             train.groupBy("fold").agg(F.count(F.lit(1)).alias("n"),
                                       F.sum("label").alias("pos")).collect()}
    total = sum(n for n, _ in sizes.values())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC")
    rows = []
    for i in range(k):
        n, pos = sizes.get(i, (0, 0))
        auc = None
        if 0 < pos < n:
            auc = float(evaluator.evaluate(scored.where(F.col("fold") == i)))
        rows.append((i, total - n, n, auc))
    return spark.createDataFrame(rows, "fold int, train_rows long, test_rows long, test_auc double")


def fold_probabilities(df: DataFrame, fold_models: FoldModels, keep: list[str]) -> DataFrame:
    """``keep`` columns, the feature vector, and every fold model's genuine probability.

    ``df`` holds posting columns; features are built with the saved encoders.
    """
    scored = feat.to_vector(feat.with_features(df, fold_models.encoders, keep))
    names = [f"_p{i}" for i in range(len(fold_models.models))]
    for name, m in zip(names, fold_models.models):
        scored = genuine_probability(m, scored, name)
    return scored.select(*keep, "features", F.array(*names).alias("probabilities"))


def with_verdict(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add the mean genuine probability of the fold models and the 0/1 verdict."""
    total = F.aggregate("probabilities", F.lit(0.0), lambda a, b: a + b)
    return (scored.withColumn("probability", total / F.size("probabilities"))
            .withColumn("judgement", (F.col("probability") >= threshold).cast("int")))


def score(df: DataFrame, fold_models: FoldModels, keep: list[str],
          threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus the mean genuine probability and the 0/1 verdict."""
    scored = with_verdict(fold_probabilities(df, fold_models, keep), threshold)
    return scored.select(*keep, "probability", "judgement")


def score_unseen(df: DataFrame, fold_models: FoldModels, keep: list[str],
                 fold: Column | None = None) -> DataFrame:
    """``keep`` columns plus the genuine probability from one fold model.

    That is the model trained without the fold that a row's description and job_id fall
    into, so scores of reviewed postings and of new versions can be compared: none comes from
    a model that learned the row. ``fold`` names another fold, such as that of an earlier text.
    """
    if fold is None:
        fold = fold_of("description", "job_id", len(fold_models.models))
    scored = fold_probabilities(df.withColumn("_fold", fold), fold_models, [*keep, "_fold"])
    return scored.select(*keep, F.get("probabilities", F.col("_fold")).alias("probability"))
