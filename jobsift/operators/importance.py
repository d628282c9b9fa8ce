"""Feature importance and structure checks from fold models' node tables.

A node table has one row per tree node: ``fold``, ``treeID`` and a
``nodeData`` struct as MLlib saves tree ensembles (internal nodes have
``leftChild >= 0`` and split on ``split.featureIndex``). Split counts are
partial aggregates by (fold, featureIndex), so the work shuffles at most
folds x features rows; joining the 122 feature names is a broadcast of a
fixed-size table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.schema import FEATURE_FAMILIES, FEATURE_NAMES
from jobsift.session import work_root

K_FOLDS = 5


def feature_names(spark: SparkSession) -> DataFrame:
    """(position, feature) for the 122 features, in order."""
    return spark.createDataFrame(list(enumerate(FEATURE_NAMES)), "position int, feature string")


def internal_nodes(nodes: DataFrame) -> DataFrame:
    """(fold, treeID, position, threshold) of internal nodes with a valid feature."""
    nd = F.col("nodeData")
    pos = nd["split"]["featureIndex"]
    return (nodes.where((nd["leftChild"] >= 0) & pos.between(0, len(FEATURE_NAMES) - 1))
            .select("fold", "treeID", pos.alias("position"),
                    F.get(nd["split"]["leftCategoriesOrThreshold"], 0).alias("threshold")))


def _named(df: DataFrame, spark: SparkSession) -> DataFrame:
    return df.join(F.broadcast(feature_names(spark)), "position")


def split_importance(nodes: DataFrame) -> DataFrame:
    """(fold, feature, splits) for every feature a fold's trees split on."""
    counts = internal_nodes(nodes).groupBy("fold", "position").agg(
        F.count(F.lit(1)).alias("splits"))
    return _named(counts, nodes.sparkSession).select("fold", "feature", "splits")


def mean_importance(fold_importance: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """(feature, importance): splits summed over folds, divided by k, all 122.

    A fold without splits on a feature adds 0 and still counts in the
    divisor, so this is sum / k, not an average over present rows.
    """
    spark = fold_importance.sparkSession
    names = feature_names(spark)
    # Only the 122 known features are kept, so the sums have at most 122 rows.
    known = fold_importance.join(F.broadcast(names.select("feature")), "feature", "left_semi")
    sums = known.groupBy("feature").agg(F.sum("splits").alias("splits"))
    return (names.join(F.broadcast(sums), "feature", "left")
            .select("feature", (F.coalesce(F.col("splits"), F.lit(0)) / F.lit(k))
                    .cast("double").alias("importance")))


def importance_ranking(importance: DataFrame) -> DataFrame:
    """(rank, feature, importance): highest first, ties by feature name.

    The global window sees one row per feature, a fixed 122 rows.
    """
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importance.select(F.row_number().over(w).cast("int").alias("rank"),
                             "feature", "importance")


def top_features(importance: DataFrame, n: int = 5) -> DataFrame:
    """The n most important features: rank, feature, importance."""
    return importance_ranking(importance).where(F.col("rank") <= n).orderBy("rank")


def importance_by_family(importance: DataFrame) -> DataFrame:
    """(family, features, importance, share) for the eight feature families.

    Importances are multiples of 1/k, so family sums are rounded to nine
    decimals to drop floating-point noise from the summation.
    """
    spark = importance.sparkSession
    fam_rows = [(name, i) for name, lo, hi in FEATURE_FAMILIES for i in range(lo, hi)]
    families = spark.createDataFrame(fam_rows, "family string, position int")
    order = spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(FEATURE_FAMILIES)],
                                  "family string, family_order int")
    per = (families.join(F.broadcast(feature_names(spark)), "position")
           .join(importance, "feature", "left")
           .groupBy("family").agg(F.count(F.lit(1)).cast("int").alias("features"),
                                  F.round(F.sum(F.coalesce("importance", F.lit(0.0))), 9)
                                  .alias("importance")))
    total = F.sum("importance").over(Window.partitionBy())
    return (per.join(order, "family")
            .select("family", "features", "importance",
                    F.when(total > 0, F.col("importance") / total).otherwise(F.lit(0.0))
                    .alias("share"), "family_order")
            .orderBy("family_order").drop("family_order"))


def importance_stability(fold_importance: DataFrame, k: int = K_FOLDS) -> DataFrame:
    """Per feature: min and max splits in any fold, folds used, population stddev.

    Folds without a split on the feature count as 0 in every statistic.
    """
    spark = fold_importance.sparkSession
    grid = feature_names(spark).select(
        "feature", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    full = (grid.join(fold_importance, ["feature", "fold"], "left")
            .withColumn("splits", F.coalesce(F.col("splits"), F.lit(0)).cast("long")))
    return (full.groupBy("feature").agg(
        F.min("splits").alias("min_splits"), F.max("splits").alias("max_splits"),
        F.count(F.when(F.col("splits") > 0, 1)).cast("int").alias("folds_used"),
        F.stddev_pop("splits").alias("stddev")))


def split_thresholds(nodes: DataFrame) -> DataFrame:
    """Per split feature: splits, min and max threshold, distinct thresholds."""
    inner = internal_nodes(nodes).where(F.col("threshold").isNotNull())
    stats = inner.groupBy("position").agg(
        F.count(F.lit(1)).alias("splits"), F.min("threshold").alias("min_threshold"),
        F.max("threshold").alias("max_threshold"),
        F.count_distinct("threshold").alias("distinct_thresholds"))
    return _named(stats, nodes.sparkSession).select(
        "feature", "splits", "min_threshold", "max_threshold", "distinct_thresholds")


def tree_structure(nodes: DataFrame) -> DataFrame:
    """Per (fold, treeID): nodes, internal, leaves, depth and well_formed.

    Depth is found by walking levels from node 0 with joins on (tree, id);
    each level is one shuffle of the node table and the walk stops at the
    deepest level. A path longer than the largest tree has nodes must go in
    a circle, so the walk ends there as well.
    """
    nd = F.col("nodeData")
    flat = nodes.select("fold", "treeID", nd["id"].alias("id"),
                        nd["leftChild"].alias("left"), nd["rightChild"].alias("right"))
    key = ["fold", "treeID"]
    per_tree = flat.groupBy(*key).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.count(F.when(F.col("left") >= 0, 1)).alias("internal"),
        F.count_distinct("id").alias("ids"),
        F.count(F.when(F.col("id") == 0, 1)).alias("roots"))
    # Child references: every internal node's two children.
    children = (flat.where(F.col("left") >= 0)
                .select(*key, F.col("id").alias("parent"),
                        F.explode(F.array("left", "right")).alias("child"), "right"))
    ids = flat.select(*key, F.col("id").alias("child")).distinct()
    refs = children.join(ids.withColumn("present", F.lit(True)), key + ["child"], "left")
    ref_stats = refs.groupBy(*key).agg(
        F.count(F.when(F.col("present").isNull() | (F.col("right") < 0), 1)).alias("bad_refs"))
    parents = (children.groupBy(*key, "child").agg(F.count(F.lit(1)).alias("parents")))
    parent_stats = (flat.select(*key, F.col("id").alias("child"))
                    .where(F.col("child") != 0)
                    .join(parents, key + ["child"], "left")
                    .groupBy(*key).agg(F.count(F.when(F.coalesce("parents", F.lit(0)) != 1, 1))
                                       .alias("bad_parents")))
    # Root-to-leaf walk for depth, one join per level. Levels are cached
    # while walking; the per-tree result is checkpointed and the levels freed.
    work_root(nodes.sparkSession)
    level = flat.where(F.col("id") == 0).select(*key, "left", "right",
                                                 F.lit(0).alias("depth"))
    depths = level.select(*key, "depth")
    edges = flat.select(*key, F.col("id").alias("child"), "left", "right")
    cached = []
    largest = per_tree.agg(F.max("nodes")).first()[0] or 0
    for d in range(1, largest + 1):
        nxt = (level.where(F.col("left") >= 0)
               .select(*key, F.explode(F.array("left", "right")).alias("child"))
               .join(edges, key + ["child"])
               .select(*key, "left", "right", F.lit(d).alias("depth")))
        nxt = nxt.cache()
        cached.append(nxt)
        if nxt.isEmpty():
            break
        depths = depths.unionByName(nxt.select(*key, "depth"))
        level = nxt
    max_depths = depths.groupBy(*key).agg(F.max("depth").alias("depth")).checkpoint()
    for frame in cached:
        frame.unpersist()
    return (per_tree.join(max_depths, key, "left")
            .join(ref_stats, key, "left").join(parent_stats, key, "left")
            .select(*key, F.col("nodes").cast("long"), F.col("internal").cast("long"),
                    (F.col("nodes") - F.col("internal")).cast("long").alias("leaves"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
                    ((F.col("ids") == F.col("nodes")) & (F.col("roots") == 1)
                     & (F.coalesce("bad_refs", F.lit(0)) == 0)
                     & (F.coalesce("bad_parents", F.lit(0)) == 0)
                     & (F.col("internal") == F.col("nodes") - F.col("internal") - 1))
                    .alias("well_formed")))
