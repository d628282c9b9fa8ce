"""Why the fold models judge a posting fake: which posting columns lowered its score.

On the way from root to leaf of a tree, each split moves a posting to a node with
another predicted value. That change, times the tree's weight, is credited to the split's
feature. The credits of a tree and its root's value sum to the tree's output, so nothing
of the score is left unexplained. A posting column gets the credits of all
features made from it.

Trees have a fixed size, so they travel with the tasks, and each batch of postings walks
all of them level by level. Only postings judged fake come here; the models score and
filter the others in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.model import FoldModels, fold_probabilities, with_verdict
from jobsift.schema import FEATURE_NAMES, POSTING_COLUMNS

REASONS = "job_id long, rank int, column_name string, effect double"


def source_column(feature: str) -> str:
    """The posting column that a feature is made from."""
    return max((c for c in POSTING_COLUMNS if feature == c or feature.startswith(f"{c}_")), key=len)


@dataclass
class Tree:
    """One tree as arrays over its nodes; leaves have no left child (-1)."""

    weight: float
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def add_credits(self, features: np.ndarray, credits: np.ndarray) -> None:
        """Add this tree's credit of every feature for every row."""
        rows, at = np.arange(len(features)), np.zeros(len(features), int)
        while True:
            inner = self.left[at] >= 0
            rows, at = rows[inner], at[inner]
            if not len(rows):
                return
            split = self.feature[at]
            lower = features[rows, split] <= self.threshold[at]
            following = np.where(lower, self.left[at], self.right[at])
            credits[rows, split] += self.weight * (self.value[following] - self.value[at])
            at = following


def read_trees(nodes: DataFrame, weights: list[list[float]]) -> list[Tree]:
    """All trees of a node table, whose size the training parameters bound."""
    node = F.col("nodeData")
    rows = nodes.select("fold", "treeID", node["id"], node["split"]["featureIndex"],
                        F.get(node["split"]["leftCategoriesOrThreshold"], 0), node["leftChild"],
                        node["rightChild"], node["prediction"]).toPandas()
    rows.columns = ["fold", "tree", "id", "feature", "threshold", "left", "right", "value"]
    trees = []
    for (fold, tree), group in rows.sort_values("id").groupby(["fold", "tree"]):
        trees.append(Tree(weights[fold][tree], *(group[c].to_numpy() for c in rows.columns[3:])))
    return trees


def verdict_reasons(postings: DataFrame, fold_models: FoldModels, nodes: DataFrame,
                    n: int = 3) -> DataFrame:
    """(job_id, rank, column_name, effect): what lowered the score of postings judged fake most.

    An effect is a column's mean credit over the fold models. Only negative ones count, and
    ties go by name. Repeated postings count once.
    """
    trees = read_trees(nodes, [list(m.treeWeights) for m in fold_models.models])
    folds, names = len(fold_models.models), sorted(POSTING_COLUMNS)
    made_from = np.zeros((len(FEATURE_NAMES), len(names)))
    for i, feature in enumerate(FEATURE_NAMES):
        made_from[i, names.index(source_column(feature))] = 1

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features").flatten().to_numpy().reshape(len(batch), -1)
            credits = np.zeros(features.shape)
            for tree in trees:
                tree.add_credits(features, credits)
            effects = credits @ made_from / folds
            order = np.argsort(effects, axis=1, kind="stable")[:, :n]
            lowest = np.take_along_axis(effects, order, axis=1)
            row, rank = np.nonzero(lowest < 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("job_id").take(pa.array(row)), pa.array(rank + 1, pa.int32()),
                 pa.array(np.array(names)[order[row, rank]], pa.string()),
                 pa.array(lowest[row, rank])], names=["job_id", "rank", "column_name", "effect"])

    fake = with_verdict(fold_probabilities(postings, fold_models, ["job_id"])).where("judgement = 0")
    return (fake.select("job_id", vector_to_array("features").alias("features"))
            .dropDuplicates(["job_id"]).mapInArrow(explain, REASONS))
