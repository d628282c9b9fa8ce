"""Verdict reasons and score drift against plain versions and worked examples."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsift.operators import drift, model, reasons
from jobsift.plans import models
from jobsift.schema import FEATURE_NAMES, POSTING_COLUMNS
from jobsift.sources.postings import read_arrivals, read_raw_postings
from tests.brute import distinct_postings
from tests.conftest import tables


@pytest.fixture(scope="module")
def trained(spark):
    d = tables("sf0.01")
    return d, models.fold_models(spark, d)


def test_features_belong_to_columns():
    made = {c: [f for f in FEATURE_NAMES if reasons.source_column(f) == c] for c in POSTING_COLUMNS}
    assert made["title"] == ["title", "title_wordsLen"] and len(made["description"]) == 49
    assert made["salary_range"] == ["salary_range_start", "salary_range_end"]
    assert all(made.values())


def test_credits_sum_to_the_raw_prediction(spark, trained):
    d, fm = trained
    trees = reasons.read_trees(models.trained_nodes(spark, d), [list(m.treeWeights) for m in fm.models])
    postings = read_raw_postings(spark, f"{d}/postings.parquet").limit(200)
    scored = model.fold_probabilities(postings, fm, ["job_id"]).collect()
    features = np.array([r.features.toArray() for r in scored])
    per_fold = len(trees) // 5
    for fold in range(5):
        credits, root = np.zeros(features.shape), 0.0
        for tree in trees[fold * per_fold:(fold + 1) * per_fold]:
            tree.add_credits(features, credits)
            root += tree.weight * tree.value[0]
        raw = credits.sum(axis=1) + root
        want = [r.probabilities[fold] for r in scored]
        assert 1 / (1 + np.exp(-2 * raw)) == pytest.approx(want)


def test_reasons_of_a_worked_tree():
    tree = reasons.Tree(0.5, np.array([0, -1, 2, -1, -1]), np.array([1.0, 0, 5.0, 0, 0]),
                        np.array([1, -1, 3, -1, -1]), np.array([2, -1, 4, -1, -1]),
                        np.array([0.2, 0.6, -0.2, 0.4, -1.0]))
    credits = np.zeros((3, 3))
    tree.add_credits(np.array([[1.0, 0, 0], [2.0, 0, 5.0], [2.0, 0, 6.0]]), credits)
    assert credits == pytest.approx(np.array([[0.2, 0, 0], [-0.2, 0, 0.3], [-0.2, 0, -0.4]]))


def test_reasons_laws(spark, trained):
    d, fm = trained
    rows = models.verdict_reasons(spark, d).collect()
    verdicts = {r.job_id: r.judgement for r in models.predict_judgement(spark, d).collect()}
    pdf = distinct_postings(d)
    fakes = {j for j in pdf[pdf.fraudulent.isna()].job_id if verdicts[j] == 0}
    per = {}
    for r in rows:
        assert r.column_name in POSTING_COLUMNS and r.effect < 0
        per.setdefault(r.job_id, {})[r.rank] = (r.effect, r.column_name)
    assert set(per) == fakes and fakes
    for ranked in per.values():
        assert sorted(ranked) == list(range(1, len(ranked) + 1)) and len(ranked) <= 3
        assert [ranked[k] for k in sorted(ranked)] == sorted(ranked.values())


def plain_gap(a, b):
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)


@pytest.mark.parametrize("slices", [1, 7, 1000])
def test_largest_gap(spark, slices):
    rng = random.Random(8)
    base = [round(rng.random() ** 2, 2) for _ in range(90)] + [1.0, 0.0]
    groups = {"a": base * 3, "b": [round(rng.random(), 2) for _ in range(50)], "c": [1.0], "d": [0.5] * 40}
    current = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    baseline = spark.createDataFrame([(v,) for v in base], "v double")
    got = {r.g: r for r in drift.largest_gap(current, baseline, "g", "v", slices).collect()}
    assert set(got) == set(groups) and got["a"].gap == 0
    for g, values in groups.items():
        assert got[g].gap == pytest.approx(plain_gap(values, base))
        assert (got[g].rows, got[g].mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert got[g].baseline_mean == pytest.approx(sum(base) / len(base))
    assert drift.largest_gap(current.limit(0), baseline, "g", "v").collect() == []
    assert {r.gap for r in drift.largest_gap(current, baseline.limit(0), "g", "v").collect()} == {None}


def test_drift_by_month(spark, trained):
    d, fm = trained
    got = {str(r.month): r for r in models.model_drift_by_month(spark, d).collect()}
    base = [r.probability for r in models.heldout(spark, d).collect()]
    messages = (read_arrivals(spark, f"{d}/posting_arrivals.parquet").dropDuplicates(["arrival_id"])
                .where("action <> 'withdraw'"))
    by_month = {}
    for r in model.score_unseen(messages, fm, ["event_time"]).select(
            F.date_format("event_time", "yyyy-MM-01").alias("month"), "probability").collect():
        by_month.setdefault(r.month, []).append(r.probability)
    assert set(got) == set(by_month)
    for month, scores in by_month.items():
        r = got[month]
        assert r.messages == len(scores) and r.drift == pytest.approx(plain_gap(scores, base))
        assert math.isclose(r.mean_score, sum(scores) / len(scores))
        assert abs(r.mean_score - r.baseline_mean) - 1e-9 <= r.drift <= 1


def test_unseen_scores_of_reviewed_postings_are_the_heldout_ones(spark, trained):
    d, fm = trained
    reviewed = (read_raw_postings(spark, f"{d}/postings.parquet").where("fraudulent IN (0, 1)")
                .dropDuplicates(["job_id"]))
    got = {r.job_id: r.probability for r in model.score_unseen(reviewed, fm, ["job_id"]).collect()}
    want = {r.job_id: r.probability for r in models.heldout(spark, d).collect()}
    assert got == pytest.approx(want)
