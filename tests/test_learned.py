"""Learned queries on sf0.1: held-out quality bars and the exact laws around them."""

import numpy as np
import pandas as pd
import pytest

from jobsift.plans import detection, models
from tests.brute import distinct_postings
from tests.conftest import tables


def roc_auc(scores, labels) -> float:
    """Probability that a random positive outranks a random negative (ties half)."""
    s = pd.Series(scores).rank(method="average").to_numpy()
    labels = np.asarray(labels)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (s[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def sf(spark):
    return tables("sf0.1")


def test_classifier_report_and_heldout_accuracy(spark, sf):
    pdf = distinct_postings(sf)
    labelled = pdf[pdf.fraudulent.isin([0, 1])]
    report = models.classifier_train(spark, sf).orderBy("fold").collect()
    assert sum(r.test_rows for r in report) == len(labelled)
    scored = models.heldout(spark, sf).toPandas()
    for r in report:
        fold = scored[scored.fold == r.fold]
        if (fold.label == 1).sum() >= 20 and (fold.label == 0).sum() >= 20:
            assert r.test_auc >= 0.75
            assert r.test_auc == pytest.approx(roc_auc(fold.probability, fold.label))
    c = models.heldout_confusion(spark, sf).toPandas()
    assert c[c.label == c.judgement].postings.sum() / c.postings.sum() >= 0.8


def test_predictions_rank_labelled_postings(spark, sf):
    pdf = distinct_postings(sf)
    preds = models.predict_judgement(spark, sf).toPandas()
    assert preds.job_id.is_unique and len(preds) == len(pdf)
    merged = preds.merge(pdf[pdf.fraudulent.isin([0, 1])][["job_id", "fraudulent"]], on="job_id")
    assert roc_auc(merged.probability, (merged.fraudulent == 0).astype(int)) >= 0.75


def test_unreviewed_reports(spark, sf):
    pdf = distinct_postings(sf)
    todo = pdf[pdf.fraudulent.isna()]
    counts = [tuple(r) for r in models.class_count_report(spark, sf).collect()]
    assert [c[0] for c in counts] == ["True", "False"]
    assert sum(c[1] for c in counts) == len(todo) and all(c[1] >= 0 for c in counts)
    assert counts[0][1] > counts[1][1]
    first = models.first_verdicts_report(spark, sf).orderBy("element").collect()
    assert [r.element for r in first] == [1, 2, 3, 4, 5]
    assert [r.job_id for r in first] == sorted(todo.job_id)[:5]
    preds = {r.job_id: r.judgement for r in models.predict_judgement(spark, sf).collect()}
    for r in first:
        assert r.judgement == preds[r.job_id]
        assert r.judgement_label == ("True" if r.judgement == 1 else "False")


def test_trained_importance_laws(spark, sf):
    ranked = models.trained_importance(spark, sf).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 123))
    assert all(r.importance >= 0 and round(r.importance * 5) == pytest.approx(r.importance * 5)
               for r in ranked)
    nodes = models.trained_nodes(spark, sf)
    internal = nodes.where("nodeData.leftChild >= 0").count()
    assert sum(r.importance for r in ranked) == pytest.approx(internal / 5)


def test_end_to_end_detection_writes_reports(spark):
    d = tables("sf0.001")
    out = {r.output: r for r in detection.end_to_end_detection(spark, d).collect()}
    assert set(out) == {"intake", "quarantine", "postings", "predictions", "importance_ranking",
                        "class_count_report", "first_verdicts_report"}
    assert out["importance_ranking"].rows == 122 and out["class_count_report"].rows == 2
    counts = spark.read.parquet(out["class_count_report"].path).collect()
    predictions = spark.read.parquet(out["predictions"].path)
    assert sum(r.amount for r in counts) == predictions.where("fraudulent IS NULL").count()


def test_review_backlog_by_location(spark, sf):
    pdf = distinct_postings(sf)
    todo = pdf[pdf.fraudulent.isna()]
    rows = models.review_backlog_by_location(spark, sf).collect()
    want = todo.location.fillna("<null>").value_counts().to_dict()
    got = {("<null>" if r.location is None else r.location): r.unreviewed for r in rows}
    assert got == want
    preds = {r.job_id: r.judgement for r in models.predict_judgement(spark, sf).collect()}
    fakes = sum(1 for j in todo.job_id if preds[j] == 0)
    assert sum(r.judged_fake for r in rows) == fakes
    assert all(r.fake_share == r.judged_fake / r.unreviewed for r in rows)
