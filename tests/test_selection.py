"""Model selection: comparable folds, one choice, and a saved model that scores."""

import pytest
from pyspark.sql import functions as F

from jobsift.operators import selection
from jobsift.plans import models
from jobsift.session import latest_run
from jobsift.sources.postings import read_raw_postings
from tests.conftest import tables
from tests.test_learned import roc_auc


def test_choice_and_saved_model(spark):
    d = tables("sf0.1")
    rows = models.model_selection(spark, d).orderBy("candidate").collect()
    assert [r.candidate for r in rows] == ["boosted", "forest", "linear"]
    fm = models.fold_models(spark, d)
    training = spark.read.parquet(f"{fm.root}/training")
    assert {r.labelled_rows for r in rows} == {training.count()}
    [best] = [r for r in rows if r.chosen]
    assert best.mean_auc == max(r.mean_auc for r in rows) and best.mean_auc >= 0.75
    report = [r.test_auc for r in fm.report.collect()]
    assert rows[0].mean_auc == pytest.approx(sum(report) / len(report))
    assert models.model_selection(spark, d).collect() == models.model_selection(spark, d).collect()

    encoders, model = selection.load_selected(spark, latest_run(spark, f"{fm.root}/selection", "_COMPLETE"))
    reviewed = (read_raw_postings(spark, f"{d}/postings.parquet").where("fraudulent IN (0, 1)")
                .dropDuplicates(["job_id"]))
    scored = selection.score_selected(reviewed, encoders, model, ["job_id", "fraudulent"]).toPandas()
    assert roc_auc(scored.probability, (scored.fraudulent == 0).astype(int)) > best.mean_auc


def test_choose():
    assert selection.choose({"linear": 0.8, "forest": 0.9, "boosted": 0.9}) == "boosted"
    assert selection.choose({"linear": 0.1, "forest": None}) == "linear"
    assert selection.choose({"linear": None, "forest": None}) == "forest"


@pytest.mark.parametrize("label", [0, 1])
@pytest.mark.parametrize("candidate", sorted(selection.CANDIDATES))
def test_candidates_can_learn_from_one_class(spark, candidate, label):
    rows = spark.range(20).select(
        F.lit(label).alias("label"), F.array(F.rand(1), F.rand(2)).alias("features"))
    train = selection.feat.to_vector(rows)
    scored = selection.genuine_probability(selection.fit(candidate, train), train, "p").collect()
    assert all(abs(r.p - label) < 0.2 for r in scored)
