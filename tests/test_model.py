"""Fold models: training report, scoring laws and node-table invariants."""

import pytest
from pyspark.sql import functions as F

from jobsift.operators import importance, model
from jobsift.operators.model import FoldModels
from jobsift.schema import LABEL_SOURCE, POSTING_COLUMNS
from jobsift.sources.postings import distinct_postings, read_raw_postings
from tests.conftest import tables


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    d = tables("sf0.01")
    postings = read_raw_postings(spark, f"{d}/postings.parquet")
    path = str(tmp_path_factory.mktemp("models"))
    return postings, path, model.train_fold_models(postings, path)


def test_report(trained):
    postings, _, fm = trained
    rows = fm.report.orderBy("fold").collect()
    labelled = distinct_postings(postings, [LABEL_SOURCE]).where(
        F.col(LABEL_SOURCE).isin(0, 1)).count()
    assert [r.fold for r in rows] == [0, 1, 2, 3, 4]
    assert all(r.train_rows + r.test_rows == labelled for r in rows)
    assert sum(r.test_rows for r in rows) == labelled
    assert all(r.test_auc is None or 0.0 <= r.test_auc <= 1.0 for r in rows)


def test_scoring_laws(spark, trained):
    postings, path, _ = trained
    fm = FoldModels.load(spark, path)
    distinct = distinct_postings(postings, POSTING_COLUMNS)
    # A made-up copy of one posting under a new id must score the same.
    copy = distinct.limit(1).withColumn("job_id", F.lit(-1).cast("long"))
    scored = model.score(distinct.unionByName(copy), fm, ["job_id"]).collect()
    ids = [r.job_id for r in scored]
    assert len(ids) == len(set(ids)) == distinct.count() + 1
    assert all(0.0 <= r.probability <= 1.0 for r in scored)
    assert all(r.judgement == int(r.probability >= 0.5) for r in scored)
    first_id = distinct.limit(1).first().job_id
    by_id = {r.job_id: r.probability for r in scored}
    assert by_id[-1] == pytest.approx(by_id[first_id])
    again = {r.job_id: r.probability for r in model.score(distinct.repartition(3), fm,
                                                          ["job_id"]).collect()}
    assert all(again[j] == pytest.approx(by_id[j]) for j in again)


def test_node_tables_count_every_split(spark, trained):
    _, path, fm = trained
    for i, m in enumerate(fm.models):
        nodes = spark.read.parquet(f"{path}/fold={i}/data").withColumn("fold", F.lit(i))
        splits = importance.split_importance(nodes).agg(F.sum("splits")).first()[0]
        assert splits == (m.totalNumNodes - m.getNumTrees) // 2
        shape = importance.tree_structure(nodes).collect()
        assert len(shape) == m.getNumTrees and all(r.well_formed for r in shape)
        assert max(r.depth for r in shape) <= 5
