"""Held-out confusion counts and the threshold sweep against plain Python."""

import pytest

from jobsift.operators import reports
from jobsift.plans import models
from tests.conftest import tables


@pytest.fixture(scope="module")
def scored(spark):
    d = tables("sf0.01")
    return d, models.heldout(spark, d).toPandas()


def test_confusion(spark, scored):
    d, s = scored
    got = {(r.fold, r.label, r.judgement): r.postings
           for r in models.heldout_confusion(spark, d).collect()}
    assert len(got) == 20
    s = s.assign(judgement=(s.probability >= 0.5).astype(int))
    for (fold, label, judgement), n in got.items():
        want = ((s.fold == fold) & (s.label == label) & (s.judgement == judgement)).sum()
        assert n == want


def test_threshold_sweep(spark, scored):
    d, s = scored
    rows = models.threshold_sweep(spark, d).collect()
    assert [r.threshold for r in rows] == [round(0.05 * i, 2) for i in range(1, 20)]
    fakes = (s.label == 0).sum()
    previous = (-1, -1.0)
    for r in rows:
        flagged = (s.probability < r.threshold).sum()
        true_fakes = ((s.probability < r.threshold) & (s.label == 0)).sum()
        assert (r.flagged, r.true_fakes) == (flagged, true_fakes)
        assert r.precision == (pytest.approx(true_fakes / flagged) if flagged else None)
        assert r.recall == (pytest.approx(true_fakes / fakes) if fakes else None)
        assert r.flagged >= previous[0] and (r.recall or 0) >= previous[1]
        previous = (r.flagged, r.recall or 0)


def test_sweep_without_fakes(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "label int, probability double")
    rows = reports.threshold_sweep(df, [0.5]).collect()
    assert (rows[0].flagged, rows[0].true_fakes, rows[0].precision, rows[0].recall) == (
        1, 0, 0.0, None)
