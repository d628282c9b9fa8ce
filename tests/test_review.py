"""Jobs for reviewers against plain versions over whole tables and worked examples."""

import random
from datetime import datetime

import pytest

from jobsift.operators import arrivals, calibration, history, model, review
from jobsift.plans import intake, models
from jobsift.plans import review as jobs
from jobsift.schema import ARRIVALS_SCHEMA, POSTING_COLUMNS, RAW_POSTINGS_SCHEMA
from jobsift.sources.postings import read_arrivals, read_raw_postings
from tests.conftest import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables(request.param)


def stored(spark, d):
    return {r.job_id: r for r in read_raw_postings(spark, f"{d}/postings.parquet").collect()}


def test_review_queue(spark, folder):
    postings = stored(spark, folder)
    family = {j: j for j in postings}

    def root(j):
        while family[j] != j:
            j = family[j]
        return j

    first = {}
    for j, r in postings.items():
        keys = [("d", r.description)] if r.description else []
        keys += [("p", r.company_profile, r.title)] if r.company_profile and r.title else []
        for key in keys:
            a, b = sorted((root(j), root(first.setdefault(key, j))))
            family[b] = a
    score = {r.job_id: r.probability for r in models.predict_judgement(spark, folder).collect()}
    want = {}
    for j, r in postings.items():
        n = want.setdefault(root(j), [0, 0, 0, 0, 2.0])
        n[0] += 1
        if r.fraudulent is None:
            n[1] += 1
            n[4] = min(n[4], score[j])
        elif r.fraudulent in (0, 1):
            n[3 - r.fraudulent] += 1
    order = sorted((n[4], f) for f, n in want.items() if n[1])
    got = sorted(tuple(r) for r in jobs.review_queue(spark, folder).collect())
    assert [r[:6] for r in got] == [(i, f, n[0], n[1], n[2], n[3])
                                    for i, (_, f) in enumerate(order, 1) for n in [want[f]]]
    assert [r[6] for r in got] == pytest.approx([p for p, _ in order])


def test_edited_after_review(spark, folder):
    latest = {}
    for r in read_arrivals(spark, f"{folder}/posting_arrivals.parquet").collect():
        key = (r.revision, r.received_at, r.arrival_id)
        if r.job_id not in latest or key > latest[r.job_id][0]:
            latest[r.job_id] = key, r
    want = {}
    for j, r in stored(spark, folder).items():
        if r.fraudulent == 0 and j in latest:
            m = latest[j][1]
            changed = sum(m[c] != r[c] for c in POSTING_COLUMNS)
            if m.revision >= 0 and m.action != "withdraw" and changed:
                want[j] = (m.revision, changed)
    got = jobs.edited_after_review(spark, folder).collect()
    assert {r.job_id: (r.revision, r.changed_columns) for r in got} == want and len(got) == len(want) > 0
    assert all(0 <= r.probability <= 1 and r.judgement == (r.probability >= 0.5) for r in got)


def test_edited_posting_is_scored_by_the_model_that_never_saw_it(spark):
    d = tables("sf0.01")
    fm = models.fold_models(spark, d)
    fold = {r.job_id: r.fold for r in models.heldout(spark, d).collect()}
    current = {r.job_id: r.probabilities for r in model.fold_probabilities(
        arrivals.open_versions(read_arrivals(spark, f"{d}/posting_arrivals.parquet")), fm, ["job_id"]).collect()}
    for r in jobs.edited_after_review(spark, d).collect():
        assert r.probability == pytest.approx(current[r.job_id][fold[r.job_id]])


def test_suspect_labels(spark, folder):
    scored = models.heldout(spark, folder).collect()
    by_label = {k: [r.probability for r in scored if r.label == k] for k in (0, 1)}
    mean = {k: sum(v) / len(v) for k, v in by_label.items() if v}
    want = {r.job_id: 1 - r.label for r in scored if len(mean) == 2 and (
        r.probability >= mean[1] if r.label == 0 else r.probability <= mean[0])}
    got = jobs.suspect_labels(spark, folder).collect()
    assert {r.job_id: r.fraudulent for r in got} == want and len(got) == len(want)
    assert all(r.opposite_mean == pytest.approx(mean[r.fraudulent]) for r in got)


def test_suspect_labels_need_both_labels(spark):
    one = spark.createDataFrame([(1, 1, 0.1), (2, 1, 0.9)], "job_id long, label int, probability double")
    assert review.suspect_labels(one).collect() == []


def plain_calibration(rows):
    """The value at each score by its min-max formula: no pooling."""
    scores = sorted({s for s, _ in rows})

    def share(a, b):
        inside = [y for s, y in rows if a <= s <= b]
        return sum(inside) / len(inside)

    return {s: max(min(share(a, b) for b in scores if b >= s) for a in scores if a <= s) for s in scores}


@pytest.mark.parametrize("seed", range(3))
def test_calibration(spark, seed):
    rng = random.Random(seed)
    rows = [(s, int(rng.random() < s)) for s in (round(rng.random(), 2) for _ in range(120))]
    df = spark.createDataFrame(rows, "probability double, label int").repartition(5)
    steps = calibration.fit_calibration(df).orderBy("step").collect()
    value = plain_calibration(rows)
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    assert [s.calibrated for s in steps] == pytest.approx(sorted({round(v, 12) for v in value.values()}))
    for s in steps:
        inside = [y for x, y in rows if s.lowest_score <= x <= s.highest_score]
        assert (s.postings, s.genuine) == (len(inside), sum(inside))
    got = df.select("probability", calibration.calibrated(
        df.probability, calibration.fit_calibration(df)).alias("chance")).collect()
    assert all(r.chance == pytest.approx(value[r.probability]) for r in got)


def test_calibration_without_postings(spark):
    none = spark.createDataFrame([], "probability double, label int")
    steps = calibration.fit_calibration(none)
    assert steps.collect() == []
    one = spark.createDataFrame([(0.5,)], "p double")
    assert one.select(calibration.calibrated(one.p, steps)).first()[0] is None


def test_saved_calibration_covers_all_labelled_postings(spark, folder):
    steps = jobs.score_calibration(spark, folder).orderBy("step").collect()
    scored = models.heldout(spark, folder).collect()
    assert sum(s.postings for s in steps) == len(scored)
    assert sum(s.genuine for s in steps) == sum(r.label for r in scored)
    assert all(a.highest_score < b.lowest_score and a.calibrated < b.calibrated
               for a, b in zip(steps, steps[1:]))


def test_live_postings(spark, folder):
    base = {j: r.fraudulent for j, r in stored(spark, folder).items()}
    records = sorted(intake.posting_intake(spark, folder).collect(), key=lambda r: (r.file_name, r.line_no))
    base = {r.job_id: r.fraudulent for r in records} | base
    current = {r.job_id: (r.revision, r.withdrawn) for r in
               arrivals.current_state(read_arrivals(spark, f"{folder}/posting_arrivals.parquet"))
               .select("job_id", "revision", "withdrawn").collect()}
    current = {j: (0, False) for j in base} | {
        j: c for j, c in current.items() if j not in base or c[0] >= 0}
    want = {j: (revision, base.get(j)) for j, (revision, gone) in current.items() if not gone}
    for _ in range(2):  # a rerun replaces the verdicts
        got = jobs.live_posting_verdicts(spark, folder).collect()
        assert {r.job_id: (r.revision, r.fraudulent) for r in got} == want and len(got) == len(want)
    assert all(0 <= r.probability <= 1 and r.judgement == (r.probability >= 0.5) for r in got)


@pytest.mark.parametrize("block_bits", [0, 1, 12])
def test_history_of_a_posting_with_late_and_early_revisions(spark, block_bits):
    def message(i, revision, day, action="upsert"):
        at = datetime(2024, 1, day)
        return (i, 7, revision, action, at, at, f"t{i}", *[None] * 15)

    # Revision 2 starts before revision 1, which therefore never shows; 3 withdraws, 5 returns.
    rows = [message(1, 1, 9), message(2, 2, 5), message(2, 2, 5), message(3, 3, 12, "withdraw"),
            message(4, 5, 20), message(5, -1, 2)]
    messages = spark.createDataFrame(rows, ARRIVALS_SCHEMA)
    postings = spark.createDataFrame([(7, "t0", *[None] * 16)] * 2, RAW_POSTINGS_SCHEMA)
    found = history.periods(history.versions(postings, messages), block_bits).orderBy("revision").collect()
    assert [(r.revision, r.action, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day)
            for r in found] == [(0, "upsert", None, 5), (2, "upsert", 5, 12), (3, "withdraw", 12, 20),
                                (5, "upsert", 20, None)]
    shown = history.posting_history(postings, messages).orderBy("revision").collect()
    assert [(r.revision, r.title) for r in shown] == [(0, "t0"), (2, "t2"), (5, "t4")]
