"""Physical plan shapes that the scale design depends on."""

import contextlib
import io
import re

from jobsift.operators import arrivals as feed
from jobsift.operators import features, folds, prepare, profile, terms
from jobsift.schema import LABEL_SOURCE, POSTING_COLUMNS
from jobsift.sources.postings import distinct_postings, read_arrivals, read_raw_postings
from tests.conftest import tables


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def shuffles(text: str) -> int:
    """Hash or range shuffles in the plan tree (broadcasts not counted)."""
    tree = text.split("\n\n")[0]
    return len(re.findall(r"(?<![A-Za-z])Exchange \(", tree))


def postings(spark):
    return read_raw_postings(spark, f"{tables('sf0.01')}/postings.parquet")


def test_term_counts_shuffle_once(spark):
    # Only dropping repeated postings needs a shuffle.
    assert shuffles(plan(terms.term_counts(postings(spark)))) == 1


def test_terms_are_counted_within_their_row(spark):
    # A table of all terms of all postings in a task would grow far larger than their texts.
    keys = re.findall(r"Keys \[\d+\]: \[([^\]]*)\]", plan(terms.term_counts(postings(spark))))
    assert keys and not any("term" in k for k in keys)


def test_texts_are_split_not_searched_for_each_word(spark):
    # Matching every word on its own takes about twice as long as splitting the text.
    for df in (terms.term_counts(postings(spark)), prepare.text_word_counts(postings(spark))):
        text = plan(df)
        assert "split(" in text and "regexp_extract_all" not in text and "regexp_count" not in text


def test_word_counts_read_only_their_columns(spark):
    text = plan(prepare.text_word_counts(postings(spark)))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == sorted(
        ["job_id", "title", "description", "requirements", "company_profile", "benefits"])
    assert shuffles(text) == 1


def test_scoring_is_a_map_after_dedup(spark, tmp_path):
    p = postings(spark)
    # Jobs save encoders and read them back, so the broadcast sides are scans.
    enc = features.fit_encoders(p).save(str(tmp_path / "encoders"))
    df = distinct_postings(p, POSTING_COLUMNS + [LABEL_SOURCE])
    text = plan(features.with_features(df, enc, ["job_id"]))
    assert shuffles(text) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_profiles_aggregate_without_joins(spark):
    for df in (profile.repost_groups(postings(spark)),
               profile.category_value_counts(postings(spark))):
        text = plan(df)
        assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text


def test_feed_latest_state_shuffles_once(spark):
    d = tables("sf0.01")
    arrivals = read_arrivals(spark, f"{d}/posting_arrivals.parquet")
    # The latest version is a partial max per job_id; no separate dedup shuffle.
    assert shuffles(plan(feed.current_state(arrivals))) == 1
    assert shuffles(plan(feed.merge_state(postings(spark), arrivals))) == 1


def test_filters_and_counts_come_before_the_shuffle(spark):
    text = plan(folds.fold_assign(postings(spark)))
    assert "IsNotNull(fraudulent)" in text and shuffles(text) == 1
    for df in (folds.fold_assign(postings(spark)), prepare.text_word_counts(postings(spark)),
               profile.text_length_by_label(postings(spark))):
        moved = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan(df))
        assert moved and not any("description#" in m and "description_" not in m for m in moved[:1]
                                 if df.columns[0] == "job_id")


def test_vocabulary_is_cut_before_the_shuffle(spark):
    assert "WindowGroupLimit" in plan(terms.fit_vocabulary(postings(spark)))


def moved_columns(df) -> str:
    """The columns that go into the plan's hash or range shuffles."""
    return " ".join(re.findall(r"(?<![A-Za-z])Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan(df)))


def test_texts_are_not_shuffled_to_drop_repeats(spark, tmp_path):
    p = postings(spark)
    enc = features.fit_encoders(p).save(str(tmp_path / "encoders"))
    for df in (features.feature_table(p, enc), profile.word_count_quantiles(p),
               profile.posting_quality_audit(p)):
        read = re.search(r"ReadSchema: struct<([^>]*)>", plan(df)).group(1)
        source = re.search(r"Output \[\d+\]: \[([^\]]*description#\d+[^\]]*)\]", plan(df)).group(1)
        text = re.search(r"description#\d+", source).group(0)
        assert "description:string" in read and text not in moved_columns(df).split(", ")


def test_review_filters_reach_the_scan(spark):
    p = postings(spark)
    for df in (profile.fraud_rate_by_category(p), profile.fraud_rate_by_flag(p), profile.salary_by_label(p),
               profile.profile_label_conflicts(p), profile.sampled_fraud_rate_by_location(p)):
        assert "In(fraudulent, [0,1])" in plan(df)
