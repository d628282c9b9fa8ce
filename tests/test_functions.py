"""Edge cases of the scalar features, codes, TF-IDF and small reports."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobsift.functions import (
    clean_flag, fold_of, salary_bounds, trim_space, utc_date, word_count,
)
from jobsift.operators import categories, importance, reports, terms
from jobsift.schema import FEATURE_NAMES


@pytest.mark.parametrize("text,expected", [
    (None, 0), ("", 0), ("  a  b ", 2), ("a\tb\nc", 3), ("a\xa0b", 2), ("a\x0bb", 2),
    ("数据分析", 1), ("a　b\r\nc\fd", 4), ("<p>x</p>, y!", 2),
])
def test_word_count(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(word_count("t")).first()[0] == expected


@pytest.mark.parametrize("text,start,end", [
    ("40000-60000", 40000, 60000), (" 10 - 20 ", 10, 20), ("40000", 40000, None),
    ("9-3", 9, 3), ("0-0", 0, 0), ("Oct-15", None, None), ("1.5-2.5", None, None),
    ("99999999999999999999-1", None, None), ("", None, None), (None, None, None),
    ("10-20 USD", None, None), ("999999999999999999-1", 999999999999999999, 1),
    ("10-20\n", None, None), ("-5", None, None),
])
def test_salary_bounds(spark, text, start, end):
    df = spark.createDataFrame([(text,)], "t string")
    s, e = salary_bounds("t")
    assert tuple(df.select(s, e).first()) == (start, end)


def test_flags(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (-1,), (None,)], "f int")
    assert [r[0] for r in df.select(clean_flag("f")).collect()] == [0, 1, -1, -1, -1]


def test_fold_examples(spark):
    df = spark.createDataFrame([(1, "abc"), (7, None), (7, ""), (8, "abc")], "id long, d string")
    folds = [r[0] for r in df.select(fold_of("d", "id")).collect()]
    assert folds[0] == 2416005272 % 5 and folds[3] == folds[0]
    # No description: the id in decimal is hashed instead.
    expected = df.sparkSession.sql(
        "select pmod(cast(conv(substr(md5('7'), 1, 8), 16, 10) as bigint), 5)").first()[0]
    assert folds[1] == folds[2] == expected


def test_category_codes(spark):
    train = spark.createDataFrame(
        [(1, "b", 0), (2, "a", 1), (3, "b", 0), (4, None, 0), (5, "zz", None)],
        "job_id long, location string, fraudulent int")
    d = categories.fit_dictionaries(train, ["location"])
    assert sorted((r.value, r.code, r.postings) for r in d.collect()) == [("a", 1, 1), ("b", 2, 2)]
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, ""), (5, "z"), (6, "zz")],
                                  "job_id long, location string")
    for limit in (categories.BROADCAST_BYTES, -1):  # broadcast and salted shuffle paths
        coded = categories.encode_categories(batch, d, ["location"], broadcast_bytes=limit)
        assert sorted(tuple(r) for r in coded.collect()) == [
            (1, 1), (2, 2), (3, 0), (4, 0), (5, -1), (6, -1)]


def test_numbering_ignores_partitioning(spark):
    values = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "x").otherwise("y").alias("g"),
        F.format_string("v%05d", (F.col("id") * 7919) % 5000).alias("v")).distinct()
    for parts in (1, 7, 31):
        got = categories.number_sorted(values.repartition(parts), "g", "v", "n")
        ranks = {(r.g, r.v): r.n for r in got.collect()}
        for g in ("x", "y"):
            ordered = sorted(v for (gg, v) in ranks if gg == g)
            assert [ranks[(g, v)] for v in ordered] == list(range(1, len(ordered) + 1))


def test_tfidf_example(spark):
    rows = [(1, "aa AA bb", 0), (2, "aa cc", 0), (3, "x", 1), (4, None, 0)]
    df = spark.createDataFrame(rows, "job_id long, description string, fraudulent int")
    vocab = terms.fit_vocabulary(df, {"description": 2})
    got = {r.term: (r.slot, round(r.idf, 6)) for r in vocab.collect()}
    assert got == {"aa": (0, 1.510826), "bb": (1, 1.916291)}
    out = terms.tfidf_columns(df, vocab, {"description": 2}).orderBy("job_id").collect()
    values = [(round(r.description_tfidf0, 6), round(r.description_tfidf1, 6)) for r in out]
    assert values == [(0.844493, 0.535566), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_tfidf_pads_short_vocabulary(spark):
    df = spark.createDataFrame([(1, "aa bb", 0)], "job_id long, description string, fraudulent int")
    vocab = terms.fit_vocabulary(df, {"description": 4})
    assert vocab.count() == 2
    out = terms.tfidf_columns(df, vocab, {"description": 4}, flatten=False).first()
    assert len(out.description_tfidf) == 4 and out.description_tfidf[2:] == [0.0, 0.0]


def test_mean_importance_divides_by_k(spark):
    fi = spark.createDataFrame([(0, "location", 3), (1, "location", 4)],
                               "fold int, feature string, splits long")
    imp = {r.feature: r.importance for r in importance.mean_importance(fi).collect()}
    assert len(imp) == len(FEATURE_NAMES) == 122
    assert imp["location"] == pytest.approx(1.4) and imp["title"] == 0.0


def test_counts_keep_zero_rows(spark):
    preds = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "job_id long, judgement int")
    got = [tuple(r) for r in reports.judgement_counts(preds).collect()]
    assert got == [("True", 2), ("False", 0)]


def test_first_judgements_numbered_after_limit(spark):
    preds = spark.createDataFrame([(i, i % 2) for i in range(100, 0, -1)],
                                  "job_id long, judgement int")
    got = [tuple(r) for r in reports.first_judgements(preds, 5).collect()]
    assert got == [(1, 1, 1), (2, 2, 0), (3, 3, 1), (4, 4, 0), (5, 5, 1)]


def test_feature_names_order():
    assert FEATURE_NAMES[:5] == ["location", "industry", "title", "department", "function"]
    assert FEATURE_NAMES[8] == "description_wordsLen" and FEATURE_NAMES[12] == "title_wordsLen"
    assert FEATURE_NAMES[18] == "description_tfidf0" and FEATURE_NAMES[-1] == "benefits_tfidf11"
    assert len(set(FEATURE_NAMES)) == 122


def test_trim_space(spark):
    df = spark.createDataFrame([(" and",), ("\tThe ",), ("x y",), ("　",)], "t string")
    assert [r[0] for r in df.select(trim_space("t")).collect()] == ["and", "The", "x y", ""]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 1, 23, 30, tzinfo=timezone.utc),)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0].isoformat() == "2025-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
