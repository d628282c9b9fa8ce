"""Cleaning and per-posting derived columns.

All of these are narrow projections over one posting at a time; only the
deduplication of repeated deliveries shuffles, by job_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import clean_flag, salary_bounds, word_count
from jobsift.schema import (
    FLAG_COLUMNS, LABEL_SOURCE, POSTING_COLUMNS, TEXT_COLUMNS, WORD_COUNT_FIELDS,
    word_count_name,
)
from jobsift.sources.postings import distinct_postings


def posting_dedup(postings: DataFrame) -> DataFrame:
    """One row per job_id with the number of times it was delivered.

    Repeated deliveries of a posting are identical rows, so any of them
    stands for the posting. ``first`` is a partial aggregate, so a posting
    delivered many times is combined before the shuffle.
    """
    cols = POSTING_COLUMNS + [LABEL_SOURCE]
    return (postings.groupBy("job_id")
            .agg(*[F.first(c, ignorenulls=False).alias(c) for c in cols],
                 F.count(F.lit(1)).alias("deliveries")))


def fill_missing(df: DataFrame, text_cols: list[str] = TEXT_COLUMNS,
                 flag_cols: list[str] = FLAG_COLUMNS) -> DataFrame:
    """'' for missing text, -1 for flags that are not 0 or 1; rows are kept.

    The review flag is never filled. Applying it twice equals applying it once.
    """
    filled = {c: F.coalesce(F.col(c), F.lit("")) for c in text_cols}
    filled.update({c: clean_flag(c) for c in flag_cols})
    return df.withColumns(filled)


def word_count_columns(fields: list[str] = WORD_COUNT_FIELDS) -> list:
    return [word_count(f).alias(word_count_name(f)) for f in fields]


def text_word_counts(postings: DataFrame,
                     fields: list[str] = ("title", "description", "requirements",
                                          "company_profile", "benefits")) -> DataFrame:
    """Words of each text field per distinct posting (NULL and '' count 0)."""
    fields = list(fields)
    return postings.select("job_id", *word_count_columns(fields)).dropDuplicates(["job_id"])


def salary_columns(col: str = "salary_range") -> list:
    start, end = salary_bounds(col)
    return [start.alias(f"{col}_start"), end.alias(f"{col}_end")]


def salary_range_split(postings: DataFrame, col: str = "salary_range") -> DataFrame:
    """Numeric start and end of a plain salary range per distinct posting."""
    return distinct_postings(postings, [col]).select("job_id", col, *salary_columns(col))


def flag_columns(cols: list[str] = FLAG_COLUMNS) -> list:
    return [clean_flag(c).alias(c) for c in cols]


def flag_features(postings: DataFrame, cols: list[str] = FLAG_COLUMNS) -> DataFrame:
    """Each flag as 0/1, with -1 for NULL or any other stored value."""
    return postings.select("job_id", *flag_columns(cols)).dropDuplicates(["job_id"])
