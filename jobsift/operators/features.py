"""The 122-feature table: fit encoders once, apply them to any batch.

Encoders are the category dictionaries and the TF-IDF vocabulary, both
fitted on reviewed postings and saved, so later batches (new postings, feed
messages, streams) are coded exactly the same way. Applying them is a map
over postings: broadcast or salted dictionary joins plus in-row arithmetic.
The features travel as one array column, which keeps projections narrow;
the 122 named columns are produced only for output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import clean_flag, salary_bounds, word_count
from jobsift.operators import categories, terms
from jobsift.schema import (
    CATEGORY_COLUMNS, FEATURE_NAMES, FLAG_COLUMNS, LABEL_SOURCE, TFIDF_FIELDS, TFIDF_WIDTHS,
    WORD_COUNT_FIELDS,
)

SCALAR_FEATURES = FEATURE_NAMES[:18]


@dataclass
class Encoders:
    """Fitted category dictionaries and TF-IDF vocabulary."""

    dictionaries: DataFrame
    vocabulary: DataFrame

    def save(self, path: str) -> "Encoders":
        root = path.rstrip("/")
        return Encoders(categories.save_dictionaries(self.dictionaries, f"{root}/dictionaries"),
                        terms.save_vocabulary(self.vocabulary, f"{root}/vocabulary"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Encoders":
        root = path.rstrip("/")
        return Encoders(categories.load_dictionaries(spark, f"{root}/dictionaries"),
                        terms.load_vocabulary(spark, f"{root}/vocabulary"))


def fit_encoders(postings: DataFrame, stop_terms: DataFrame | None = None) -> Encoders:
    """Fit dictionaries and vocabulary on the reviewed postings."""
    return Encoders(categories.fit_dictionaries(postings),
                    terms.fit_vocabulary(postings, TFIDF_WIDTHS, stop_terms))


def genuine_label(flag: str = LABEL_SOURCE):
    """1 genuine (flag 0), 0 fake (flag 1), NULL otherwise."""
    c = F.col(flag)
    return F.when(c == 0, 1).when(c == 1, 0).cast("int")


def feature_inputs() -> list[str]:
    cols = CATEGORY_COLUMNS + WORD_COUNT_FIELDS + ["salary_range"] + FLAG_COLUMNS + TFIDF_FIELDS
    return list(dict.fromkeys(cols))


def with_features(df: DataFrame, encoders: Encoders, keep: list[str] = ("job_id",)) -> DataFrame:
    """``keep`` columns plus ``features``, an array of the 122 values in order.

    ``df`` holds posting columns (one row per posting version). Missing text
    counts 0 words, a missing or unreadable salary bound is -1, a flag that
    is not 0 or 1 is -1, and category codes follow the dictionaries.
    """
    keep = list(keep)
    start, end = salary_bounds("salary_range")
    # Everything read from raw text is computed before the category codes
    # replace their columns (title is both a category and a counted text).
    raw = df.select(
        *keep, *CATEGORY_COLUMNS, *TFIDF_FIELDS,
        *[word_count(f).cast("double").alias(f"_words_{f}") for f in WORD_COUNT_FIELDS],
        F.coalesce(start, F.lit(-1)).cast("double").alias("_salary_start"),
        F.coalesce(end, F.lit(-1)).cast("double").alias("_salary_end"),
        *[clean_flag(c).cast("double").alias(f"_flag_{c}") for c in FLAG_COLUMNS])
    coded = categories.encode_categories(raw, encoders.dictionaries)
    scalars = (
        [F.col(c).cast("double") for c in CATEGORY_COLUMNS]
        + [F.col(f"_words_{f}") for f in WORD_COUNT_FIELDS]
        + [F.col("_salary_start"), F.col("_salary_end")]
        + [F.col(f"_flag_{c}") for c in FLAG_COLUMNS]
    )
    with_blocks = terms.tfidf_columns(coded, encoders.vocabulary, TFIDF_WIDTHS, flatten=False)
    blocks = [F.col(f"{f}_tfidf") for f in TFIDF_FIELDS]
    return with_blocks.select(*keep, F.concat(F.array(*scalars), *blocks).alias("features"))


def to_vector(df: DataFrame, col: str = "features") -> DataFrame:
    """Turn the feature array into the dense vector MLlib expects."""
    return df.withColumn(col, array_to_vector(col))


def flatten_features(df: DataFrame, keep: list[str], col: str = "features") -> DataFrame:
    """The feature array as 122 named columns, in feature order."""
    named = []
    for i, name in enumerate(FEATURE_NAMES):
        value = F.col(col)[i]
        if i < len(SCALAR_FEATURES):
            value = value.cast("int") if i < 8 or i >= 15 else value.cast("long")
        named.append(value.alias(name))
    return df.select(*keep, *named)


def feature_table(postings: DataFrame, encoders: Encoders) -> DataFrame:
    """One row per distinct posting: job_id, label and the 122 features.

    Repeated deliveries are dropped once the features are made, so no text is shuffled.
    """
    made = with_features(postings.withColumn("label", genuine_label()), encoders, ["job_id", "label"])
    return flatten_features(made.dropDuplicates(["job_id"]), ["job_id", "label"])
