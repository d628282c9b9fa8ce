"""Profiles of a postings delivery: quality, value counts, label mixes.

Every profile deduplicates repeated deliveries by job_id on just the columns
it needs, then aggregates with map-side partial aggregation; multi-column
profiles unpivot to (column, value) rows first so one aggregate serves all
columns. Skewed values (one location may hold a third of all postings) are
combined before the shuffle, so no task sees more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.functions import (
    is_blank, is_missing_text, salary_bounds, salary_parses, sample_mask, word_count,
)
from jobsift.schema import (
    CATEGORY_COLUMNS, FLAG_COLUMNS, LABEL_SOURCE, POSTING_COLUMNS, TEXT_COLUMNS,
)
from jobsift.sources.postings import distinct_postings



def _fake():
    return F.col(LABEL_SOURCE) == 1


def _labelled(postings: DataFrame, cols: list[str]) -> DataFrame:
    return distinct_postings(postings, list(cols) + [LABEL_SOURCE],
                             F.col(LABEL_SOURCE).isin(0, 1))


def _unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
             value: str = "value") -> DataFrame:
    return df.select(*ids, *cols).unpivot(ids=ids, values=list(cols),
                                          variableColumnName=name, valueColumnName=value)


def label_counts(postings: DataFrame) -> DataFrame:
    """(status, postings) for genuine, fake, unreviewed and invalid, always four rows."""
    flag = F.col(LABEL_SOURCE)
    status = (F.when(flag.isNull(), "unreviewed").when(flag == 0, "genuine")
              .when(flag == 1, "fake").otherwise("invalid"))
    counts = (distinct_postings(postings, [LABEL_SOURCE])
              .groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("postings")))
    spark = postings.sparkSession
    statuses = spark.createDataFrame([("genuine", 0), ("fake", 1), ("unreviewed", 2),
                                      ("invalid", 3)], "status string, position int")
    return (statuses.join(F.broadcast(counts), "status", "left")
            .select("status", F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                    "position")
            .orderBy("position").drop("position"))


def category_value_counts(postings: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, postings, labelled) over distinct postings; NULL is a value."""
    dedup = distinct_postings(postings, list(cols) + [LABEL_SOURCE])
    long = _unpivot(dedup, ["job_id", LABEL_SOURCE], cols)
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col(LABEL_SOURCE).isNotNull(), 1)).alias("labelled"))


def _rate(df: DataFrame, keys: list[str]) -> DataFrame:
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("labelled"),
                                  F.count(F.when(_fake(), 1)).alias("fake"))
            .withColumn("fake_rate", F.col("fake") / F.col("labelled")))


def fraud_rate_by_category(postings: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, labelled, fake, fake_rate) among reviewed postings."""
    return _rate(_unpivot(_labelled(postings, cols), ["job_id", LABEL_SOURCE], cols),
                 ["column_name", "value"])


def fraud_rate_by_flag(postings: DataFrame, cols: list[str] = FLAG_COLUMNS) -> DataFrame:
    """(flag, value, labelled, fake, fake_rate); every stored value is its own row."""
    long = _unpivot(_labelled(postings, cols), ["job_id", LABEL_SOURCE], cols, "flag", "value")
    return _rate(long, ["flag", "value"]).select(
        "flag", F.col("value").cast("int"), "labelled", "fake", "fake_rate")


def missing_field_fraud_rate(postings: DataFrame, cols: list[str] = TEXT_COLUMNS) -> DataFrame:
    """(field, missing, labelled, fake, fake_rate); missing is NULL, '' or white space."""
    flags = postings.where(F.col(LABEL_SOURCE).isin(0, 1)).select(
        "job_id", LABEL_SOURCE, *[is_missing_text(c).alias(c) for c in cols]
    ).dropDuplicates(["job_id"])
    long = _unpivot(flags, ["job_id", LABEL_SOURCE], cols, "field", "missing")
    return _rate(long, ["field", "missing"])


def text_length_by_label(postings: DataFrame,
                         fields: list[str] = ("title", "description", "requirements",
                                              "company_profile", "benefits")) -> DataFrame:
    """(field, label, postings, mean/min/max words); label 1 genuine, 0 fake."""
    fields = list(fields)
    counts = postings.where(F.col(LABEL_SOURCE).isin(0, 1)).select(
        "job_id", F.when(_fake(), 0).otherwise(1).alias("label"),
        *[word_count(f).alias(f) for f in fields]).dropDuplicates(["job_id"])
    long = _unpivot(counts, ["job_id", "label"], fields, "field", "words")
    return long.groupBy("field", "label").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("words").alias("mean_words"),
        F.min("words").alias("min_words"), F.max("words").alias("max_words"))


def salary_by_label(postings: DataFrame) -> DataFrame:
    """Per label: postings, with_salary, mean bounds, min start and max end."""
    start, end = salary_bounds("salary_range")
    rows = _labelled(postings, ["salary_range"]).select(
        F.when(_fake(), 0).otherwise(1).alias("label"), start.alias("s"), end.alias("e"))
    return rows.groupBy("label").agg(
        F.count(F.lit(1)).alias("postings"), F.count("s").alias("with_salary"),
        F.avg("s").alias("mean_start"), F.avg("e").alias("mean_end"),
        F.min("s").alias("min_start"), F.max("e").alias("max_end"))


def salary_parse_failures(postings: DataFrame) -> DataFrame:
    """(salary_range, postings) for every non-NULL text that is not a plain range."""
    return (distinct_postings(postings, ["salary_range"],
                              F.col("salary_range").isNotNull() & ~salary_parses("salary_range"))
            .groupBy("salary_range").agg(F.count(F.lit(1)).alias("postings")))


def posting_quality_audit(postings: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empties, blanks and invalid values (17 rows).

    One pass: each value is reduced to one number on the scan, a bit for each
    fault, so no text is shuffled to drop repeated deliveries. A single aggregate counts
    the faults of all columns, and its wide result is turned into one row per column.
    """
    cols = POSTING_COLUMNS + [LABEL_SOURCE]
    faults = ("nulls", "empties", "blanks", "invalid")

    def marks(c: str):
        v, ints = F.col(c), c in FLAG_COLUMNS or c == LABEL_SOURCE
        invalid = ~v.isin(0, 1) if ints else ~salary_parses(v) if c == "salary_range" else F.lit(False)
        found = [v.isNull(), F.lit(False) if ints else v == "", F.lit(False) if ints else is_blank(v),
                 invalid]
        return sum(F.when(fault, 1 << i).otherwise(0) for i, fault in enumerate(found)).alias(c)

    marked = postings.select("job_id", *map(marks, cols)).dropDuplicates(["job_id"])
    wide = marked.agg(F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.col(c).bitwiseAND(1 << i) > 0).alias(f"{c}__{fault}")
        for c in cols for i, fault in enumerate(faults)])
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                 *[F.col(f"{c}__{fault}").alias(fault) for fault in faults])
        for i, c in enumerate(cols)]))
    return (wide.select("rows", per_column.alias("p"))
            .select("p.column_name", "rows", "p.nulls", "p.empties", "p.blanks", "p.invalid",
                    "p.position")
            .orderBy("position").drop("position"))


def repost_groups(postings: DataFrame) -> DataFrame:
    """Descriptions used by two or more postings, with first id and label mix."""
    flag = F.col(LABEL_SOURCE)
    rows = distinct_postings(postings, ["description", LABEL_SOURCE], F.col("description") != "")
    return (rows.groupBy("description").agg(
        F.count(F.lit(1)).alias("postings"), F.min("job_id").alias("first_job_id"),
        F.count(F.when(flag == 1, 1)).alias("fake"),
        F.count(F.when(flag == 0, 1)).alias("genuine"),
        F.count(F.when(flag.isNull(), 1)).alias("unreviewed"))
        .where(F.col("postings") >= 2))


def approx_distinct_values(postings: DataFrame, cols: list[str] = TEXT_COLUMNS,
                           rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct): HyperLogLog++ estimates, one pass.

    Repeated deliveries are identical rows and cannot change a distinct
    count, so no deduplication shuffle is needed.
    """
    wide = postings.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in cols])
    return _unpivot(wide, [], cols, "column_name", "approx_distinct").select(
        "column_name", F.col("approx_distinct").cast("long"))


def word_count_quantiles(postings: DataFrame,
                         fields: list[str] = ("title", "description", "requirements",
                                              "company_profile", "benefits"),
                         accuracy: int = 10000) -> DataFrame:
    """(field, label, p25, p50, p75, p99) of word counts, by review status."""
    fields = list(fields)
    flag = F.col(LABEL_SOURCE)
    status = F.when(flag == 0, "genuine").when(flag == 1, "fake").otherwise("unreviewed")
    counts = postings.select("job_id", status.alias("label"), *[word_count(f).alias(f) for f in fields]
                             ).dropDuplicates(["job_id"])
    long = _unpivot(counts, ["job_id", "label"], fields, "field", "words")
    q = F.percentile_approx("words", [0.25, 0.5, 0.75, 0.99], accuracy)
    return long.groupBy("field", "label").agg(q.alias("q")).select(
        "field", "label", *[F.col("q")[i].cast("long").alias(n)
                            for i, n in enumerate(["p25", "p50", "p75", "p99"])])


def sampled_fraud_rate_by_location(postings: DataFrame, fraction: float = 0.1,
                                   seed: int = 17) -> DataFrame:
    """(location, sampled, est_fake_rate) from a Bernoulli sample of reviewed postings.

    The sample is drawn before deduplication (copies share a job_id and so a
    decision), so only about ``fraction`` of the rows are shuffled.
    """
    kept = postings.where(sample_mask("job_id", fraction, seed))
    rows = _labelled(kept, ["location"])
    return rows.groupBy("location").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg(_fake().cast("double")).alias("est_fake_rate"))


def profile_label_conflicts(postings: DataFrame) -> DataFrame:
    """Company profiles whose reviewed postings carry both labels.

    Postings of one company share its profile text word for word, so a
    profile with genuine and fake reviews points at a hijacked company page
    or at inconsistent reviewing. One row per such profile: postings,
    genuine, fake and first_job_id. Grouping is a partial aggregate, so a
    profile shared by a third of all postings is combined map-side.
    """
    rows = (_labelled(postings, ["company_profile"])
            .where(F.col("company_profile").isNotNull() & (F.col("company_profile") != "")))
    return (rows.groupBy("company_profile").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(F.when(F.col(LABEL_SOURCE) == 0, 1)).alias("genuine"),
        F.count(F.when(F.col(LABEL_SOURCE) == 1, 1)).alias("fake"),
        F.min("job_id").alias("first_job_id"))
        .where((F.col("genuine") > 0) & (F.col("fake") > 0)))
