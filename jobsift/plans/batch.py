"""Jobs over the postings table alone: scan, cleaning, profiles, features."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import categories, clusters, features, folds, prepare, profile, reports
from jobsift.operators import terms as term_ops
from jobsift.plans.common import postings, state_path, table, write_output
from jobsift.session import latest_run, new_run, write_marker
from jobsift.sources.export import read_report
from jobsift.sources.export import report_export as export
from jobsift.sources.postings import postings_scan as scan
from jobsift.sources.postings import stand_in_judgements, table_path


ENCODERS_COMPLETE = "_COMPLETE"


def postings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings in the fixed schema with the genuine label (1 when not fraudulent)."""
    return scan(spark, table_path(tables_dir, "postings"), "parquet", "fraudulent", 0)


def posting_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated postings with their delivery counts, written as a table."""
    return write_output(prepare.posting_dedup(postings(spark, tables_dir)), spark, tables_dir,
                        "posting_dedup")


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered posting with '' for missing text and -1 for invalid flags."""
    return prepare.fill_missing(postings(spark, tables_dir))


def text_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the five text fields per distinct posting."""
    return prepare.text_word_counts(postings(spark, tables_dir))


def salary_range_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric start and end of each distinct posting's salary range."""
    return prepare.salary_range_split(postings(spark, tables_dir))


def flag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three flags as 0/1 per distinct posting, -1 when missing or invalid."""
    return prepare.flag_features(postings(spark, tables_dir))


_ENCODER_LOCK = threading.Lock()


def saved_encoders(spark: SparkSession, tables_dir: str) -> features.Encoders:
    """The encoders fitted on this postings table, fitting and saving them once.

    Dictionaries and vocabulary are a pure function of the postings, so a
    complete saved bundle for the same input digest is reused; a later batch
    is coded exactly as the first.
    """
    base = f"{state_path(spark, 'encoders', tables_dir, 'postings')}/bundle"
    with _ENCODER_LOCK:
        done = latest_run(spark, base, ENCODERS_COMPLETE)
        if done:
            return features.Encoders.load(spark, done)
        path = new_run(base)
        encoders = features.fit_encoders(postings(spark, tables_dir)).save(path)
        write_marker(spark, f"{path}/{ENCODERS_COMPLETE}")
        return encoders


def fitted_dictionaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dictionaries of the postings, fitted and saved to a new run."""
    path = new_run(f"{state_path(spark, 'encoders', tables_dir, 'postings')}/dictionaries")
    return categories.save_dictionaries(categories.fit_dictionaries(postings(spark, tables_dir)),
                                        path)


def category_dictionary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the category dictionaries: code and postings per value."""
    return fitted_dictionaries(spark, tables_dir)


def category_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category codes of every distinct posting from the saved dictionaries."""
    return categories.category_encode(postings(spark, tables_dir),
                                      saved_encoders(spark, tables_dir).dictionaries)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term frequencies per distinct posting and long text field."""
    return term_ops.term_counts(postings(spark, tables_dir))


def term_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document frequency and total count of every term per field."""
    return term_ops.term_document_frequency(postings(spark, tables_dir))


def vocabulary_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-field vocabularies, saved for later batches."""
    path = new_run(f"{state_path(spark, 'encoders', tables_dir, 'postings')}/vocabulary")
    return term_ops.save_vocabulary(term_ops.fit_vocabulary(postings(spark, tables_dir)), path)


def vocabulary_fit_stopped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabularies fitted without the words of the stop-term list."""
    stops = table(spark, tables_dir, "stop_terms")
    path = new_run(f"{state_path(spark, 'encoders', tables_dir, 'postings', 'stop_terms')}"
                   "/vocabulary")
    fitted = term_ops.fit_vocabulary(postings(spark, tables_dir), stop_terms=stops)
    return term_ops.save_vocabulary(fitted, path)


def term_label_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine and fake document frequencies of every term per field."""
    return term_ops.term_label_frequency(postings(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms per field from sampled candidates."""
    return term_ops.approx_top_terms(postings(spark, tables_dir))


def tfidf_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The TF-IDF weights of every distinct posting, with the saved vocabulary."""
    return term_ops.tfidf_features(postings(spark, tables_dir),
                                   saved_encoders(spark, tables_dir).vocabulary)


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 122-feature table of every distinct posting."""
    return features.feature_table(postings(spark, tables_dir), saved_encoders(spark, tables_dir))


def fold_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable cross-validation fold and genuine label of every reviewed posting."""
    return folds.fold_assign(postings(spark, tables_dir))


def fold_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings, classes and distinct descriptions in each of the five folds."""
    return folds.fold_balance(postings(spark, tables_dir))


def judgement_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-flag verdicts of distinct postings with their True/False labels."""
    return reports.judgement_label(stand_in_judgements(postings(spark, tables_dir)))


def judgement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-row True/False count of review-flag verdicts."""
    return reports.judgement_counts(stand_in_judgements(postings(spark, tables_dir)))


def first_judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review-flag verdicts of the five lowest job ids, numbered from 1."""
    return reports.first_judgements(stand_in_judgements(postings(spark, tables_dir)), 5)


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per review status: genuine, fake, unreviewed, invalid."""
    return profile.label_counts(postings(spark, tables_dir))


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct and reviewed postings per value of each category column."""
    return profile.category_value_counts(postings(spark, tables_dir))


def posting_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column quality profile, written as a report."""
    return write_output(profile.posting_quality_audit(postings(spark, tables_dir)), spark,
                        tables_dir, "posting_quality_audit")


def salary_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary texts that are not a plain numeric range, with their postings."""
    return profile.salary_parse_failures(postings(spark, tables_dir))


def repost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions used by two or more postings, with their label mix."""
    return profile.repost_groups(postings(spark, tables_dir))


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of copied ads (shared description or profile and title) per posting."""
    return clusters.repost_clusters(postings(spark, tables_dir))


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fake share of reviewed postings per category value."""
    return profile.fraud_rate_by_category(postings(spark, tables_dir))


def fraud_rate_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fake share of reviewed postings per stored flag value."""
    return profile.fraud_rate_by_flag(postings(spark, tables_dir))


def missing_field_fraud_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fake share of reviewed postings with and without each text field."""
    return profile.missing_field_fraud_rate(postings(spark, tables_dir))


def text_length_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count statistics of the five text fields for genuine and fake postings."""
    return profile.text_length_by_label(postings(spark, tables_dir))


def salary_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary coverage and bounds for genuine and fake reviewed postings."""
    return profile.salary_by_label(postings(spark, tables_dir))


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per text and category column."""
    return profile.approx_distinct_values(postings(spark, tables_dir))


def word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of word counts by review status."""
    return profile.word_count_quantiles(postings(spark, tables_dir))


def sampled_fraud_rate_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fake share per location from a one-in-ten sample of reviewed postings."""
    return profile.sampled_fraud_rate_by_location(postings(spark, tables_dir))


def report_export(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write the stand-in verdicts to a new folder and read them back."""
    report = stand_in_judgements(postings(spark, tables_dir))
    path = new_run(f"{state_path(spark, 'exports', tables_dir, 'postings')}/{fmt}")
    export(report, path, fmt)
    return read_report(spark, path, report.schema, fmt).select(
        "job_id", F.col("judgement").cast("int"))


def profile_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company profiles with both genuine and fake reviewed postings."""
    return profile.profile_label_conflicts(postings(spark, tables_dir))
