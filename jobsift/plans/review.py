"""Jobs that tell reviewers and operators which postings need a look or must go offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators import arrivals as feed
from jobsift.operators import calibration, contacts, model, review
from jobsift.plans.common import arrivals, postings, write_output
from jobsift.plans.feed import arrivals_upsert
from jobsift.plans.intake import intake
from jobsift.plans.models import fold_models, heldout, stored_predictions
from jobsift.schema import LABEL_SOURCE, POSTING_COLUMNS
from jobsift.ship import ship_code


def review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Families of copied ads that await review, most suspicious first, written as a table."""
    queue = review.review_queue(postings(spark, tables_dir), stored_predictions(spark, tables_dir))
    return write_output(queue, spark, tables_dir, "review_queue")


def edited_after_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of postings that were changed after they passed review."""
    return review.edited_after_review(postings(spark, tables_dir), arrivals(spark, tables_dir),
                                      fold_models(spark, tables_dir))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed postings whose label the models clearly contradict."""
    return review.suspect_labels(heldout(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps that turn scores into chances, saved for ``calibration.calibrated``."""
    ship_code(spark)
    steps = calibration.fit_calibration(heldout(spark, tables_dir))
    return write_output(steps, spark, tables_dir, "score_calibration")


def fake_contact_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, unreviewed postings with a contact that a known fake gives too."""
    current = arrivals_upsert(spark, tables_dir).where(F.col(LABEL_SOURCE).isNull())
    return contacts.fake_contact_matches(postings(spark, tables_dir), current)


def with_records(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Stored postings, and export records of postings that are not stored yet.

    Of several records of a posting the one in the last file counts, then the last line.
    """
    columns = [*POSTING_COLUMNS, LABEL_SOURCE]
    latest = (records.join(stored.select("job_id").distinct(), "job_id", "left_anti")
              .groupBy("job_id").agg(F.max(F.struct("file_name", "line_no", *columns)).alias("r"))
              .select("job_id", *[f"r.{c}" for c in columns]))
    return stored.select("job_id", *columns).unionByName(latest)


def live_posting_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every open posting, be it stored, exported or in the feed.

    Invalid records go to the quarantine table. Each run writes a new table of verdicts, and
    the newest is the current one, so a rerun never adds to the verdicts of an earlier run.
    """
    valid, _ = intake(spark, tables_dir)
    merged = feed.merge_state(with_records(postings(spark, tables_dir), valid),
                              arrivals(spark, tables_dir))
    scored = model.score(feed.open_postings(merged), fold_models(spark, tables_dir),
                         ["job_id", "revision", LABEL_SOURCE])
    return write_output(scored, spark, tables_dir, "live_posting_verdicts",
                        ("postings", "posting_records", "posting_arrivals"))
