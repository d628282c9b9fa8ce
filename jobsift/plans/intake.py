"""Intake of raw CSV export records into a postings table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

from jobsift.plans.common import state_path, table
from jobsift.session import new_run
from jobsift.sources import records


def write_intake(spark: SparkSession, records_df: DataFrame, root: str
                 ) -> tuple[DataFrame, DataFrame]:
    """Parse export records once; write valid postings and the quarantine as
    two tables under ``root`` (a new folder) and return both read back.

    The parsed records are persisted (memory and disk) for the two writes and
    released afterwards; a lost block is recomputed from the records.
    """
    parsed = records.parse_records(records_df).drop("record", "fields").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        records.typed_postings(parsed).write.mode("errorifexists").parquet(f"{root}/postings")
        records.quarantine(parsed).write.mode("errorifexists").parquet(f"{root}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{root}/postings"), spark.read.parquet(f"{root}/quarantine")


def intake(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid postings and quarantined records of the export records table.

    Each run writes a new folder that is complete only once both writes
    commit, so a rerun after a stop neither loses nor repeats rows.
    """
    root = new_run(state_path(spark, "tables", tables_dir, "posting_records"))
    return write_intake(spark, table(spark, tables_dir, "posting_records"), root)


def posting_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid export records as typed postings (written with the quarantine)."""
    return intake(spark, tables_dir)[0]


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records that cannot become postings, with the first failing check."""
    return intake(spark, tables_dir)[1]
