"""Helpers shared by the table-level jobs: inputs, outputs, saved models."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from jobsift.session import input_fingerprint, new_run, work_root
from jobsift.sources.postings import read_arrivals, read_raw_postings, read_table, table_path


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw postings table with the fixed schema."""
    return read_raw_postings(spark, table_path(tables_dir, "postings"))


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The arrivals feed table with the fixed schema."""
    return read_arrivals(spark, table_path(tables_dir, "posting_arrivals"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table of the folder, as stored."""
    return read_table(spark, tables_dir, name)


# Version of the stored layout (model folders, run folders, stream outputs).
# State written under another layout version is never read.
STATE_LAYOUT = "jobsift-layout-6"


def state_path(spark: SparkSession, kind: str, tables_dir: str, *names: str) -> str:
    """A folder for state derived from the named input tables.

    The folder name carries a digest of the inputs, so state fitted on one
    delivery is never reused for another.
    """
    digest = input_fingerprint(spark, *[table_path(tables_dir, n) for n in names])
    return f"{work_root(spark)}/{STATE_LAYOUT}/{kind}/{digest}"


def named_state(spark: SparkSession, kind: str, tables_dir: str) -> str:
    """A folder for state that continues from one delivery to the next.

    It is named after the tables folder alone, so new files there don't start it anew.
    """
    name = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{STATE_LAYOUT}/{kind}/{name}"


def write_output(df: DataFrame, spark: SparkSession, tables_dir: str, name: str,
                 inputs: tuple[str, ...] = ("postings",)) -> DataFrame:
    """Write a job's result to a new run folder under the work folder and
    return it read back from storage. The newest run is the current one."""
    path = new_run(f"{state_path(spark, 'outputs', tables_dir, *inputs)}/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
