"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobsift.session import new_run, work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    step it was working on, and nothing before it runs twice.
    """
    spark = df.sparkSession
    path = new_run(f"{work_root(spark)}/intermediate/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
