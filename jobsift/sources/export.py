"""Writing reports and predictions, and reading them back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.sources.postings import CSV_NULL_MARKER

FORMATS = ("parquet", "json", "csv")
# Quotes are doubled, outer blanks kept, and '' is quoted, which tells it from NULL.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def report_export(df: DataFrame, path: str, fmt: str = "parquet",
                  overwrite: bool = False) -> None:
    """Write ``df`` to a new folder as Parquet, JSON or CSV (with a header).

    Writing into an existing folder fails unless ``overwrite`` is asked
    for; nothing is ever appended silently.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported report format: {fmt}")
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.options(**CSV_OPTIONS, nullValue="", emptyValue='""').csv(path)


def read_report(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a written report back with its schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, nullValue=CSV_NULL_MARKER, emptyValue="",
                              multiLine=True).csv(path)
    raise ValueError(f"unsupported report format: {fmt}")
