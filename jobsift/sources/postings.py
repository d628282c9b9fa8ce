"""Loading postings and feed messages with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.schema import ARRIVALS_SCHEMA, LABEL_SOURCE, POSTING_COLUMNS, RAW_POSTINGS_SCHEMA


# A null marker no real field holds: unquoted empty CSV fields read as NULL
# through it, while quoted empty fields stay ''.
CSV_NULL_MARKER = "\u0000"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_postings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw postings with the fixed schema, as delivered, from Parquet or CSV.

    CSV exports have a header line and quoted fields that may hold commas,
    doubled quotes and line breaks. An unquoted empty field is NULL and a
    quoted empty field ("") is the empty string, so both survive a round trip. Whole-file
    multi-line CSV cannot be split across tasks, so large CSV deliveries should be converted to Parquet once
    (see ``records.parse_records`` for a splittable line-based intake).
    """
    if fmt == "parquet":
        df = spark.read.schema(RAW_POSTINGS_SCHEMA).parquet(path)
    elif fmt == "csv":
        df = (spark.read.schema(RAW_POSTINGS_SCHEMA)
              .option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
              .option("mode", "PERMISSIVE").option("enforceSchema", False)
              .csv(path))
    else:
        raise ValueError(f"unsupported postings format: {fmt}")
    return df.select([F.col(f.name).cast(f.dataType) for f in RAW_POSTINGS_SCHEMA.fields])


def postings_scan(spark: SparkSession, path: str, fmt: str = "parquet",
                  label_col: str = LABEL_SOURCE, genuine_value: int = 0) -> DataFrame:
    """Postings in the fixed schema with a genuine label instead of the raw flag.

    label is 1 where ``label_col`` equals ``genuine_value``, NULL where it is
    NULL and 0 otherwise. Every row is kept as delivered, repeats included,
    and no other value is touched.
    """
    raw = read_raw_postings(spark, path, fmt)
    source = F.col(label_col)
    label = F.when(source.isNull(), F.lit(None)).when(source == genuine_value, 1).otherwise(0)
    return raw.select("job_id", *POSTING_COLUMNS, label.cast("int").alias("label"))


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """Feed messages with the fixed arrivals schema."""
    df = spark.read.schema(ARRIVALS_SCHEMA).parquet(path)
    return df.select([F.col(f.name) for f in ARRIVALS_SCHEMA.fields])


def distinct_postings(postings: DataFrame, columns: list[str] | None = None,
                      where=None) -> DataFrame:
    """One row per job_id; repeated deliveries are identical rows.

    Only the needed columns are projected before the shuffle, so a profile
    over two columns moves two columns, not the whole posting. As repeats are
    identical, ``where`` can also filter before it, down in the scan.
    """
    if where is not None:
        postings = postings.where(where)
    if columns is not None:
        keep = ["job_id"] + [c for c in columns if c != "job_id"]
        postings = postings.select(*keep)
    return postings.dropDuplicates(["job_id"])


def stand_in_judgements(postings: DataFrame) -> DataFrame:
    """Verdicts taken from the review flag: 1 genuine, 0 fake, else NULL.

    Lets the report operators run on reviewed postings when no model output
    is at hand.
    """
    flag = F.col(LABEL_SOURCE)
    judgement = F.when(flag == 0, 1).when(flag == 1, 0)
    return (distinct_postings(postings, [LABEL_SOURCE])
            .select("job_id", judgement.cast("int").alias("judgement")))
