"""postings_scan gives the same rows from Parquet and from a CSV export."""

from pyspark.sql import functions as F

from jobsift.schema import RAW_POSTINGS_SCHEMA
from jobsift.sources.postings import postings_scan, read_raw_postings
from tests.compare import spark_rows
from tests.conftest import tables


def test_csv_and_parquet_agree(spark, tmp_path):
    d = tables("odd")
    src = f"{d}/postings.parquet"
    raw = read_raw_postings(spark, src)
    # Empty strings are written quoted so they read back as '' rather than NULL.
    out = str(tmp_path / "csv")
    (raw.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(out))
    from_csv = postings_scan(spark, out, "csv")
    from_parquet = postings_scan(spark, src, "parquet")
    assert from_csv.columns == from_parquet.columns
    assert spark_rows(from_csv) == spark_rows(from_parquet)


def test_label_polarity(spark):
    rows = [(1, 0), (2, 1), (3, None), (4, 2)]
    df = spark.createDataFrame(rows, "job_id long, fraudulent int")
    for c in RAW_POSTINGS_SCHEMA.names[1:-1]:
        df = df.withColumn(c, F.lit(None).cast(RAW_POSTINGS_SCHEMA[c].dataType))
    path = f"{spark.conf.get('spark.checkpoint.dir', '/tmp')}/scan-labels"
    df.select(*RAW_POSTINGS_SCHEMA.names).write.mode("overwrite").parquet(path)
    got = {r.job_id: r.label for r in postings_scan(spark, path).collect()}
    assert got == {1: 1, 2: 0, 3: None, 4: 0}
    flipped = {r.job_id: r.label for r in postings_scan(spark, path, genuine_value=1).collect()}
    assert flipped == {1: 0, 2: 1, 3: None, 4: 0}
