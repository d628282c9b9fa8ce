"""Category codes by shuffle join: same codes, no job_id needed, no crowded task."""

import pytest
from pyspark.sql import functions as F

from jobsift.operators import categories
from jobsift.sources.postings import read_raw_postings
from tests.compare import spark_rows
from tests.conftest import tables


def test_shuffled_codes_equal_broadcast_codes(spark):
    postings = read_raw_postings(spark, f"{tables('odd')}/postings.parquet")
    fitted = categories.fit_dictionaries(postings).checkpoint()
    rows = postings.drop("job_id")
    assert spark_rows(categories.encode_categories(rows, fitted, broadcast_bytes=0)) == spark_rows(
        categories.encode_categories(rows, fitted))


@pytest.mark.parametrize("common", [None, "", "never seen before", "d7"])
def test_common_values_are_spread(spark, common):
    fitted = spark.createDataFrame([("department", f"d{i}", i + 1, 1) for i in range(500)],
                                   "column_name string, value string, code int, postings long")
    value = F.when(F.col("id") % 100 < 62, F.lit(common)).otherwise(
        F.concat(F.lit("d"), (F.col("id") % 500).cast("string")))
    rows = spark.range(20000).select("id", value.alias("department"))
    off = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        coded = categories.encode_categories(rows, fitted, ["department"], broadcast_bytes=0)
        sizes = [r["count"] for r in coded.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20000 and max(sizes) < 2 * sum(sizes) / 4
    code = {None: 0, "": 0, "d7": 8}.get(common, -1)
    assert coded.where(F.col("department") == code).count() >= 12400


def test_streams_are_coded_by_shuffle_too(spark, tmp_path):
    fitted = spark.createDataFrame([("department", f"d{i}", i + 1, i) for i in range(50)],
                                   "column_name string, value string, code int, postings long")
    rows = spark.range(200).select(F.concat(F.lit("d"), F.col("id").cast("string")).alias("department"))
    rows.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(rows.schema).parquet(str(tmp_path / "in"))
    coded = categories.encode_categories(stream, fitted, ["department"], broadcast_bytes=0)
    (coded.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "ck"))
     .start(str(tmp_path / "out")).awaitTermination())
    got = [r.department for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(got) == [-1] * 150 + list(range(1, 51))
