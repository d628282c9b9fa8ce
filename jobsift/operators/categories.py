"""Category dictionaries: fit integer codes on reviewed postings, apply them.

A dictionary maps each non-empty value of a category column, compared
exactly, to a code 1, 2, ... in ascending binary (UTF-8 byte) order. Coding
a posting gives 0 for NULL or '', the code for a known value and -1 for a
value the dictionary has never seen.

Fitting never puts a whole column into one task. The distinct values are
range-partitioned and sorted, each partition numbers its own rows, and a
small table of per-partition offsets (one row per partition and column)
turns local numbers into global codes.

Applying chooses per column: a dictionary whose size is checked to be small
is broadcast; a large one is joined by shuffle, with the batch's own frequent values
salted so a value held by a third of all postings is spread over many tasks. A sketch
finds them, whether the dictionary has seen them or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.schema import CATEGORY_COLUMNS, LABEL_SOURCE
from jobsift.session import work_root
from jobsift.sources.postings import distinct_postings

DICTIONARY_COLUMNS = ["column_name", "value", "code", "postings"]

# Dictionaries up to this many bytes of values are broadcast when applied.
BROADCAST_BYTES = 64 * 1024 * 1024
# At most this many frequent values of a column are salted. The sketch tracks ten times as
# many, so it finds every value with more than a thousandth of the rows.
HOT_VALUES = 1000
# Number of salt buckets a hot value is spread over.
SALT_BUCKETS = 32


def category_values(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(job_id, column_name, value) for every category column of every row."""
    return df.select("job_id", *cols).unpivot(
        ids=["job_id"], values=list(cols), variableColumnName="column_name",
        valueColumnName="value")


def training_postings(postings: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct reviewed postings: the rows dictionaries are fitted on."""
    return distinct_postings(postings, list(cols) + [LABEL_SOURCE],
                             F.col(LABEL_SOURCE).isNotNull())


def number_sorted(values: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Number distinct ``order`` values 1, 2, ... within each ``group``.

    A distributed dense numbering: range-partition and sort, take each row's
    position inside its partition, then add the number of rows of the same
    group in earlier partitions. The offsets table has one row per partition
    and group, so it is small at any data size.
    """
    work_root(values.sparkSession)
    # Checkpointed so the offsets and the rows they apply to come from one
    # materialised partitioning, never from two samplings of range bounds.
    ordered = (values.repartitionByRange(group, order)
               .sortWithinPartitions(group, order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint())
    spans = ordered.groupBy(group, "_pid").agg(F.min("_pos").alias("_first"),
                                               F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select(group, "_pid", "_first", "_offset")),
                            [group, "_pid"])
    code = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return numbered.withColumn(out, code.cast("int")).drop("_pid", "_pos", "_first", "_offset")


def fit_dictionaries(postings: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Codes of every non-empty training value: column_name, value, code, postings.

    ``postings`` counts the training rows holding the value.
    """
    train = training_postings(postings, cols)
    counted = (category_values(train, cols)
               .where(F.col("value").isNotNull() & (F.col("value") != ""))
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("postings")))
    return number_sorted(counted, "column_name", "value", "code").select(*DICTIONARY_COLUMNS)


def save_dictionaries(dictionaries: DataFrame, path: str) -> DataFrame:
    """Write the dictionaries to a new folder and read them back, cutting the lineage."""
    dictionaries.write.mode("errorifexists").parquet(path)
    return dictionaries.sparkSession.read.parquet(path)


def load_dictionaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def dictionary_stats(dictionaries: DataFrame) -> dict[str, tuple[int, int, int]]:
    """Per column: entries, bytes of values, training rows. One row per column."""
    rows = (dictionaries.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum(F.octet_length("value") + 16).alias("bytes"),
                 F.sum("postings").alias("rows"))
            .collect())
    return {r["column_name"]: (r["entries"], r["bytes"] or 0, r["rows"] or 0) for r in rows}


def _code_expr(value, code):
    return (F.when(value.isNull() | (value == ""), F.lit(0))
            .when(code.isNull(), F.lit(-1)).otherwise(code).cast("int"))


def encode_categories(df: DataFrame, dictionaries: DataFrame,
                      cols: list[str] = CATEGORY_COLUMNS,
                      broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Replace each category column of ``df`` by its integer code.

    Other columns pass through. Dictionaries are broadcast, smallest first, as
    long as all of them together stay within ``broadcast_bytes``; the others are
    joined by shuffle with salted frequent values.
    """
    stats = dictionary_stats(dictionaries)
    sent, room = set(), broadcast_bytes
    for c in sorted(cols, key=lambda c: stats.get(c, (0, 0, 0))[1]):
        room -= stats.get(c, (0, 0, 0))[1]
        if room >= 0:
            sent.add(c)
    out = df
    shuffled = [c for c in cols if c not in sent]
    if df.isStreaming:  # its values can't be counted before it runs
        hot = {c: frequent_in_training(dictionaries, c) for c in shuffled}
    else:
        hot = frequent_values(df, shuffled) if shuffled else {}
    for c in cols:
        entry = (dictionaries.where(F.col("column_name") == c)
                 .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}")))
        if c in sent:
            joined = out.join(F.broadcast(entry), F.col(c) == F.col(f"_v_{c}"), "left")
        else:
            joined = _salted_lookup(out, entry, c, hot[c])
        out = joined.withColumn(c, _code_expr(F.col(c), F.col(f"_c_{c}"))).drop(
            f"_v_{c}", f"_c_{c}")
    return out


def frequent_values(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """The most frequent values of each column, by one pass with a sketch per column."""
    top = df.agg(*[F.expr(f"approx_top_k(`{c}`, {HOT_VALUES}, {10 * HOT_VALUES})").alias(c)
                   for c in cols]).first()
    return {c: [entry["item"] for entry in top[c] or [] if entry["item"]] for c in cols}


def frequent_in_training(dictionaries: DataFrame, c: str) -> list[str]:
    """The values of a column that most training rows hold."""
    known = dictionaries.where(F.col("column_name") == c)
    return [r.value for r in known.orderBy(F.desc("postings")).limit(HOT_VALUES).collect()]


def _salted_lookup(df: DataFrame, entry: DataFrame, c: str, frequent: list[str]) -> DataFrame:
    """Shuffle join on value, spreading frequent values over SALT_BUCKETS tasks.

    The dictionary rows of frequent values are copied once per salt bucket, and rows holding
    them pick a bucket by a hash of the row. Missing and empty values match nothing, so they
    are spread over all tasks.
    """
    spark = df.sparkSession
    hot = F.broadcast(spark.createDataFrame([(v,) for v in frequent], f"`_h_{c}` string"))
    is_hot = F.col(f"_h_{c}").isNotNull()
    salts = F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))
    salted_entry = (entry.join(hot, F.col(f"_v_{c}") == F.col(f"_h_{c}"), "left")
                    .withColumn(f"_s_{c}", F.explode(F.when(is_hot, salts).otherwise(
                        F.array(F.lit(0))))).drop(f"_h_{c}"))
    tagged = (df.join(hot, F.col(c) == F.col(f"_h_{c}"), "left")
              .withColumn("_missing", F.coalesce(F.col(c), F.lit("")) == "")
              .withColumn("_row", F.xxhash64(*df.columns))
              .withColumn("_salt", F.when(is_hot, F.pmod("_row", F.lit(SALT_BUCKETS)))
                          .otherwise(F.lit(0)).cast("int"))
              # A key that is never NULL keeps missing values out of one task.
              .withColumn("_key", F.when(F.col("_missing"), F.concat(F.lit("m"), "_row"))
                          .otherwise(F.concat(F.lit("v"), c)))
              .drop(f"_h_{c}", "_missing", "_row"))
    return (tagged.join(salted_entry,
                        (F.col("_key") == F.concat(F.lit("v"), f"_v_{c}"))
                        & (F.col("_salt") == F.col(f"_s_{c}")), "left")
            .drop("_salt", "_key", f"_s_{c}"))


def category_encode(postings: DataFrame, dictionaries: DataFrame,
                    cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per distinct posting with the eight category codes."""
    return encode_categories(distinct_postings(postings, cols), dictionaries, cols).select(
        "job_id", *cols)
