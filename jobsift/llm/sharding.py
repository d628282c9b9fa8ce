"""Sharding by the longest-processing-time rule.

Groups that must stay together are sorted by size, largest first, and each goes
to the least-loaded shard, which a heap yields. The heap needs every group at
hand, so groups are first brought down to a bounded number of items. A group
larger than a small fraction of a shard is an item of its own, and by that
definition there can only be so many. The others are pooled by their hash into
a fixed number of bundles, each again a tiny fraction of a shard.

Equal texts form a group; NULL counts as the empty text. A document's size is its
text's UTF-8 bytes plus a fixed cost per row. A group larger than a fair share has
a shard for itself, and the rest is spread evenly over the others. Documents with
equal doc_ids stay separate, other columns are ignored, and an empty table gives
no rows.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.running import BUCKET_ROWS, hash_fraction, running_total
from jobsift.llm.stored import stored

ROW_BYTES = 16
ITEMS_PER_SHARD = 2000


def least_loaded(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each (item, size), by the longest-processing-time rule."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        placed[item] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): the shard of each document and its place there."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    bundles = shards * ITEMS_PER_SHARD
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group")), "shard-sizes")
    totals = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).first()
    large = F.col("size") > (totals.bytes or 0) / bundles
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "shard-groups")
    bundle = F.pmod("group", F.lit(bundles))
    items = groups.groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(bundle)
                           .alias("item")).agg(F.sum("size").alias("size")).collect()
    placed = least_loaded([((r.large, r.item), r.size) for r in items], shards)
    lookup = spark.createDataFrame([(*item, shard) for item, shard in placed.items()],
                                   "large boolean, item long, shard int")
    # Both tables have at most ``bundles`` rows.
    alone = lookup.where("large").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    pooled = lookup.where("NOT large").select(F.col("item").alias("bundle"), "shard")
    placed_rows = (rows.withColumn("bundle", bundle).join(F.broadcast(alone), "group", "left")
                   .join(F.broadcast(pooled), "bundle", "left")
                   .select("doc_id", "size", "text_crc32",
                           F.coalesce("own", "shard").alias("shard"),
                           hash_fraction("doc_id").alias("place")))
    buckets = math.ceil(totals.n / shards / BUCKET_ROWS) + 1
    numbered = running_total(placed_rows, ["shard"], F.floor(F.col("place") * buckets),
                             ["place", "doc_id", "text_crc32"], F.lit(1), "slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard",
                           (F.col("slot") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write the documents to one folder per shard, ``shard=N``, under a new folder.

    Rows find their shard by doc_id and text, so repeated rows are all written once each.
    """
    placed = (shard_documents(docs, shards).dropDuplicates(["doc_id", "text_crc32"])
              .select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), "shard"))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (crc == F.col("_crc"))
    docs.join(placed, same).drop("_id", "_crc").write.partitionBy("shard").parquet(path)
