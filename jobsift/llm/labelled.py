"""Joining documents with a table about some of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 4_000_000


def with_label(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, text, label): all documents, with NULL where there is no label.

    Labels are narrow, so up to a counted number of rows (some 64 MB) they are
    sent to the documents; beyond that, Spark shuffles both sides.
    """
    narrow = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
              .agg(F.max(label).cast("int").alias("label")))
    if labels.count() <= BROADCAST_ROWS:
        narrow = F.broadcast(narrow)
    return docs.select("doc_id", "text").join(narrow, "doc_id", "left")
