"""Hard negatives for contrastive training: rows of other labels that score nearly as high.

Every anchor is compared with every row by inner product, after scaling components to
integers, so scores are exact. Its positives are the best rows of its own label. For each
positive, the negatives are the best rows of other labels that score at least 80 percent
as high as it but no higher, since what beats a positive may be wrongly labelled.

Most rows need no inner product. A block of rows is cut into buckets of similar vector
length, and each bucket keeps a sorted list per coordinate of its vectors scaled to length one.
A score that an anchor still needs, divided by both lengths, bounds the angle between the
vectors, and with it each coordinate: if the anchor has the value cos(a) there, and the angle
is at most t, the row has a value between cos(a + t) and cos(a - t). The anchor's largest
coordinates are its focus. Their ranges are cut out of the sorted lists and intersected, and only
the rows in all of them are verified. If no range is narrow, the whole bucket is verified at once.

Blocks hold a bounded number of rows, and anchors stream past each block. So no task holds
all rows or all anchors, and each block returns only its best rows for each anchor.

Rows with a NULL id or label, a NULL vector, or a component that is NULL or not finite
take no part, nor do vectors longer than 2^28 after scaling, whose scores could exceed
64 bits. Of rows with the same id the smallest by label, then by vector, counts. Shorter
vectors are filled up with zeros. Ties go to the smaller id. Other columns are ignored, and
an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.llm.stored import stored

BLOCK_ROWS = 50_000
BUCKET_ROWS = 4096
ANCHORS_AT_ONCE = 256
FOCUS = 3
NARROW = 1 / 8
LONGEST = 2.0 ** 28
ANY = 1 << 60
FOUND = "anchor_id long, high long, vec_id long, score long"


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best entries of each group, best first, ties by id."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    starts = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - starts < k]


class Bucket:
    """Rows of similar vector length, with a sorted list of each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths.max())
        unit = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, self.order, axis=0)

    def scores(self, vectors: np.ndarray, longest: float, rows=slice(None)) -> np.ndarray:
        """Exact inner products; no partial sum exceeds the product of the lengths."""
        kind = np.float64 if longest * self.longest < 2.0 ** 53 else np.int64
        return vectors.astype(kind) @ self.vectors[rows].astype(kind).T

    def ranges(self, unit: np.ndarray, cosine: np.ndarray, focus: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor and focus coordinate, where its feasible rows lie in the sorted list."""
        own = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
        angle = np.arccos(np.clip(cosine, -1, 1))[:, None]
        low = np.cos(np.minimum(np.pi, own + angle)) - 1e-6
        high = np.cos(np.maximum(0, own - angle)) + 1e-6
        start, end = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for f in np.unique(focus):
            here, values = focus == f, self.lists[:, f]
            start[here] = np.searchsorted(values, low[here], "left")
            end[here] = np.searchsorted(values, high[here], "right")
        return start, end

    def candidates(self, vectors: np.ndarray, lengths: np.ndarray, least: np.ndarray
                   ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors, rows, scores) of all pairs that score at least ``least``, in parts."""
        asked = np.flatnonzero(least <= lengths * self.longest * (1 + 1e-9))
        if not len(asked):
            return
        unit = vectors[asked] / np.maximum(lengths[asked], 1)[:, None]
        # A bound of 0 or less says nothing about the angle, as rows may be short.
        cosine = np.where(least[asked] > 0, least[asked] / np.maximum(
            lengths[asked] * self.longest, 1), -1.0)
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        start, end = self.ranges(unit, cosine, focus)
        narrow = (end - start).min(axis=1) < NARROW * len(self.ids)
        whole = asked[~narrow]
        if len(whole):
            scores = self.scores(vectors[whole], lengths[whole].max())
            anchor, row = np.nonzero(scores >= least[whole, None])
            yield whole[anchor], row, scores[anchor, row]
        for i in np.flatnonzero(narrow):
            lists = sorted((self.order[s:e, f] for s, e, f in zip(start[i], end[i], focus[i])),
                           key=len)
            rows = lists[0]
            for other in lists[1:]:
                rows = np.intersect1d(rows, other, assume_unique=True)
            anchor = asked[i]
            scores = self.scores(vectors[anchor:anchor + 1], lengths[anchor], rows)[0]
            enough = scores >= least[anchor]
            yield np.full(enough.sum(), anchor), rows[enough], scores[enough]


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """A block's rows by falling vector length."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i:i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def best_rows(block: list[Bucket], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
              low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, ...]:
    """(anchor, band, row id, score) of the k best rows of each anchor and band of scores."""
    lengths, bands = np.sqrt((vectors ** 2).sum(axis=1)), low.shape[1]
    group = found = score = np.zeros(0, np.int64)
    needed = low.copy()
    for bucket in block:
        groups, founds, scores = [group], [found], [score]
        for anchor, row, value in bucket.candidates(vectors, lengths, needed.min(axis=1)):
            fits = ((bucket.labels[row] == labels[anchor]) == same) & (bucket.ids[row] != ids[anchor])
            anchor, row, value = anchor[fits], row[fits], value[fits].astype(np.int64)
            for band in range(bands):
                inside = (value >= needed[anchor, band]) & (value <= high[anchor, band])
                groups.append(anchor[inside] * bands + band)
                founds.append(bucket.ids[row[inside]])
                scores.append(value[inside])
        group, found, score = map(np.concatenate, (groups, founds, scores))
        best = leading(group, score, found, k)
        group, found, score = group[best], found[best], score[best]
        # An anchor that has k rows in a band needs no score below the last of them.
        last = np.flatnonzero(np.bincount(group, minlength=low.size) == k)
        ends = np.searchsorted(group, last, "right") - 1
        needed.flat[last] = score[ends]
    return group // bands, group % bands, found, score


def matrix(column: pa.Array, width: int, fill: float = 0) -> np.ndarray:
    """A column of arrays as rows of equal width."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(column), width), fill, values.dtype)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, scale: int, same: bool,
           k: int) -> DataFrame:
    """The k best rows for each anchor and band, from every block.

    ``anchors`` have the bands as arrays ``low`` and ``high``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block = [], None
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = np.floor(matrix(batch.column("embedding"), width).astype(float) * scale)
            if not asks.all():
                held.append((ids[~asks], labels[~asks], vectors[~asks]))
            if not held or not asks.any():
                continue
            if block is None:
                block = buckets(*map(np.concatenate, zip(*held)))
            own = batch.filter(pa.array(asks))
            most = max(1, int(own.column("low").value_lengths().to_numpy().max()))
            # A band that is filled in holds no score.
            low, high = matrix(own.column("low"), most, ANY), matrix(own.column("high"), most, -ANY)
            ids, labels, vectors = ids[asks], labels[asks], vectors[asks]
            for i in range(0, len(ids), ANCHORS_AT_ONCE):
                part = slice(i, i + ANCHORS_AT_ONCE)
                anchor, band, found, score = best_rows(
                    block, ids[part], labels[part], vectors[part], low[part], high[part], same, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[part][anchor], high[part][anchor, band], found, score)],
                    names=["anchor_id", "high", "vec_id", "score"])

    none = F.array().cast("array<bigint>")
    vector = ["vec_id", "label", "embedding"]
    held = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                       F.lit(False).alias("asks"), *vector, none.alias("low"), none.alias("high"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           F.lit(True).alias("asks"), *vector, "low", "high")
    return (held.unionByName(asked).repartitionById(blocks, "block").sortWithinPartitions("asks")
            .mapInArrow(run, FOUND))


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k best rows of each key over all blocks, numbered from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.
    """
    square = F.aggregate("embedding", F.lit(0.0),
                         lambda total, x: total + (x.cast("double") * scale) ** 2)
    # NULL and infinite sums fail the comparison, and so does NaN, the largest number.
    usable = vectors.where((square < LONGEST ** 2) & F.col("vec_id").isNotNull()
                           & F.col("label").isNotNull())
    rows = stored(usable.groupBy("vec_id").agg(F.min(F.struct(
        F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
        .select("vec_id", "row.*"), "vectors")
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    blocks = max(math.ceil(size.rows / BLOCK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    shape = (blocks, size.width or 0, scale)

    anchors = rows.where(is_anchor)
    everything = anchors.withColumns({"low": F.array(F.lit(-ANY)), "high": F.array(F.lit(ANY))})
    near = stored(ranked(search(rows, everything, *shape, same=True, k=positives),
                         ["anchor_id"], positives)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"),
                          F.col("score").alias("high")), "positives")
    # The least whole score that is enough percent of the positive's, without fractions.
    low = F.expr(f"({least_percent} * high + pmod(-{least_percent} * high, 100)) div 100")
    bands = (near.select("anchor_id", F.struct(low.alias("low"), "high").alias("band"))
             .where("band.low <= band.high").groupBy("anchor_id")
             .agg(F.collect_set("band").alias("bands")))
    banded = anchors.join(bands, F.col("vec_id") == F.col("anchor_id")).select(
        *rows.columns, F.col("bands.low").alias("low"), F.col("bands.high").alias("high"))
    hard = ranked(search(rows, banded, *shape, same=False, k=negatives),
                  ["anchor_id", "high"], negatives)
    return near.join(hard, ["anchor_id", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"))
