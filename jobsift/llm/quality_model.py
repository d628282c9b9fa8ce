"""A quality classifier that compares how well two dictionaries compress a text.

One zstandard dictionary is built from text labelled good and one from text labelled
bad. A text is cut into blocks of 4 KB, and each block is compressed with both. The
relative difference of the two total sizes says which kind it resembles.
Blocks keep long texts from serving as their own dictionary. A logistic curve,
fitted on labelled blocks that the dictionaries have not seen, turns the
difference into a probability. The curve also sees how far the text compresses at
all, as the difference says little about a text that only repeats itself.

The model is fitted on a bounded sample: up to ``SAMPLE_BLOCKS`` blocks of each
label, those with the lowest hash. Scoring covers every block of every document.

NULL and empty texts get the curve's value for no difference and no compression. If the
labels hold one kind only, or none, every text gets the smoothed share of good labels.
Labels other than 0 and 1 are left out. Repeated rows score alike, other columns are
ignored, and an empty table gives no rows.
"""

from __future__ import annotations

import math
import operator
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.llm.labelled import with_label

BLOCK = 4096
SAMPLE_BLOCKS = 2000
DICTIONARY_BYTES = 1 << 16
LEVEL = 3


def blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


def dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slopes: tuple[float, ...]
    offset: float

    def scorer(self):
        """A function from text to probability, with its compressors set up once."""
        if not self.slopes:
            return lambda text: 1 / (1 + math.exp(-self.offset))
        packers = [zstandard.ZstdCompressor(LEVEL, dict_data=self._prepared(d))
                   for d in (self.good, self.bad)]

        def score(text: str | None) -> float:
            signs = compare(blocks(text), *packers)
            logit = sum(map(operator.mul, self.slopes, signs)) + self.offset
            return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))
        return score

    @staticmethod
    def _prepared(data: bytes) -> zstandard.ZstdCompressionDict:
        prepared = zstandard.ZstdCompressionDict(data)
        prepared.precompute_compress(level=LEVEL)
        return prepared


def compare(parts: list[bytes], good, bad) -> tuple[float, float]:
    """(relative difference of the compressed sizes, log of the smaller one per byte of text)."""
    with_good = sum(len(good.compress(p)) for p in parts)
    with_bad = sum(len(bad.compress(p)) for p in parts)
    if not parts:
        return 0.0, 0.0
    return ((with_bad - with_good) / max(with_bad, with_good),
            math.log(min(with_bad, with_good) / sum(map(len, parts))))


def fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Slopes and offset of a logistic curve, with targets drawn in from 0 and 1."""
    n1, n0 = (y == 1).sum(), (y == 0).sum()
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    scale = np.where(x.std(0) > 0, x.std(0), 1.0)
    design = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        curve = design.T * (weight * p * (1 - p)) @ design + 1e-4 * np.eye(len(w))
        step = np.linalg.solve(curve, design.T @ (weight * (target - p)) - 1e-4 * w)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-9:
            break
    return tuple(map(float, w[:-1] / scale)), float(w[-1])


def sample_blocks(known: DataFrame) -> list:
    """Up to ``SAMPLE_BLOCKS`` rows (label, rank, half, part) of each label, by lowest rank.

    Ranks are spread evenly, so the number of blocks tells below which rank enough of
    them lie. Tasks return only these, and the driver never gets more than a few megabytes.
    """
    n_blocks = {r.label: r.n for r in known.groupBy("label").agg(
        F.sum(F.ceil(F.octet_length("text") / BLOCK)).alias("n")).collect()}
    highest = {label: 1.5 * SAMPLE_BLOCKS / max(1, n or 0) for label, n in n_blocks.items()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(batch.column(0).to_pylist(), batch.column(1),
                                           batch.column(2).to_pylist()):
                half = zlib.crc32(f"half {doc_id}".encode()) & 1
                for i, part in enumerate(blocks(text.as_py())):
                    rank = zlib.crc32(f"{doc_id} {i}".encode()) / 2**32
                    if rank < highest[label]:
                        rows.append({"label": label, "rank": rank / highest[label], "half": half,
                                     "part": part})
            yield pa.RecordBatch.from_pylist(rows, schema=SAMPLE)

    lowest = (known.select("doc_id", "text", "label")
              .mapInArrow(cut, "label int, rank double, half int, part binary")
              .orderBy("rank", "part").limit(4 * SAMPLE_BLOCKS).collect())
    return [r for label in (0, 1)
            for r in [r for r in lowest if r.label == label][:SAMPLE_BLOCKS]]


SAMPLE = pa.schema([("label", pa.int32()), ("rank", pa.float64()), ("half", pa.int32()),
                    ("part", pa.binary())])


def fit(docs: DataFrame, labels: DataFrame, training: Column) -> QualityModel:
    """Fit on the labelled documents for which ``training``, a condition on doc_id, holds."""
    usable = labels.where(F.col("quality").isin(0, 1) & training)
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    sample = sample_blocks(with_label(docs, usable, "quality").where("label IS NOT NULL"))
    seen = {label: [bytes(r.part) for r in sample if r.label == label and r.half]
            for label in (0, 1)}
    rest = [r for r in sample if not r.half]
    if not (seen[0] and seen[1] and {r.label for r in rest} == {0, 1}):
        return QualityModel(b"", b"", (), math.log((n1 + 1) / (n0 + 1)))
    model = QualityModel(dictionary(seen[1]), dictionary(seen[0]), (), 0.0)
    packers = [zstandard.ZstdCompressor(LEVEL, dict_data=model._prepared(d))
               for d in (model.good, model.bad)]
    x = np.array([compare([bytes(r.part)], *packers) for r in rest])
    y = np.array([r.label for r in rest])
    share = np.where(y == 1, n1 / (y == 1).sum(), n0 / (y == 0).sum())
    model.slopes, model.offset = fit_curve(x, y, share * len(y) / (n0 + n1))
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that each document's text is good."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = sent.value.scorer()
        for batch in batches:
            scores = pa.array([scorer(text.as_py()) for text in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
