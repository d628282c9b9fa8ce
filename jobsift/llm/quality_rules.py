"""Quality rules: plain limits, then a likelihood ratio against trusted text.

The trusted documents and the whole corpus each give a multinomial over hashed
n-grams. A document's score is the mean log ratio of the two over all its n-grams,
so long and short texts compare. Text that looks like the trusted part of the
corpus scores about zero or more, and text whose n-grams hardly occur there scores
far below. Every document is kept or rejected by fixed thresholds, never by chance.

N-grams are four bytes long. Unlike n-grams of words they also tell new words from
noise, and both models have a fixed size, whatever the corpus.

A NULL text counts as empty. Empty and very short texts fail the plain limits.
Without trusted documents only the plain limits decide. Repeated rows are scored
alike, other columns are ignored or passed through, and an empty table stays empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.labelled import with_label
from jobsift.llm.memory import releasing

BUCKET_BITS = 18
MIN_WORDS = 50
MIN_SCORE = -0.75
BLANK = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, base_failed boolean, kept boolean, score double")


def repeated_words(words: list) -> int:
    """Words in three-word windows that occur twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text."""
    words = text.encode().split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return (len(words), len(text) - sum(map(text.count, BLANK)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def ngram_buckets(text: str) -> np.ndarray:
    """The bucket of each four-byte n-gram of a text; shorter texts have none."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    if len(data) < 4:
        return np.zeros(0, np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def fit_ratio(docs: DataFrame, labels: DataFrame) -> np.ndarray | None:
    """Per bucket the log ratio of trusted to raw probability; None without trusted text."""
    size = 1 << BUCKET_BITS

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, size), np.int64)
        for batch in batches:
            for text, label in zip(batch.column(1), batch.column(2).to_pylist()):
                found = np.bincount(ngram_buckets(text.as_py() or ""), minlength=size)
                totals[0] += found
                if label == 1:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[:, used])],
                                         names=["bucket", "raw", "trusted"])

    counts = (with_label(docs, labels, "quality")
              .mapInArrow(count, "bucket long, raw long, trusted long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
              .toPandas())  # one row per bucket at most
    raw, trusted = np.ones(size), np.ones(size)
    raw[counts.bucket] += counts.raw
    trusted[counts.bucket] += counts.trusted
    if trusted.sum() == size:
        return None
    return (np.log(trusted / trusted.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def judge(text: str, ratio: np.ndarray | None) -> tuple:
    """The counts of a text, whether it fails the plain limits, whether it is kept, its score."""
    counts = text_counts(text)
    failed = counts[0] < MIN_WORDS or 100 * counts[4] > 50 * counts[0]
    buckets = ngram_buckets(text)
    score = float(ratio[buckets].mean()) if ratio is not None and len(buckets) else 0.0
    return *counts, failed, not failed and score >= MIN_SCORE, score


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts, verdict and score of every document."""
    ratio = docs.sparkSession.sparkContext.broadcast(fit_ratio(docs, labels))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(text.as_py() or "", ratio.value) for text in batch.column(1)]
            columns = [batch.column(0), *(pa.array(c) for c in zip(*rows))]
            if rows:
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in
                                                                 REPORT.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(report, REPORT)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    ratio = docs.sparkSession.sparkContext.broadcast(fit_ratio(docs, labels))
    at = docs.columns.index("text")

    @releasing
    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(text.as_py() or "", ratio.value)[6] for text in batch.column(at)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)
