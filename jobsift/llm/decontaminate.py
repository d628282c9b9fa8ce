"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks if enough of its words lie in a document, in runs of five or
more, whatever the order of the runs. Seeds come first: five-word windows that a
document shares with an item. Only words under a seed can belong to a run, so the
document is cut down to these before tiling. Tiling then looks for common runs of a
given length by rolling hashes over the words not yet used, marks the longest runs
first, and goes on with shorter ones until none of five words is left. The share of
the item's words that are marked is its coverage.

Words are runs of letters and digits in lower case, so punctuation and line breaks
don't hide a leak. Benchmarks are sent to the documents in blocks of a fixed size,
each released before the next, so a larger benchmark takes more passes over the corpus,
not more memory.

NULL texts have no words. Items of fewer than five words can't be told from chance and
never match. Repeated items and documents are compared like any other. Empty tables give
no leaks, and other columns are ignored or passed through.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.llm.memory import releasing
from jobsift.llm.stored import stored

SEED = 5
MIN_COVERAGE = 0.8
BLOCK_CHARS = 16 << 20
CLEAN_ROWS = 500
WORD = re.compile(r"\w+")
BASE, MODULUS = 1_000_003, (1 << 61) - 1
LEAKS = ("doc_id long, item_id long, tiles long, covered_words long, item_words long, "
         "coverage double")


def free_windows(words: list[int], length: int) -> Iterator[tuple[int, int]]:
    """(start, rolling hash) of each window without marked or foreign words (negative)."""
    top, value, run = pow(BASE, length, MODULUS), 0, 0
    for i, word in enumerate(words):
        if word < 0:
            value = run = 0
            continue
        value, run = (value * BASE + word + 1) % MODULUS, run + 1
        if run > length:
            value = (value - (words[i - length] + 1) * top) % MODULUS
        if run >= length:
            yield i - length + 1, value


def common_run(item: list[int], i: int, text: list[int], j: int) -> int:
    """How many words are the same from these two places on."""
    k, step = 0, 32
    while step:
        part = item[i + k:i + k + step]
        if len(part) == step and part == text[j + k:j + k + step]:
            k += step
        else:
            step //= 2
    return k


def tile(item: list[int], text: list[int], least: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiles (start in item, start in text, length); negative words never match."""
    item, text, tiles = list(item), list(text), []
    length = max(least, min(len(item), 4 * least))
    while True:
        # By window, then by the word before it: a run is measured from its first word only.
        starts: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, value in free_windows(item, length):
            starts[value][item[i - 1] if i else -1].append(i)
        runs = []
        for j, value in free_windows(text, length):
            before = text[j - 1] if j else -1
            for word, places in starts.get(value, {}).items():
                if word < 0 or word != before:
                    runs += [(-common_run(item, i, text, j), i, j) for i in places]
        runs = sorted(run for run in runs if -run[0] >= length)
        if runs and -runs[0][0] > 2 * length:
            length = -runs[0][0]  # much longer runs exist: mark these first
            continue
        for k, i, j in runs:
            k = -k
            if min(item[i:i + k]) >= 0 and min(text[j:j + k]) >= 0:
                item[i:i + k], text[j:j + k] = [-2] * k, [-3] * k
                tiles.append((i, j, k))
        if runs:
            continue  # what is left of runs that overlapped a tile may be long enough
        if length == least:
            return tiles
        length = max(least, length // 2)


class Benchmark:
    """A block of items, with the five-word windows that lead to them."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids: dict[str, int] = {}
        self.items: list[tuple[int, list[int]]] = []
        self.seeds: dict[tuple, list[int]] = defaultdict(list)
        for item_id, text in items:
            words = [self.ids.setdefault(w, len(self.ids)) for w in WORD.findall(text.lower())]
            for window in set(zip(*(words[k:] for k in range(SEED)))):
                self.seeds[window].append(len(self.items))
            self.items.append((item_id, words))

    def leaks(self, text: str | None, min_coverage: float) -> Iterator[tuple]:
        """(item_id, tiles, covered words, item words, coverage) of each item in a text."""
        get = self.ids.get
        words = [get(w, -1) for w in WORD.findall((text or "").lower())]
        hits: dict[int, list[int]] = defaultdict(list)
        for at, window in enumerate(zip(*(words[k:] for k in range(SEED)))):
            for item in self.seeds.get(window, ()):
                hits[item].append(at)
        for item, starts in hits.items():
            item_id, own = self.items[item]
            under, end = [], -1
            for at in starts:
                if at > end:
                    under.append(-1)
                under += words[max(at, end):at + SEED]
                end = at + SEED
            present = set(under)
            if sum(w in present for w in own) < min_coverage * len(own):
                continue  # even all of these words together could not cover the item
            tiles = tile(own, under)
            covered = sum(t[2] for t in tiles)
            if covered >= min_coverage * len(own):
                yield item_id, len(tiles), covered, len(own), covered / len(own)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items in blocks of bounded size, one at a time."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield Benchmark(block)
            block, size = [], 0
    if block:
        yield Benchmark(block)


def find_leaks(docs: DataFrame, benchmark: DataFrame,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and item that it holds."""
    spark = docs.sparkSession
    names = [c.split()[0] for c in LEAKS.split(", ")]
    found, part, sent = spark.createDataFrame([], LEAKS), None, None
    for block in benchmark_blocks(benchmark):
        if part is not None:
            found = found.unionByName(stored(part, "leaks"))
            sent.destroy()
        sent = spark.sparkContext.broadcast(block)

        @releasing
        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *leak)
                        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for leak in sent.value.leaks(text.as_py(), min_coverage)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

        part = docs.select("doc_id", "text").mapInArrow(search, LEAKS)
    return found if part is None else found.unionByName(part)


def drop_leaks(docs: DataFrame, benchmark: DataFrame,
               min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    at, sent = docs.columns.index("text"), None
    for block in benchmark_blocks(benchmark):
        if sent is not None:
            docs = stored(docs, "without-leaks")
            sent.destroy()
        sent = docs.sparkSession.sparkContext.broadcast(block)

        @releasing
        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, CLEAN_ROWS):  # so that no second whole batch is held
                    part = batch.slice(start, CLEAN_ROWS)
                    keep = [next(sent.value.leaks(text.as_py(), min_coverage), None) is None
                            for text in part.column(at)]
                    yield part.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
