"""Token ids stored so that any single token can be read directly.

Ids are kept as directly addressable codes. Level 1 holds the lowest byte of
every id. A bitmap beside it has a 1 for each id that needs more bytes, and
those bytes follow on level 2 in the same order, and so on. To find a token's
byte on the next level, count the 1s before it; a directory with that count for
every 512 bits leaves at most one block of the bitmap to look at. Nothing else
has to be decoded, and the usual small ids take one byte.

A store is a folder with two Parquet tables. ``segments`` has the codes of up to
about a quarter of a million tokens per row, in document order; ``parts`` has the
number of tokens that come before each group of segments. Parquet keeps the range
of ``first`` for each row group, so a reader fetches only the segments it needs.

Documents are written in ascending doc_id order, each with one end id. A NULL or
empty text has the end id alone, NULL doc_ids come first, rows with equal doc_ids
stay separate, and other columns are ignored. An empty table gives a store of no
segments.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsift.llm.memory import releasing

RANK_BITS = 512
SEGMENT_TOKENS = 1 << 18
LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
SEGMENTS = (f"part int, first long, n_tokens long, doc_ids array<bigint>, "
            f"doc_tokens array<bigint>, levels {LEVELS}")
TOKENS = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Unicode white space, as the split pattern of byte-level vocabularies sees it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of directly addressable codes for unsigned 32-bit ids."""
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while len(rest) or not levels:
        longer = rest > 0xFF
        bits = np.packbits(longer, bitorder="little")
        blocks = np.add.reduceat(longer, np.arange(0, len(longer), RANK_BITS), dtype=np.uint32) \
            if len(longer) else np.zeros(0, np.uint32)
        ranks = np.cumsum(blocks, dtype=np.uint32) - blocks
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        rest = rest[longer] >> 8
    return levels


def token_at(levels: list, i: int) -> int:
    """Token ``i`` of a segment, read without decoding any other."""
    value, shift = 0, 0
    for level in levels:
        value |= level["chunks"][i] << shift
        if not level["more"][i >> 3] >> (i & 7) & 1:
            return value
        block = i // RANK_BITS
        start = block * RANK_BITS
        bits = int.from_bytes(level["more"][start // 8:i // 8 + 1], "little")
        before = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        i = before + (bits & ((1 << (i - start)) - 1)).bit_count()
        shift += 8
    raise ValueError("the code ends before its last level")


def unpack(levels: list) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(len(levels[0]["chunks"]), np.uint32)
    at = np.arange(len(ids))
    for k, level in enumerate(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8)
        ids[at] |= chunks.astype(np.uint32) << np.uint32(8 * k)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(at),
                             bitorder="little")
        at = at[more.astype(bool)]
    return ids


class KnownWords(dict):
    """The ids of words, and a list of those that were asked for and are missing."""

    def __init__(self):
        super().__init__()
        self.missing: list[str] = []

    def __missing__(self, word: str) -> bytes:
        self.missing.append(word)
        return b""


class Encoder:
    """Token ids of texts, as ``Tokenizer.encode`` gives them for whole texts.

    Byte-level vocabularies never join characters across a word's leading space.
    Each distinct word is therefore encoded once and remembered, which leaves a
    small share of the work. Other vocabularies encode whole texts, and so do texts that
    hold one of the vocabulary's special tokens. With ``special_as_text`` such strings are
    ordinary text.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False,
                 remember: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks share the cores already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = special_as_text
        spec = json.loads(tokenizer_json)
        special = [t["content"] for t in spec.get("added_tokens") or []
                   if not (special_as_text and t.get("special"))]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        before = spec.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not spec.get("normalizer")
                        and not spec.get("post_processor"))
        self.known = KnownWords()
        self.remember = remember
        self.newline = self._ids("\n")

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words together, one to a line, and cut the ids at line ends."""
        lines = [w for w in words if not w.isspace()]
        groups = [lines[i:i + 200] for i in range(0, len(lines), 200)]
        encoded = self.tokenizer.encode_batch_fast(["\n".join(g) + "\n" for g in groups],
                                                   add_special_tokens=False)
        for group, result in zip(groups, encoded):
            ids = np.array(result.ids, np.uint32)
            ends = np.flatnonzero(ids == self.newline[0])
            if len(self.newline) == 1 and len(ends) == len(group):
                data, start = ids.tobytes(), 0
                for word, end in zip(group, (4 * ends).tolist()):
                    self.known[word] = data[start:end]
                    start = end + 4
        for word in words:
            if word not in self.known:
                self.known[word] = self._ids(word).tobytes()

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from map(self._ids, texts)
            return
        texts, known = iter(texts), self.known
        while held := list(islice(texts, 64)):
            if len(known) > self.remember:
                known.clear()
            split = [None if self.special.search(text) else WORDS.findall(text) for text in held]
            found, missing = [], []
            for part in split:
                found.append(list(map(known.__getitem__, part or ())))
                missing.append(known.missing)
                known.missing = []
            if new := dict.fromkeys(chain.from_iterable(missing)):
                self._learn(list(new))
                for part, ids, words in zip(split, found, missing):
                    at = -1
                    for word in words:  # in the order of the text
                        at = part.index(word, at + 1)
                        ids[at] = known[word]
            for text, part, ids in zip(held, split, found):
                yield self._ids(text) if part is None else np.frombuffer(b"".join(ids), np.uint32)


_ENCODERS: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per worker process, kept between tasks for the words it knows."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                 keep_words: bool = True) -> None:
    """Encode all texts and write them as a token store in the new folder ``path``.

    ``keep_words`` lets workers remember known words from one task to the next. That is
    faster, but the words stay in memory, also during later jobs.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    @releasing
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        part = TaskContext.get().partitionId()
        first, held, parts, doc_ids, lengths = 0, 0, [], [], []

        def segment() -> pa.RecordBatch:
            row = {"part": part, "first": first, "n_tokens": held, "doc_ids": doc_ids,
                   "doc_tokens": lengths, "levels": pack(np.concatenate(parts))}
            return pa.RecordBatch.from_pylist([row], schema=SEGMENT_SCHEMA)

        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                parts += [ids, np.array([end_id], np.uint32)]
                doc_ids.append(doc_id)
                lengths.append(len(ids) + 1)
                held += len(ids) + 1
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    first, held, parts, doc_ids, lengths = first + held, 0, [], [], []
        if doc_ids:
            yield segment()
        if not keep_words:
            encoder.known.clear()

    rows = docs.select("doc_id", "text").orderBy("doc_id").mapInArrow(encode, SEGMENTS)
    rows.write.option("parquet.block.size", 8 << 20).parquet(f"{path}/segments")
    segments = docs.sparkSession.read.parquet(f"{path}/segments")
    totals = segments.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (totals.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
     .coalesce(1).write.parquet(f"{path}/parts"))


_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(_LEVEL))])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of tokens before each."""
    parts = spark.read.parquet(f"{path}/parts").select("part", "before")
    return (spark.read.parquet(f"{path}/segments").join(parts, "part")
            .withColumn("start", F.col("before") + F.col("first")))


def token(spark: SparkSession, path: str, position: int) -> int:
    """The token at a position of the whole store; one segment is fetched for it."""
    parts = spark.read.parquet(f"{path}/parts")
    part = parts.where(F.col("before") <= position).orderBy(F.desc("before"), F.desc("part")).first()
    inside = position - part.before
    row = (spark.read.parquet(f"{path}/segments")
           .where((F.col("part") == part.part) & (F.col("first") <= inside)
                  & (F.col("first") + F.col("n_tokens") > inside)).first())
    return token_at(row.levels, inside - row.first)


def document_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from the stored ids.

    ``start`` counts the tokens of all documents before it. The checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, levels = (batch.column(c)[row].as_py() for c in range(4))
                ids = unpack(levels).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(begins + start, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "levels")
            .mapInArrow(read, TOKENS))
