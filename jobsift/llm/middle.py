"""Fill-in-the-middle training texts, cut at word boundaries.

A text is cut into prefix, middle and suffix, and its middle is moved to the end, so a
model learns to fill gaps. Cuts fall between tokens: a run of the letters A to Z in
either case is one token, and any other character is one. So no word is torn.

Each character gets a class: inside a word, first of a word, or other. A wavelet matrix
over the classes counts how many characters of a class lie before a position, from one
bit vector per level. The tokens before a position are the first letters and other
characters there, so bisection on these counts finds where a token begins, without
a list of all tokens.

The draws depend only on the seed and the doc_id. A text stays plain if it is empty, if it
already holds a marker, or by chance, so ``restored`` always gives the text back exactly.

A NULL text is taken as empty, and a NULL doc_id as an empty one. Repeated rows are cut
alike. Other columns are passed through, but a column named like an added one is replaced.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKERS = ("<P>", "<S>", "<M>")
INSIDE, FIRST, OTHER = 0, 1, 2
ADDED = "n long, form string, prefix_chars long, middle_chars long, output string"


class WaveletMatrix:
    """Counts of each symbol before any position, for symbols of a few bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((level, words.tolist(), before.tolist(),
                                len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, end: int) -> int:
        """How often the symbol occurs before position ``end``."""
        start = 0
        for level, words, before, zeros in self.levels:
            ones = [before[p >> 6] + (words[p >> 6] & (1 << (p & 63)) - 1).bit_count()
                    for p in (start, end)]
            if symbol >> level & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return end - start


def character_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    inside = letter.copy()
    inside[1:] &= letter[:-1]
    inside[:1] = False
    return np.where(inside, INSIDE, np.where(letter, FIRST, OTHER)).astype(np.uint8)


def cut(text: str, key: str, rate: int, suffix_first: int, markers: tuple[str, str, str]) -> tuple:
    """(tokens, form, prefix length, middle length, output) of one text."""
    classes = WaveletMatrix(character_classes(text), 2)

    def tokens(end: int) -> int:
        return classes.rank(FIRST, end) + classes.rank(OTHER, end)

    n = tokens(len(text))
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in markers) or form % 100 >= rate:
        return n, "plain", None, None, text
    # The k-th token begins at the first character that makes the count exceed k.
    start, end = (bisect_left(range(len(text)), k + 1, key=lambda p: tokens(p + 1))
                  for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    to_prefix, to_suffix, to_middle = markers
    if order % 100 < suffix_first:
        output = f"{to_suffix}{suffix}{to_prefix}{prefix}{to_middle}{middle}"
        return n, "spm", start, end - start, output
    output = f"{to_prefix}{prefix}{to_suffix}{suffix}{to_middle}{middle}"
    return n, "psm", start, end - start, output


def fill_in_middle(docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: int = 1,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add the reordered text (``output``), its form and where it was cut.

    ``rate`` percent of the texts are cut, and of these ``suffix_first`` percent begin with
    the suffix (form spm), the others with the prefix (psm). A marker's first character must
    occur in it only once.
    """
    fields = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    @F.arrow_udf(ADDED)
    def made(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [cut(text.as_py() or "", f"{seed}:{doc_id.as_py() or ''}", rate, suffix_first,
                    markers) for doc_id, text in zip(ids, texts)]
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], f.type) for i, f in enumerate(fields)],
            fields=list(fields))

    added = [f.name for f in fields]
    both = docs.select(F.struct("*").alias("given"),
                       made(F.col("doc_id").cast("string"), "text").alias("made"))
    return both.select(*[F.col("given").getField(c).alias(c) for c in docs.columns
                         if c not in added], *[F.col("made").getField(c).alias(c) for c in added])


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join(map(re.escape, markers)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
