"""Scalar column expressions for posting text, salaries, flags and folds.

Everything here builds a Catalyst expression from built-in functions, so it
stays inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return,
# form feed, vertical tab, no-break space and ideographic space.
WORD_SEPARATORS = " \t\n\r\f\x0b\u00a0\u3000"

# What separates terms: anything but Unicode letters, numbers and underscores.
TERM_SEPARATORS = r"[^\p{L}\p{N}_]+"

# A plain salary range: optional spaces, 1-18 digits, optionally a hyphen and
# a second number of 1-18 digits, spaces allowed around both, nothing else.
SALARY_PATTERN = r"^ *([0-9]{1,18}) *(?:- *([0-9]{1,18}) *)?\z"

# Unicode White_Space characters, for telling blank text from content.
BLANK_PATTERN = (
    r"^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z"
)

# Unicode White_Space at either end of a text.
EDGE_SPACE_PATTERN = (
    r"^[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
    r"\x{205F}\x{3000}]+|[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z"
)

# A flag or id field in a CSV export: optional minus and 1-9 digits.
SMALL_INT_PATTERN = r"^-?[0-9]{1,9}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(c) -> Column:
    """Number of words; NULL and empty text count 0.

    Splitting at a single character takes far less time than matching each word.
    """
    space, *others = WORD_SEPARATORS
    text = _col(c)
    for other in others:
        text = F.replace(text, F.lit(other), F.lit(space))
    words = F.array_remove(F.split(text, space), "")
    return F.when(_col(c).isNull(), 0).otherwise(F.size(words)).cast("long")


def terms(c) -> Column:
    """Lower-cased terms of a text, in order; NULL text gives an empty array.

    A term is a run of two or more letters, numbers or underscores.
    """
    return F.coalesce(
        F.filter(F.split(F.lower(_col(c)), TERM_SEPARATORS), lambda run: F.length(run) > 1),
        F.array().cast("array<string>"),
    )


def salary_parses(c) -> Column:
    """True when the text is a plain salary range; NULL for NULL."""
    return _col(c).rlike(SALARY_PATTERN)


def salary_bounds(c) -> tuple[Column, Column]:
    """Start and end bound of a plain salary range, else two NULLs."""
    text = _col(c)
    ok = salary_parses(text)
    start = F.when(ok, F.regexp_extract(text, SALARY_PATTERN, 1).cast("long"))
    end_text = F.regexp_extract(text, SALARY_PATTERN, 2)
    end = F.when(ok & (end_text != ""), end_text.cast("long"))
    return start, end


def clean_flag(c) -> Column:
    """A 0/1 flag as stored, -1 for NULL or any other value."""
    flag = _col(c)
    return F.when(flag.isin(0, 1), flag).otherwise(F.lit(-1)).cast("int")


def is_blank(c) -> Column:
    """Non-empty text made only of white space."""
    return _col(c).rlike(BLANK_PATTERN)


def trim_space(c) -> Column:
    """Text without Unicode white space at either end."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def is_missing_text(c) -> Column:
    """NULL, empty or only white space."""
    text = _col(c)
    return text.isNull() | (text == "") | is_blank(text)


def fold_of(description, job_id, k: int = 5) -> Column:
    """Stable fold: the first 8 hex digits of MD5(description) mod k.

    Postings without a description hash their id in decimal instead, so the
    fold never depends on other rows, partitioning or the run.
    """
    key = F.coalesce(F.nullif(_col(description), F.lit("")), _col(job_id).cast("string"))
    prefix = F.substring(F.md5(key), 1, 8)
    return F.pmod(F.conv(prefix, 16, 10).cast("long"), F.lit(k)).cast("int")


def sample_mask(key, fraction: float, seed: int) -> Column:
    """Keep a row with probability ``fraction``, decided by a hash of its key.

    The decision depends only on the key and the seed, so a recomputed task
    keeps the same rows, and repeated deliveries of a posting stay together.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(_col(key), F.lit(seed)), F.lit(buckets))
    return h < F.lit(int(fraction * buckets))


def utc_date(c) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(86400)).cast("int"))
