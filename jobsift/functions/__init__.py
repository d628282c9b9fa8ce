"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from jobsift.functions.text import (
    clean_flag, fold_of, is_blank, is_missing_text, salary_bounds, salary_parses,
    sample_mask, terms, trim_space, utc_date, word_count,
)

__all__ = [
    "clean_flag", "fold_of", "is_blank", "is_missing_text", "salary_bounds",
    "salary_parses", "sample_mask", "terms", "trim_space", "utc_date", "word_count",
]
