"""Fixed schemas, column groups and the feature order shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 posting columns, in the order postings tables and CSV exports use.
POSTING_COLUMNS = [
    "title", "location", "department", "salary_range", "company_profile",
    "description", "requirements", "benefits", "telecommuting",
    "has_company_logo", "has_questions", "employment_type",
    "required_experience", "required_education", "industry", "function",
]

# Free text and category columns (every string posting column).
TEXT_COLUMNS = [
    "title", "location", "department", "salary_range", "company_profile",
    "description", "requirements", "benefits", "employment_type",
    "required_experience", "required_education", "industry", "function",
]

# The three 0/1 flags, in feature order.
FLAG_COLUMNS = ["has_company_logo", "has_questions", "telecommuting"]

# The eight category columns, in feature order.
CATEGORY_COLUMNS = [
    "location", "industry", "title", "department", "function",
    "required_experience", "required_education", "employment_type",
]

# Text fields whose word counts are features, in feature order.
WORD_COUNT_FIELDS = ["description", "requirements", "company_profile", "benefits", "title"]

# Long text fields with a TF-IDF block, in feature order, with block widths.
TFIDF_WIDTHS = {"description": 48, "company_profile": 24, "requirements": 20, "benefits": 12}
TFIDF_FIELDS = list(TFIDF_WIDTHS)

LABEL_SOURCE = "fraudulent"


def word_count_name(field: str) -> str:
    return f"{field}_wordsLen"


def tfidf_name(field: str, slot: int) -> str:
    return f"{field}_tfidf{slot}"


# The 122 model features, in the order the classifier sees them.
FEATURE_NAMES = (
    CATEGORY_COLUMNS
    + [word_count_name(f) for f in WORD_COUNT_FIELDS]
    + ["salary_range_start", "salary_range_end"]
    + FLAG_COLUMNS
    + [tfidf_name(f, i) for f, w in TFIDF_WIDTHS.items() for i in range(w)]
)

# Feature families and the positions they cover, for importance summaries.
FEATURE_FAMILIES = [
    ("category", 0, 8),
    ("word_count", 8, 13),
    ("salary", 13, 15),
    ("flag", 15, 18),
    ("description_tfidf", 18, 66),
    ("company_profile_tfidf", 66, 90),
    ("requirements_tfidf", 90, 110),
    ("benefits_tfidf", 110, 122),
]

_INT_COLUMNS = set(FLAG_COLUMNS)


def _posting_fields() -> list[T.StructField]:
    return [
        T.StructField(c, T.IntegerType() if c in _INT_COLUMNS else T.StringType(), True)
        for c in POSTING_COLUMNS
    ]


# Raw postings as delivered: id, the 16 posting columns, the fraud flag.
RAW_POSTINGS_SCHEMA = T.StructType(
    [T.StructField("job_id", T.LongType(), True)]
    + _posting_fields()
    + [T.StructField(LABEL_SOURCE, T.IntegerType(), True)]
)

# Feed messages about new, edited and withdrawn postings.
ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType(), True),
        T.StructField("job_id", T.LongType(), True),
        T.StructField("revision", T.IntegerType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + _posting_fields()
)

# Raw lines of CSV export files, one CSV record per row.
RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("record", T.StringType(), True),
    ]
)

# The header line of a postings CSV export.
EXPORT_HEADER = ",".join(["job_id"] + POSTING_COLUMNS + [LABEL_SOURCE])
