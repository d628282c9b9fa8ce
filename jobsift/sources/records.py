"""Intake of raw CSV export records into typed postings, with quarantine.

Each input row is one CSV record (it may span lines inside quotes). A
record is parsed inside its row with regular expressions, so intake is a
pure map over the records: splittable, shuffle-free and independent of
how records are spread over files. The grammar is: fields separated by
commas; a field is either enclosed in double quotes (a doubled quote inside
is one quote, commas and line breaks are data) or plain text without commas
that does not start with a quote. Possessive quantifiers keep matching
linear on very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.schema import EXPORT_HEADER, FLAG_COLUMNS, LABEL_SOURCE, POSTING_COLUMNS

EXPORT_COLUMNS = ["job_id"] + POSTING_COLUMNS + [LABEL_SOURCE]

_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
RECORD_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Applied to the record with a comma before it, so that an empty first field counts.
FIELD_PATTERN = rf',({_QUOTED}|[^,]*+)'

ID_PATTERN = r"^[0-9]{1,18}\z"
FLAG_PATTERN = r"^-?[0-9]{1,9}\z"

REASONS = ["blank", "quoting", "field_count", "job_id", "flag", "label"]


def _unquote(field):
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.nullif(value, F.lit(""))


def parse_records(records: DataFrame) -> DataFrame:
    """file_name, line_no, reason (NULL when valid) and the 18 parsed fields.

    Header records (the 18 column names joined by commas) are dropped. The
    reason is the first failing check, in the order of ``REASONS``. A NULL
    record is blank.
    """
    body = (records.withColumn("record", F.coalesce("record", F.lit("")))
            .where(F.col("record") != F.lit(EXPORT_HEADER)))
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(FIELD_PATTERN), 1)
    parsed = body.select("file_name", "line_no", "record",
                         F.when(F.col("record").rlike(RECORD_PATTERN), fields).alias("fields"))
    vals = [_unquote(F.get(F.col("fields"), i)).alias(c) for i, c in enumerate(EXPORT_COLUMNS)]
    typed = parsed.select("file_name", "line_no", "record", "fields", *vals)
    flag_ok = [F.col(c).isNull() | F.col(c).rlike(FLAG_PATTERN) for c in FLAG_COLUMNS]
    all_flags_ok = flag_ok[0] & flag_ok[1] & flag_ok[2]
    label_ok = F.col(LABEL_SOURCE).isNull() | F.col(LABEL_SOURCE).isin("0", "1")
    reason = (F.when(F.col("record") == "", "blank")
              .when(F.col("fields").isNull(), "quoting")
              .when(F.size("fields") != len(EXPORT_COLUMNS), "field_count")
              .when(~F.coalesce(F.col("job_id").rlike(ID_PATTERN), F.lit(False)), "job_id")
              .when(~all_flags_ok, "flag")
              .when(~label_ok, "label"))
    return typed.withColumn("reason", reason)


def typed_postings(parsed: DataFrame) -> DataFrame:
    """The valid records as typed postings: file_name, line_no and 18 columns."""
    ints = set(FLAG_COLUMNS) | {LABEL_SOURCE}
    cols = [F.col("job_id").cast("long").alias("job_id")] + [
        F.col(c).cast("int").alias(c) if c in ints else F.col(c) for c in EXPORT_COLUMNS[1:]]
    return parsed.where(F.col("reason").isNull()).select("file_name", "line_no", *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """file_name, line_no and reason of every record that cannot be a posting."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def posting_intake(records: DataFrame) -> DataFrame:
    return typed_postings(parse_records(records))


def record_quarantine(records: DataFrame) -> DataFrame:
    return quarantine(parse_records(records))
