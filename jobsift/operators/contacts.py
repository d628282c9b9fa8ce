"""Web addresses, e-mails and phone numbers that postings share with known fakes.

Contacts are stored as anonymised tokens, such as ``#URL_ab12#``, which are equal only for
equal contacts. They are found and made distinct within each row, so texts are never
shuffled. A contact that very many postings give is counted before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.schema import LABEL_SOURCE, WORD_COUNT_FIELDS

CONTACT = "#(?:URL|EMAIL|PHONE)_[A-Za-z0-9]+#"


def contacts() -> Column:
    """The distinct contacts in a posting's text fields; a line break keeps fields apart."""
    text = F.concat_ws("\n", *WORD_COUNT_FIELDS)
    return F.array_distinct(F.regexp_extract_all(text, F.lit(CONTACT), F.lit(0)))


def fake_contact_matches(reviewed: DataFrame, checked: DataFrame) -> DataFrame:
    """(job_id, contact, known_fakes, known_genuine) for contacts that a known fake gives too.

    ``reviewed`` may hold repeated rows; ``checked`` has one row per posting.
    """
    label = F.col(LABEL_SOURCE)
    known = (reviewed.where(label.isin(0, 1))
             .select("job_id", LABEL_SOURCE, F.explode(contacts()).alias("contact")).distinct()
             .groupBy("contact").agg(F.count_if(label == 1).alias("known_fakes"),
                                     F.count_if(label == 0).alias("known_genuine"))
             .where("known_fakes > 0"))
    given = checked.select("job_id", F.explode(contacts()).alias("contact"))
    return given.join(known, "contact").select("job_id", "contact", "known_fakes", "known_genuine")
