"""CSV export intake: parsing, validation reasons and accounting."""

import csv
import io

import pytest

from jobsift.schema import EXPORT_HEADER
from jobsift.sources import records
from tests.conftest import tables

# Made-up export records for the test, valid and broken.
GOOD = '1,"Data, ""Lead""",QN,,,,"line one\nline two",,,0,1,,Full-time,,,,,0'
CASES = [
    (EXPORT_HEADER, None),
    (GOOD, "valid"),
    ("", "blank"),
    ('2,"open quote,QN,,,,,,,0,1,0,,,,,,1', "quoting"),
    ("3,a,b", "field_count"),
    ("4,T,QN,,,,,,,0,1,0,,,,,,0,extra", "field_count"),
    ("JOB-5,T,QN,,,,,,,0,1,0,,,,,,0", "job_id"),
    ("6,T,QN,,,,,,,yes,1,0,,,,,,0", "flag"),
    ("7,T,QN,,,,,,,-1,2,0,,,,,,", "valid"),
    ("8,T,QN,,,,,,,0,1,0,,,,,,2", "label"),
    ("9,T,QN,,,,,,,,,,,,,,,1", "valid"),
]


def test_reasons(spark):
    df = spark.createDataFrame([("f.csv", i + 1, r) for i, (r, _) in enumerate(CASES)],
                               "file_name string, line_no long, record string")
    parsed = {r.line_no: r.reason for r in records.parse_records(df).collect()}
    for i, (_, want) in enumerate(CASES):
        if want is None:
            assert i + 1 not in parsed
        else:
            assert parsed[i + 1] == (None if want == "valid" else want)
    good = {r.line_no: r for r in records.posting_intake(df).collect()}
    assert good[2].title == 'Data, "Lead"' and good[2].description == "line one\nline two"
    assert good[2].department is None and good[2].fraudulent == 0
    assert good[9].telecommuting == -1 and good[9].has_company_logo == 2
    assert good[9].fraudulent is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_matches_python_csv(spark, folder):
    d = tables(folder)
    raw = spark.read.parquet(f"{d}/posting_records.parquet")
    valid = {(r.file_name, r.line_no): r for r in records.posting_intake(raw).collect()}
    bad = {(r.file_name, r.line_no) for r in records.record_quarantine(raw).collect()}
    headers = 0
    for r in raw.collect():
        key = (r.file_name, r.line_no)
        if r.record == EXPORT_HEADER:
            headers += 1
            assert key not in valid and key not in bad
            continue
        try:
            fields = list(csv.reader(io.StringIO(r.record), strict=True))
            ok = len(fields) == 1 and len(fields[0]) == 18
        except csv.Error:
            ok = False
        if ok:
            f = fields[0]
            ok = (f[0].isascii() and f[0].isdigit() and len(f[0]) <= 18
                  and all(x == "" or x.lstrip("-").isdigit() and x.lstrip("-").isascii()
                          and len(x.lstrip("-")) <= 9 and x.count("-") <= int(x.startswith("-"))
                          for x in f[9:12])
                  and f[17] in ("", "0", "1"))
        assert (key in valid) == ok, r.record[:80]
        assert (key in bad) == (not ok)
        if ok:
            row = valid[key]
            assert row.job_id == int(f[0])
            assert row.description == (f[6] or None) and row.function == (f[16] or None)
    assert len(valid) + len(bad) + headers == raw.count()


def test_empty_first_fields_and_missing_records(spark):
    # Deliberately broken records, made up for this test.
    rows = [("f", 1, ",T,QN" + "," * 15), ("f", 2, "," * 17), ("f", 3, None), ("f", 4, "," * 16),
            ("f", 5, "7,T" + "," * 16)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, record string")
    got = {r.line_no: r.reason for r in records.parse_records(df).collect()}
    assert got == {1: "job_id", 2: "job_id", 3: "blank", 4: "field_count", 5: None}
