"""Scalar functions on generated strings, against plain-Python versions."""

import hashlib
import random
import re

import regex

from jobsift.functions import fold_of, is_blank, salary_bounds, terms, word_count

# Characters chosen to hit the edge cases: separators, other scripts, digits,
# dashes, quotes and combining marks.
ALPHABET = list(" \t\n\r\f\x0b\xa0\u3000\u2003-_.,'\"0123456789aZ\u00e9\u0130\u03a3\u03c3"
                "\u00df\u6570\u636e") + ["e\u0301"]
SEPARATORS = " \t\n\r\f\x0b\xa0\u3000"
UNICODE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
                 "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
SALARY = re.compile(r"^ *([0-9]{1,18}) *(?:- *([0-9]{1,18}) *)?\Z")
TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


def strings(n=400, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        k = rng.randint(0, 14)
        if i % 4 == 0:  # salary-like text
            out.append("".join(rng.choice(" 0123456789-") for _ in range(k)))
        elif i % 4 == 1:
            out.append("".join(rng.choice(UNICODE_SPACE) for _ in range(k)))
        else:
            out.append("".join(rng.choice(ALPHABET) for _ in range(k)))
    return out


def python_words(s):
    return len([w for w in re.split("[" + re.escape(SEPARATORS) + "]+", s) if w])


def python_salary(s):
    m = SALARY.match(s)
    if not m:
        return (None, None)
    return (int(m.group(1)), int(m.group(2)) if m.group(2) else None)


def python_fold(desc, job_id):
    key = desc if desc else str(job_id)
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:8], 16) % 5


def test_against_python(spark):
    values = strings()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, t string")
    start, end = salary_bounds("t")
    rows = df.select("id", "t", word_count("t").alias("w"), start.alias("s"), end.alias("e"),
                     terms("t").alias("terms"), fold_of("t", "id").alias("f"),
                     is_blank("t").alias("b")).collect()
    for r in rows:
        assert r.w == python_words(r.t), repr(r.t)
        assert (r.s, r.e) == python_salary(r.t), repr(r.t)
        assert r.terms == TERM.findall(r.t.lower()), repr(r.t)
        assert r.f == python_fold(r.t, r.id), repr(r.t)
        assert r.b == (r.t != "" and all(c in UNICODE_SPACE for c in r.t)), repr(r.t)
