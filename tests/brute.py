"""Plain-Python versions of the queries, for checking the Spark plans."""

from collections import Counter

import pandas as pd
import regex

TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")
FIELDS = ["description", "company_profile", "requirements", "benefits"]


def distinct_postings(tables_dir: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{tables_dir}/postings.parquet")
    return df.drop_duplicates("job_id")


def term_counts(postings: pd.DataFrame) -> Counter:
    out = Counter()
    for row in postings.itertuples():
        for f in FIELDS:
            text = getattr(row, f)
            if isinstance(text, str):
                for t in TERM.findall(text.lower()):
                    out[(row.job_id, f, t)] += 1
    return out


def components(postings: pd.DataFrame) -> dict:
    parent = {j: j for j in postings.job_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for row in postings.itertuples():
        keys = []
        if isinstance(row.description, str) and row.description:
            keys.append(("d", row.description))
        cp, t = row.company_profile, row.title
        if isinstance(cp, str) and cp and isinstance(t, str) and t:
            keys.append(("p", cp, t))
        for k in keys:
            if k in first:
                union(first[k], row.job_id)
            else:
                first[k] = row.job_id
    return {j: find(j) for j in parent}
