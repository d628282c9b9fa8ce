"""URL rules against trying every rule on every address."""

import random
import re
from collections import Counter

from jobsift.llm import url_rules

RULES = "host string, path string, verdict string"
PAGES = "page_id long, url string, html string, verdict string"


def plain(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules
           if None not in (h, p, v) and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
    best = max(fit, default=(0, 0, None, default))
    return host, path, best[2], best[3]


def test_random_rules_over_many_ranges(spark):
    rng = random.Random(3)

    def host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "ü"], k=rng.randint(1, 4)))

    def path():
        return "".join(rng.choices(["/", "a", "b", "/a/", "é"], k=rng.randint(0, 5)))

    rules = [(host(), rng.choice(["", "/", "/"]) + path(), rng.choice(["allow", "block"]))
             for _ in range(150)] + [("a", "/", "allow"), ("a", "/", "block"), (None, "/", "block")]
    urls = [f"http://{host().upper()}{rng.choice(['', '/'])}{path()}{rng.choice(['', '?a/b', '#x'])}"
            for _ in range(1500)] + ["http://a.b/a/"] * 700
    pages = spark.createDataFrame([(i, u, "x", "given") for i, u in enumerate(urls)], PAGES)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = url_rules.judge(pages, spark.createDataFrame(rules, RULES)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == len(urls)
    for r in got:
        assert tuple(r)[1:] == plain(urls[r.page_id], rules)


def test_odd_rows(spark):
    rules = [("com", "", "block"), ("x.com", "/", "allow"), ("x.com", None, "block")]
    urls = [None, "", "no address", "://", "http://?q=http://x.com/", "HTTP://X.com:80/a", "http://com",
            "http://xcom/", "http://a.x.com", "http://a.x.com/\nb", "http://x.com./", "s://x.com/" + "a" * 9000]
    rows = [(i, u, None, None) for i, u in enumerate(urls)] * 2 + [(None, "http://x.com/", None, None)]
    pages, table = spark.createDataFrame(rows, PAGES), spark.createDataFrame(rules, RULES)
    want = [(i, *plain(u, rules, "unknown")) for i, u, _, _ in rows]
    assert Counter(map(tuple, url_rules.judge(pages, table, "unknown").collect())) == Counter(want)
    kept = url_rules.drop_blocked(pages, table)
    assert kept.columns == pages.columns
    assert Counter(map(tuple, kept.collect())) == Counter(
        r for r in rows if plain(r[1], rules)[3] != "block")
    assert url_rules.judge(pages.limit(0), table).collect() == []
    assert {r.verdict for r in url_rules.judge(pages, table.limit(0)).collect()} == {"allow"}
