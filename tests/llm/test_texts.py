"""Chat formatting, page extraction, leaks and quality on small made-up rows."""

import hashlib
import random
from difflib import SequenceMatcher

import pytest
from pyspark.sql import functions as F

from jobsift.llm import chat, decontaminate, extract, quality_model, quality_rules
from jobsift.llm.queries import chat_digests, quality_scores
from tests.conftest import tables


def test_chat_texts_come_back(spark):
    # Made-up turns; some imitate the template's own markers or its escapes.
    rows = [(1, 0, "system", "be brief", 5), (1, 2, "assistant", "<|end|>\n<|turn|>user<|text|>x", 5),
            (1, 1, "user", "<\\|end|> é\n", 5), (2, None, "assistant", None, 5),
            (2, 1, None, "<|", 5), (2, 1, None, "<|", 5), (3, 0, "user", "", 5)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, "
                                     "position int")
    got = {r.conv_id: r for r in chat_digests(df).collect()}
    assert {k: r.in_order for k, r in got.items()} == {1: True, 2: False, 3: True}
    for conv in (1, 2, 3):
        turns = [(r[2] or "", r[3] or "") for r in sorted(
            (r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))]
        loss = "".join(text for role, text in turns if role == "assistant")
        plain = "".join(f"{role}\n{text}\n" for role, text in turns)
        r = got[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == hashlib.sha256(plain.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat_digests(df.limit(0)).collect() == []


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["<", "|", "\\", "end|>", "a"], k=8))
        assert chat.unescape(chat.escape(text)) == text
        assert "<|" not in chat.escape(text)


ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class=sidebar-on>
<header><h1>Site of the day</h1></header><nav><a href=/>the home of it</a></nav>
<div class="ad">This is the best of the offers that you will ever see in the whole of your life.</div>
<article><header><h2>On&nbsp;bees &amp; trees</h2></header><p>Short.<p>The bees are in the <b>tre</b>es and
they are not to be seen from the road, so we went by.<br>It was late.<form>Your mail <input></form>
<script>var t="</p><p>the of and</p>";</script><!-- the of and --><div class="comments"><p>I was there and it
was not like this at all, they said to me.</p></div></article><footer>&copy; the owner</footer>"""


def test_main_text_of_a_page():
    assert extract.main_text(ARTICLE) == (
        "On bees & trees\nShort.\nThe bees are in the trees and they are not to be seen from the road, "
        "so we went by. It was late.")


STORY = ("It was in the days of the old king that they went to the sea, and it is said that it was so for "
         "all of the time that he was with them.")
SIDE = "<div class=sidebar><p>This is the best of the offers that you will ever see in all of your life.</p></div>"


@pytest.mark.parametrize("opened", [
    "<div class='has-sidebar'>", "<div class='no-sidebar'>", "<div class='with-comments'>",
    "<div class='social-layout'>", "<form action='/'>", "<div class='page banner'>", "<div id='ad-page'>"])
@pytest.mark.parametrize("article", ["<article><h1>Sea</h1><p>{}</p></article>", "<h1>Sea</h1><p>{}</p>"])
def test_wrapped_pages_keep_their_article(opened, article):
    page = (f"<body>{opened}<nav><a href=/>home</a></nav>{article.format(STORY)}{SIDE}"
            "<section class=comments><article><p>I was there and it was not like this at all.</p></article>"
            "</section></body>")
    assert extract.main_text(page) == f"Sea\n{STORY}"


def test_comments_stay_out_however_long():
    talk = "".join(f"<article class=comment><h1>Re</h1><p>{STORY}</p></article>" for _ in range(5))
    assert extract.main_text(f"<article><p>{STORY}</p>{talk}</article>") == STORY


def test_pages_without_an_article_go_by_their_blocks():
    text = "It was in the days of the old king that they went to the sea, and it is said that it was so. "
    page = (f"<div><a href=x>one</a> <a href=y>two</a></div><h1>A tale</h1><p>{text * 3}</p><p>So.</p>"
            f"<p>{text * 2}</p><div>buy cheap pills now click here order today best price free shipping "
            "worldwide guarantee</div>")
    assert extract.main_text(page).split("\n") == ["A tale", (text * 3).strip(), "So.",
                                                   (text * 2).strip()]


def test_odd_pages(spark):
    rows = [(1, "u", None, 1), (2, None, "", 1), (3, "u", "<p", 1), (None, "u", "<article>a b", 1),
            (5, "u", "<article><p>" + "x y " * 50000, 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r for r in extract.extract(df).collect()}
    assert [got[i].text for i in (1, 2, None)] == ["", "", "a b"]
    assert got[5].n_chars == 4 * 50000 - 1
    assert extract.extract(df.limit(0)).collect() == []


def plain_tiles(item, text):
    """Greedy tiling with the standard library's longest common run, one run at a time."""
    item, text, total = list(item), list(text), 0
    while True:
        m = SequenceMatcher(None, item, text, autojunk=False).find_longest_match()
        if m.size < 5:
            return total
        item[m.a:m.a + m.size] = [object() for _ in range(m.size)]
        text[m.b:m.b + m.size] = [object() for _ in range(m.size)]
        total += m.size


def test_tiling_covers_like_the_plain_way():
    rng = random.Random(5)
    for _ in range(300):
        item = [rng.randrange(60) for _ in range(rng.randrange(5, 70))]
        cut = rng.randrange(len(item))
        text = ([rng.randrange(60) for _ in range(9)] + item[cut:] + [99] + item[:cut]
                + item[cut // 2:cut])
        tiles = decontaminate.tile(item, text)
        assert all(item[i:i + k] == text[j:j + k] and k >= 5 for i, j, k in tiles)
        assert abs(sum(k for *_, k in tiles) - plain_tiles(item, text)) <= 4


def test_repeated_words_count_towards_coverage():
    repeated = " ".join(["one two three four five"] * 16)
    item = repeated + " " + " ".join(f"w{i}" for i in range(20))
    assert decontaminate.tile([1] * 200, [1] * 20_000) == [(0, 0, 200)]  # each run is measured once
    found = list(decontaminate.Benchmark([(7, item)]).leaks(repeated, 0.8))
    assert [(leak[0], leak[2], leak[3]) for leak in found] == [(7, 80, 100)]


def test_leaks_are_found_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 60)  # several blocks
    words = [f"w{i}" for i in range(40)]
    test = spark.createDataFrame([(7, " ".join(words)), (8, "too short"), (9, None),
                                  (10, "five other words are here")], "item_id long, text string")
    swapped = " ".join(words[20:]).upper() + "! And then: " + ", ".join(words[:20])
    rows = [(1, swapped, 0), (2, " ".join(words[:25]), 0), (3, None, 0), (4, "", 0),
            (5, "x " * 9000 + "five other words\nare here", 0), (5, "too short", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, coverage int")
    got = decontaminate.find_leaks(docs, test).collect()
    assert sorted((r.doc_id, r.item_id, r.tiles) for r in got) == [(1, 7, 2), (5, 10, 1)]
    clean = decontaminate.drop_leaks(docs, test)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5]
    assert decontaminate.find_leaks(docs, test.limit(0)).collect() == []
    assert decontaminate.find_leaks(docs.limit(0), test).collect() == []


def test_text_counts():
    assert quality_rules.text_counts("a  b\nc$ \n\nc$ \n\n") == (4, 6, 2, 1, 0)
    assert quality_rules.text_counts("") == (0, 0, 0, 0, 0)
    assert quality_rules.text_counts("é\xa0x")[:2] == (1, 3)


def test_repeated_words_like_the_plain_way():
    rng = random.Random(2)
    for _ in range(500):
        words = rng.choices("abc", k=rng.randrange(14))
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_quality_rules_tell_noise_from_text(spark):
    d = tables("sf0.01")
    docs, labels = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.quality_report(docs, labels).join(labels, "doc_id").collect()
    long = [r for r in rows if not r.base_failed]
    assert sum(r.kept == (r.quality == 1) for r in long) >= 0.98 * len(long)
    kept = quality_rules.keep_good(docs.withColumn("score", F.lit("x")), labels)
    assert kept.columns == [*docs.columns, "score"] and 0 < kept.count() < docs.count()


def test_quality_rules_of_odd_rows(spark):
    rows = [(1, None), (None, ""), (3, "one two three " * 9000), (4, " ".join(map(str, range(99))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_report(docs, labels).collect()}
    assert [got[i].kept for i in (1, None, 3, 4)] == [False, False, False, True]
    assert quality_rules.keep_good(docs.limit(0), labels).collect() == []
    assert quality_rules.quality_report(docs.limit(0), labels).collect() == []


def test_quality_scores_on_held_out_rows(spark):
    d = tables("sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet")
    rows = quality_scores(spark, d).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)


def test_quality_model_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "a", 0.5)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, 1), (2, None), (9, 7)], "doc_id long, quality int")
    model = quality_model.fit(docs, none, F.lit(True))
    assert [r.score for r in quality_model.score(docs, model).collect()] == pytest.approx([2 / 3] * 3)
    assert quality_model.score(docs.limit(0), model).collect() == []
