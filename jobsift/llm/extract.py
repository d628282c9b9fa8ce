"""Main text of web pages, by two passes of rules over blocks.

A page is cut into blocks at block-level tags. The first pass decides what it can:
blocks inside menus, footers, adverts, forms, comments and the like go, and so do
blocks made up of links; long blocks with many stop words stay. Short blocks and
those with a middling share of stop words are left open. In the second pass these
take the verdict of the nearest decided block.

An ``article`` or ``main`` element is a region of its own. Open blocks look for
neighbours inside it only, long blocks in it are never dropped for lack of stop words,
and if it has no decided block, its open ones stay.

Pages are also wrapped in forms, or in containers named after a menu or sidebar within
them. So a form, or a container dropped for its name, is kept after all if it holds the
heading or article of the page and more than half of its text. Reader comments never are.

A NULL or empty page gives an empty text. Unclosed tags end with the element around
them. Repeated rows are treated alike, other columns are ignored, and an empty table
gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS = 0.10, 0.20
MAX_LINKS = 0.5
# Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be been but by for from had has have he her his in is it its not of on or our
she that the their they this to was we were which who will with you
au aux avec ce ces cette dans de des du elle en est et il ils la le les leur mais ne nous on ou par
pas plus pour que qui sa se ses son sont sur un une vous
als am auch auf aus bei das dem den der des die durch ein eine einen einer er es für hat ich im ist
mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wird zu zum zur
al como con del desde dos el ella entre era esta este fue ha hay las lo los más muy no o para pero
por porque se ser si sin sobre su sus también todo una uno y ya
""".split())
BLOCK_TAGS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section
summary table tbody td tfoot th thead title tr ul
""".split())
CONTAINERS = BLOCK_TAGS - set("p h1 h2 h3 h4 h5 h6 hr li dt dd td th tr".split())
DROPPED_TAGS = frozenset("""
aside audio button canvas dialog fieldset footer form head iframe menu nav noscript object script
select style svg template textarea title video
""".split())
DROPPED_NAMES = frozenset("""
ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager
pagination popup promo related replies respond share sharing sidebar social sponsor sponsored
subscribe toolbar widget
""".split())
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
# In a compound class name these say something about the page, as in has-sidebar.
PAGE_WORDS = frozenset("has layout no off on with without".split())
WRAPPERS = frozenset("fieldset form header".split())
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def class_words(values: dict[str, str]) -> set[str]:
    """The words of an element's class and id, without compounds about the whole page."""
    words = set()
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        parts = set(re.split(r"[^a-z]+", name))
        if parts.isdisjoint(PAGE_WORDS):
            words |= parts
    return words


class Wrapper:
    """A container that is to be dropped, unless it turns out to hold the main text."""

    def __init__(self, always: bool):
        self.always, self.size, self.headed = always, 0, False


class Blocks(HTMLParser):
    """Collects (text, characters in links, region, what drops it) for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int, tuple[Wrapper, ...]]] = []
        self.open: list[tuple[str, tuple[Wrapper, ...], int]] = []  # containers: tag, dropped by, region
        self.parts: list[str] = []
        self.links, self.in_link, self.regions = 0, False, 0

    def updatepos(self, i, j):
        return j  # line numbers aren't needed and cost much time

    def where(self) -> tuple[tuple[Wrapper, ...], int]:
        return (self.open[-1][1], self.open[-1][2]) if self.open else ((), 0)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            dropped, region = self.where()
            self.blocks.append((text, self.links / len(text), region, dropped))
            for wrapper in dropped:
                wrapper.size += len(text)
        self.parts, self.links = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True
        if tag in BLOCK_TAGS or tag in DROPPED_TAGS:
            self.flush()
            self.in_link = False
        dropped, region = self.where()
        if tag in ("h1", "article", "main"):
            for wrapper in dropped:
                wrapper.headed = True
        if tag in VOID or tag not in CONTAINERS | DROPPED_TAGS:
            return
        if tag == "body":
            self.open, dropped, region = [], (), 0
        values = {k: (v or "").lower() for k, v in attrs}
        names = class_words(values)
        always = not names.isdisjoint(COMMENT_NAMES)
        if tag in ("article", "main") or values.get("role") == "main":
            if not region:
                self.regions += 1
                region = self.regions
            if always:
                dropped += (Wrapper(True),)
        elif tag not in ("html", "body"):
            always |= (tag in DROPPED_TAGS and tag not in WRAPPERS) or "hidden" in values
            if (always or tag in DROPPED_TAGS or not names.isdisjoint(DROPPED_NAMES)
                    or values.get("role") in DROPPED_ROLES
                    or not region and (tag == "header" or "header" in names)):
                dropped += (Wrapper(always),)
        self.open.append((tag, dropped, region))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in BLOCK_TAGS or tag in DROPPED_TAGS:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        self.parts.append(data)
        if self.in_link:
            self.links += len(data.strip())


def first_verdict(text: str, links: float, region: int, dropped: bool) -> bool | None:
    """True to keep, False to drop, None if the block alone does not tell."""
    if dropped or links > MAX_LINKS:
        return False
    if len(text) < SHORT:
        return None
    words = re.findall(r"\w+", text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if stops >= MANY_STOPS or (stops >= FEW_STOPS and len(text) >= LONG):
        return True
    return None if region or stops >= FEW_STOPS else False


def inherit(verdicts: list[bool | None], default: bool) -> list[bool]:
    """Open blocks take the verdict of the nearest decided one, and stay on a tie."""
    before, last = [], None
    for i, v in enumerate(verdicts):
        last = (i, v) if v is not None else last
        before.append(last)
    out, after = [False] * len(verdicts), None
    for i in range(len(verdicts) - 1, -1, -1):
        after = (i, verdicts[i]) if verdicts[i] is not None else after
        near = [(abs(i - at), not v) for at, v in filter(None, (before[i], after))]
        out[i] = not min(near)[1] if near else default
    return out


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, one to a line."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    size = sum(len(b[0]) for b in parser.blocks)
    blocks = [(*b[:3], any(w.always or not w.headed or 2 * w.size <= size for w in b[3]))
              for b in parser.blocks]
    keep = [False] * len(blocks)
    for region in {b[2] for b in blocks}:
        # What is dropped by its place in the page says nothing about an article around it.
        own = [i for i, b in enumerate(blocks) if b[2] == region and not (region and b[3])]
        verdicts = inherit([first_verdict(*blocks[i]) for i in own], default=region > 0)
        for i, verdict in zip(own, verdicts):
            keep[i] = verdict
    return "\n".join(b[0] for b, kept in zip(blocks, keep) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
