"""Main text of web pages, by what a page shares with its neighbour.

Pages of a site that are close by URL share their frame: menus, notices and
footers.  Pages are sorted by URL path within each host and each is compared
with the nearest that isn't a copy of it.  Text lines that both have in the same
order are the frame and go.  Where a page's own markup says what a block is, the
markup decides: blocks in menus, adverts or comments always go, and blocks in
the article stay even if a neighbour repeats them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAME, FORM, OPEN, ARTICLE = "frame", "form", "open", "article"
SHORTEST_RANGE = 200  # pages that a task takes at least
NEIGHBOURS = 10  # pages by URL on either side that a page may be compared with
OWN_SHARE = 0.1  # of a page's text; a page with less of its own is a copy

SILENT = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "canvas", "select", "textarea"}
FRAME_TAGS = {"nav", "footer", "aside", "menu", "dialog", "button"}
ARTICLE_TAGS = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
          "td", "tfoot", "th", "thead", "tr", "ul"}
# End tags that may be missing: what a new tag closes, unless it is inside one of the last tags.
_P_INSIDE = ("button", "caption", "object", "table", "td", "th")
CLOSES = {
    "li": (("li",), ("ol", "ul", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")),
    "thead": (("thead", "tbody", "tfoot"), ("table",)), "tbody": (("thead", "tbody", "tfoot"), ("table",)),
    "tfoot": (("thead", "tbody", "tfoot"), ("table",)), "option": (("option",), ("select",)),
}
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title", "head"}

# names in a class, id or role that say what a block is
FRAME_NAMES = set("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies copyright disqus footer masthead menu nav navbar navigation newsletter notice pagination popup "
                  "promo promoted related replies share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
ARTICLE_NAMES = set("article articlebody content entry main post story".split())
# words that may follow such a name ("sidebar-left"), and words that say it is about something else ("no-sidebar")
AFTER_NAME = set("area bar block body bottom box column container content inner item items left list outer panel right section "
                 "slot text top unit wrap wrapper".split())
ABOUT_OTHERS = {"has", "hide", "no", "with", "without"}

_NAME = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


def named_part(name: str) -> str | None:
    """What a class, id or role says its block is, by the last word that counts."""
    words = [w.lower() for w in _NAME.findall(name)]
    while len(words) > 1 and words[-1] in AFTER_NAME:
        words.pop()
    if not words or ABOUT_OTHERS & set(words):
        return None
    return FRAME if words[-1] in FRAME_NAMES else ARTICLE if words[-1] in ARTICLE_NAMES else None


class _Blocks(HTMLParser):
    """Collects a page's text blocks and the part of the page they are in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str | None]] = []  # tag, and the part in force around it
        self.places: dict[str, list[int]] = {}  # of each tag in `open`
        self.part: str | None = OPEN  # None: no text at all
        self.text: list[str] = []
        self.blocks: list[tuple[str, str]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.part or FRAME))
        self.text = []

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost open one of ``tags``, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def part_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
        if self.part is None or tag in SILENT:
            return None
        if self.part == FRAME or tag in ("html", "body"):
            return self.part
        names = {named_part(w) for k, v in attrs if k in ("class", "id", "role") and v for w in v.split()}
        if tag in ARTICLE_TAGS:
            return ARTICLE
        if tag in FRAME_TAGS or FRAME in names or (tag == "header" and self.part != ARTICLE):
            return FRAME
        if ARTICLE in names:
            return ARTICLE
        return FORM if tag == "form" and self.part == OPEN else self.part

    def handle_starttag(self, tag, attrs):
        if self.places.get("head") and tag not in IN_HEAD and not self.last(("noscript", "template")) > self.last(("head",)):
            self.close_from(self.last(("head",)))
        if tag in CLOSES:
            closed, inside = CLOSES[tag]
            if (at := self.last(closed)) > self.last(inside):
                self.close_from(at)
        elif tag in BLOCKS and tag != "br" and (at := self.last(("p",))) > self.last(_P_INSIDE):
            self.close_from(at)
        if tag in BLOCKS:
            self.end_block()
        if tag not in VOID:
            part = self.part_of(tag, attrs)
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append((tag, self.part))
            if part != self.part:
                self.end_block()
                self.part = part

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()

    def handle_endtag(self, tag):
        if (at := self.last((tag,))) >= 0:
            self.close_from(at)

    def close_from(self, at: int) -> None:
        """End an open tag and all inside it."""
        if self.open[at][1] != self.part or any(tag in BLOCKS for tag, _ in self.open[at:]):
            self.end_block()
        self.part = self.open[at][1]
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def parse_html_declaration(self, i):
        # in HTML, a section such as <![if IE]> is a comment up to the next >
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def handle_data(self, data):
        if self.part is not None:
            self.text.append(data)


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """A page's text blocks, white space joined, each with its part.

    A form is part of the frame, unless all text of the page is in forms.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    other = FRAME if any(part in (OPEN, ARTICLE) for _, part in parser.blocks) else OPEN
    return [(text, other if part == FORM else part) for text, part in parser.blocks]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Places in ``own`` of a longest common subsequence with ``other``.

    One bit per line of ``other`` keeps a row of the usual table.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]  # zero bits: where the subsequence grows
    for line in own:
        row = rows[-1]
        both = row & places.get(line, 0)
        rows.append((row + both | row - both) & full)
    out, j = set(), len(other)
    for i in range(len(own), 0, -1):
        if j == 0:
            break
        mask = (1 << j) - 1
        if (rows[i - 1] & mask).bit_count() == (rows[i] & mask).bit_count():
            continue  # this line adds nothing
        while not places.get(own[i - 1], 0) >> (j - 1) & 1 or (
                (rows[i] & (mask >> 1)).bit_count() == (rows[i] & mask).bit_count() - 1):
            j -= 1
            mask >>= 1
        out.add(i - 1)
        j -= 1
    return out


def main_text(blocks: list[tuple[str, str]], neighbours: list[list[tuple[str, str]]]) -> str:
    """The text left when the frame is gone, blocks joined by a space.

    ``neighbours`` are the blocks of other pages, the nearest first.  The first that
    isn't a copy of this page shows the frame; without one, all lines stay.
    """
    lines = [i for i, (_, part) in enumerate(blocks) if part == OPEN]
    gone: set[int] = set()
    text = [t for t, part in blocks if part != FRAME]
    for other in neighbours if lines else []:
        again = shared_lines(text, [t for t, part in other if part != FRAME])
        if sum(len(t) for i, t in enumerate(text) if i not in again) > OWN_SHARE * sum(map(len, text)):
            same = shared_lines([blocks[i][0] for i in lines], [t for t, part in other if part == OPEN])
            gone = {lines[i] for i in same}
            break
    return " ".join(t for i, (t, part) in enumerate(blocks) if part != FRAME and i not in gone)


def _common_prefix(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def extract_text(pages: DataFrame, largest_share: float = 0.0001) -> DataFrame:
    """The main text of every page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character
    references are decoded and white space inside a block becomes one space.
    Null or empty html, or a page that is all frame, gives an empty text.
    Pages without a URL count as one host.  Repeated rows are returned each;
    other columns are ignored.

    Pages are dealt into contiguous ranges by host and path, of about
    ``largest_share`` of all pages or ``SHORTEST_RANGE``.  Each range also gets the
    ``NEIGHBOURS`` pages before and after it, so a page meets the same neighbours
    however large its host is.
    """
    path = F.regexp_replace(F.coalesce("url", F.lit("")), "^[A-Za-z]+://", "")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.substring_index(path, "/", 1).alias("host"), path.alias("path"))
    # nulls first, as a number that can be compared
    rows = rows.withColumn("place", F.struct("host", "path", F.coalesce("page_id", F.lit(-1 << 63)).alias("page_id")))
    total = rows.count()
    n_ranges = max(1, math.ceil(total / max(total * largest_share, SHORTEST_RANGE)))
    ends = range_ends(rows.select("place"), n_ranges)
    shared = pages.sparkSession.sparkContext.broadcast(ends)

    @F.pandas_udf("array<int>")
    def ranges(host: pd.Series, path: pd.Series, page_id: pd.Series) -> pd.Series:
        first = [e[0] for e in shared.value]
        return pd.Series([ranges_of(p, first, shared.value) for p in zip(host, path, page_id, strict=True)], dtype=object)

    rows = (rows.withColumn("ranges", ranges("place.host", "place.path", "place.page_id"))
            .select("page_id", "url", "html", "host", "path", "place", F.element_at("ranges", 1).alias("own"),
                    F.explode("ranges").alias("range"))
            .repartition(n_ranges, "range").sortWithinPartitions("range", "place").drop("place"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read():
            for batch in batches:
                columns = [batch.column(c) for c in ("page_id", "url", "host", "path", "own", "range", "html")]
                for i in range(batch.num_rows):
                    *row, html = (c[i].as_py() for c in columns)
                    yield *row, text_blocks(html)

        out = []
        for _, site in groupby(read(), key=lambda p: (p[5], p[2])):
            for page, near in with_neighbours(site):
                if page[4] == page[5]:
                    near.sort(key=lambda p, own=page[3]: -_common_prefix(p[3], own))
                    text = main_text(page[6], [p[6] for p in near])
                    out.append((*page[:2], text, len(text)))
                if len(out) == 500:
                    yield _batch(out)
                    out = []
        yield _batch(out)

    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(("page_id", "url", "text", "n_chars"), r, strict=True)) for r in rows],
        pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "n_chars": pa.int64()}))


def with_neighbours(pages: Iterable[tuple]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Each page with those up to ``NEIGHBOURS`` places from it, the closest first."""
    window: list[tuple] = []
    at = 0  # of the next page to give out

    def give() -> tuple[tuple, list[tuple]]:
        order = [i for d in range(1, NEIGHBOURS + 1) for i in (at - d, at + d) if 0 <= i < len(window)]
        return window[at], [window[i] for i in order]

    for page in pages:
        window.append(page)
        if len(window) - at > NEIGHBOURS:
            yield give()
            at += 1
            if at > NEIGHBOURS:
                del window[0]
                at -= 1
    while at < len(window):
        yield give()
        at += 1


def range_ends(places: DataFrame, n_ranges: int) -> list[tuple[tuple, tuple, tuple]]:
    """For each contiguous range of ``place``, in order: the first place, and the
    places up to and from which the ranges beside it need its pages."""
    held = (places.repartitionByRange(n_ranges, "place").groupBy(F.spark_partition_id().alias("range"))
            .agg(F.array_sort(F.collect_list("place")).alias("all")))
    found = held.select(F.slice("all", 1, NEIGHBOURS), F.slice("all", -F.least(F.size("all"), F.lit(NEIGHBOURS)), NEIGHBOURS))
    out: list[tuple[list, list]] = []
    for head, tail in sorted(([tuple(p) for p in head], [tuple(p) for p in tail]) for head, tail in found.collect()):
        if out and min(len(head), len(out[-1][0])) < NEIGHBOURS:  # too short to stand alone
            before = out.pop()
            head, tail = (before[0] + head)[:NEIGHBOURS], (before[1] + tail)[-NEIGHBOURS:]
        out.append((head, tail))
    return [(head[0], head[-1], tail[0]) for head, tail in out]


def ranges_of(place: tuple, first: list[tuple], ends: list[tuple[tuple, tuple, tuple]]) -> list[int]:
    """The range of a page, then those beside it that need the page too."""
    own = max(bisect_right(first, place) - 1, 0)
    _, head, tail = ends[own]
    return [own, *[own - 1] * (own > 0 and place <= head), *[own + 1] * (own + 1 < len(ends) and place >= tail)]
