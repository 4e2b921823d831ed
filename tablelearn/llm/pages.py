"""Main text of web pages: read the markup, then difference pages with their neighbours by URL.

A page is a list of lines, one for each block of text.  Elements that say what they
are (menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts)
give no lines.

Every page is paired with the nearest pages by URL path on its host.  The lines of a
pair are aligned by their longest common subsequence, and what both have in common is
the site's, not the article's, and is deleted.  A page that marks its articles is judged
by whole articles: one with lines of its own keeps those that it shares, such as a
quotation, while one that neighbours have too, such as a teaser, goes.  What stands
outside of marked articles goes as well.  A neighbour that shares more than ``COPY`` of
the text counts as a copy and deletes nothing.

Defined results: null and empty pages have an empty text.  A page that is alone on its
host, or has nothing but copies beside it, keeps all lines.  Repeated rows each get a
row.  A null URL is a host of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.ordering import numbered

#: Share of a page's characters above which a neighbour with the same lines is a copy of it.
COPY = 0.8
#: Cells of an alignment that are kept at a time.
CELLS = 1 << 26

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold article text, and those that hold none unless they stand in an article.
NEVER = {"script", "style", "head", "title", "noscript", "template", "nav", "menu", "aside", "footer", "form", "button", "select", "textarea", "dialog", "iframe", "object", "svg", "canvas", "audio", "video"}
OUTSIDE = {"header"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form", "menu", "menubar", "toolbar"}
#: Words in a class or id that name what an element is for.
NAMES = re.compile(
    r"(?:^|[^a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|sponsor(?:ed)?|promo(?:tion)?|cookies?|consent|gdpr|notices?|popup|modal|overlay|newsletter|subscri(?:be|ption)|signup|login"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|pagination|pager|comments?|commentlist|disqus|respond|replies|share|sharing|social|related|recommended|skip-link|toolbar|widget|masthead)(?:$|[^a-z])"
)
NAMES_OUTSIDE = re.compile(r"(?:^|[^a-z])(?:header|footer|banner|top-?bar|copyright|legal)(?:$|[^a-z])")
#: Elements that end an open one of their own kind or a paragraph, though it has no end tag.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


class _Page(HTMLParser):
    """Lines of a page as (text, number of the marked article that it stands in, or 0)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.text: list[str] = []
        self.skipped, self.depth = "", 0  # the element that is left out, and how many of its kind are open
        self.article, self.inside = "", 0
        self.articles = 0

    def _close_line(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.lines.append((text, self.articles if self.inside else 0))
            self.text = []

    def _no_article(self, tag: str, given: dict) -> bool:
        if tag in NEVER or (tag in OUTSIDE and not self.inside) or given.get("role") in ROLES or "hidden" in given or given.get("aria-hidden") == "true":
            return True
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        return tag not in ("html", "body") and names != " " and bool(NAMES.search(names) or (not self.inside and NAMES_OUTSIDE.search(names)))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            ends = ENDED_BY.get(self.skipped, ())
            if self.depth == 1 and (tag not in INLINE and tag not in VOID if ends is None else tag in ends):
                self.skipped, self.depth = "", 0
            elif self.skipped == "head" and tag == "body":
                self.skipped, self.depth = "", 0
            else:
                self.depth += tag == self.skipped
                return
        if tag not in INLINE:
            self._close_line()
        if tag in VOID:
            return
        given = dict(attrs)
        if self._no_article(tag, given):
            self._close_line()
            self.skipped, self.depth = tag, 1
        elif self.inside:
            self.inside += tag == self.article
        elif tag == "article" or given.get("itemprop") == "articleBody":
            self.article, self.inside, self.articles = tag, 1, self.articles + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if not self.skipped and tag not in INLINE:
            self._close_line()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = ""
            return
        if tag not in INLINE:
            self._close_line()
        if self.inside and tag == self.article:
            self.inside -= 1

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)


def page_parts(html: str) -> tuple[list[str], list[int], bool]:
    """Lines of a page, the part that each belongs to, and whether the page marks its articles.

    Parts are the marked articles, with -1 for lines outside of them, or else the single lines.
    """
    page = _Page()
    page.feed(html)
    page.close()
    page._close_line()
    marked = page.articles > 0
    return [text for text, _ in page.lines], [article - 1 if marked else i for i, (_, article) in enumerate(page.lines)], marked


def page_lines(html: str) -> tuple[list[str], bool]:
    """Lines of a page that may be its article, and whether the page marks them as such."""
    lines, parts, marked = page_parts(html)
    return [text for text, part in zip(lines, parts) if part >= 0], marked


def _bits(a: np.ndarray, b: np.ndarray) -> list[int]:
    """For each prefix of ``b``, a bit for each line of ``a``: 0 where the common subsequence grows with it."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row, rows = full, []
    for y in b.tolist():
        same = row & where.get(y, 0)
        row = ((row + same) | (row - same)) & full
        rows.append(row)
    return rows


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``b`` with every prefix of ``a``, in one pass over ``b``."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for y in b.tolist():
        same = row & where.get(y, 0)
        row = ((row + same) | (row - same)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(a) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(a)]
    return np.concatenate(([0], np.cumsum(1 - bits.astype(np.int64))))


def common_lines(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Indices of the lines of ``a`` in a longest common subsequence with ``b``.

    Long pages are cut in two where the alignment passes, so memory follows their length.
    """
    if not len(a) or not len(b):
        return []
    if len(b) > 1 and len(a) * len(b) > CELLS:
        half = len(b) // 2
        cut = int(np.argmax(_lengths(a, b[:half]) + _lengths(a[::-1], b[half:][::-1])[::-1]))
        return common_lines(a[:cut], b[:half]) + [cut + i for i in common_lines(a[cut:], b[half:])]
    rows, found = _bits(a, b), []
    i, j = len(a), len(b)
    while i and j:
        if rows[j - 1] >> (i - 1) & 1:
            i -= 1
        elif j > 1 and not rows[j - 2] >> (i - 1) & 1:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = [page_parts(html) for html in batch["html"].to_pylist()]
        lines, parts = pa.array([x for x, _, _ in read], pa.list_(pa.string())), pa.array([p for _, p, _ in read], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], lines, parts], ["page_id", "url", "lines", "parts"])


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of a page without a line that it doesn't share with a neighbour."""
    for batch in batches:
        found = []
        for hashes, sizes, parts, *others in zip(*(batch[c].to_pylist() for c in ("hashes", "sizes", "parts", "before", "after"))):
            size = lambda lines: sum(sizes[i] for i in lines if parts[i] >= 0)
            shared: set[int] = set()
            for other in others:
                same = common_lines(np.array(hashes), np.array(other)) if other else []
                if size(same) <= COPY * size(range(len(hashes))):
                    shared.update(same)
            own = {part for i, part in enumerate(parts) if i not in shared}
            found.append(sorted({parts[i] for i in shared} - own - {-1}))
        yield pa.RecordBatch.from_arrays([batch["host"], batch["content"], pa.array(found, pa.list_(pa.int32()))], ["host", "content", "site"])


def main_text(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, url, text (lines joined by a space).

    ``folder`` is a new folder that all executors reach; it holds the pages' lines.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    rows.mapInArrow(_read, f"page_id {kind}, url string, lines array<string>, parts array<int>").write.parquet(f"{folder}/lines")
    read = spark.read.parquet(f"{folder}/lines")

    # Pages with the same lines stand in one place, that of their first URL, so neighbours are different pages.
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^#]*)", 1), F.lit(""))
    hashes = F.transform("lines", lambda x: F.xxhash64(x))
    read = read.withColumns({"host": host, "path": path, "content": F.xxhash64("lines", "parts")})
    some = read.filter("size(lines) > 0")
    distinct = some.groupBy("host", "content").agg(F.min("path").alias("path"))
    placed = numbered(distinct, "host", ["path", "content"], f"{folder}/order")
    contents = some.select("host", "content", "parts", hashes.alias("hashes"), F.transform("lines", lambda x: F.length(x)).alias("sizes")).dropDuplicates(["host", "content"])
    placed = placed.join(contents, ["host", "content"]).select("host", "content", "nth", "hashes", "sizes", "parts")
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    beside = lambda step, name: placed.select("host", (F.col("nth") + step).alias("nth"), F.col("hashes").alias(name))
    pairs = placed.join(beside(1, "before"), ["host", "nth"], "left").join(beside(-1, "after"), ["host", "nth"], "left")
    shared = pairs.select("host", "content", "hashes", "sizes", "parts", "before", "after").mapInArrow(_shared_parts, "host string, content long, site array<int>")
    # Written, so that Spark knows its size: where little is deleted, no page's text crosses a shuffle.
    shared.filter("size(site) > 0").write.parquet(f"{folder}/site")
    judged = read.join(spark.read.parquet(f"{folder}/site"), ["host", "content"], "left")
    own = "filter(lines, (x, i) -> parts[i] >= 0 AND NOT coalesce(array_contains(site, parts[i]), false))"
    return judged.select("page_id", "url", F.array_join(F.expr(own), " ").alias("text"))
