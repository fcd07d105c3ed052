"""Main text of web pages, by comparison with the pages at the nearest URLs and by markup.

Every page is compared with the nearest ones, in the order of URL paths within the host, that aren't
copies or near copies of it. Lines that both pages share, aligned by their longest common
subsequence, may belong to the site's template; the others are the page's own. An article is
whatever article element has lines of the page's own, and it is kept whole, as different articles may
share a line. An article element that stands on the pages before and after as well is a part of the template,
such as a teaser. In pages without article elements, shared lines are deleted one by one.

Navigation, footers, adverts and the like differ from page to page, so markup rules them out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlake.operators.joins import broadcast_if_small
from cashlake.session import checkpoint

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.S)
#: Elements whose content is text up to their end tag, and never shown as such.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe"}
MAIN = {"article", "main"}
ASIDE = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main",
          "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end without an end tag where the next one of their kind begins.
UNENDED = {"li", "dt", "dd", "tr", "td", "th"}
ATTRIBUTE = re.compile(r"([^\s\"'=/]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))")
REMARKS = r"comments?|disqus|repl(?:y|ies)"
ASIDE_WORDS = (rf"{REMARKS}|ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|menu|nav[a-z]*|breadcrumbs?|sidebar|"
               r"footer|share|social|related|newsletter|subscribe|popup|modal|complementary|contentinfo|search")
#: Last parts of names that only say what kind of box an element is.
BOXES = (r"area|bar|block|body|box|buttons?|container|content|form|group|inner|items?|links?|list|module|panel|posts?|row|section|"
         r"slot|thread|title|unit|widget|wrap|wrapper|[0-9]+")


def _name_pattern(words: str) -> re.Pattern:
    """Names that end in one of ``words``, as "site-footer" or "comments-list" do and "share-price"
    doesn't. Names like "has-sidebar" tell of something else in the page."""
    return re.compile(rf"(?!(?:has|is|no|not|with|without)[-_])(?:[a-z0-9]++[-_]++)*(?:{words})(?:[-_]+(?:{BOXES}))*", re.I)


ASIDE_NAME, REMARK_NAME = _name_pattern(ASIDE_WORDS), _name_pattern(REMARKS)
MAYBE_ASIDE = re.compile(ASIDE_WORDS, re.I)


def _is_named(attributes: str, pattern: re.Pattern) -> bool:
    """Whether one of the names in class, id or role fits ``pattern``."""
    if not MAYBE_ASIDE.search(attributes):
        return False
    names = [part for key, *values in ATTRIBUTE.findall(attributes) if key.lower() in ("class", "id", "role")
             for part in "".join(values).split()]
    return any(pattern.fullmatch(re.sub("(?<=[a-z])(?=[A-Z])", "-", x)) for x in names)


def _is_aside(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is no part of the article: by its kind, or by its names. Of articles, only
    those that are readers' comments are none."""
    if name in MAIN:
        return name == "article" and _is_named(attributes, REMARK_NAME)
    return (name in ASIDE or name == "header" and not in_main
            or name not in ("html", "body") and _is_named(attributes, ASIDE_NAME))


class _Open(NamedTuple):
    """An element that hasn't ended: the lines before it, and the articles."""
    name: str
    aside: bool
    bounds: bool  # end tags in it don't reach beyond it, but for those of articles
    lines: int
    articles: int


class _Blocks:
    """The text blocks of a page, and which of them lie outside the article."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self.parts: list[str] = []
        self.open: list[_Open] = []
        self.known = [Counter()]  # names of open elements, since each one that bounds
        self.asides = 0  # open ones
        self.inside: list[int] = []  # numbers of open articles
        self.begun = 0  # articles so far
        self.mains = Counter()
        self.articles: list[int] = []  # lines before each article
        self.left_out: list[tuple[int, int]] = []

    def close_line(self) -> None:
        text = "".join(self.parts)
        self.parts.clear()
        if text and (line := " ".join((unescape(text) if "&" in text else text).split())):
            self.lines.append((line, self.inside[-1] if self.inside else 0))

    def begin(self, name: str, attributes: str) -> None:
        last = self.open[-1].name if self.open else ""
        if last == "p" and name in BLOCKS or last == name and name in UNENDED or last == "head" and name == "body":
            self.leave(True)
        aside = _is_aside(name, attributes, bool(self.inside))
        if aside:
            self.close_line()
        bounds = name in MAIN and not aside and not self.asides
        self.open.append(_Open(name, aside, bounds, len(self.lines), len(self.articles)))
        self.known[-1][name] += 1
        self.asides += aside
        if name in MAIN:
            self.mains[name] += 1
            self.begun += 1
            self.inside.append(self.begun)
            if not aside:
                self.articles.append(len(self.lines))
        if bounds:
            self.known.append(Counter())

    def leave(self, own: bool) -> None:
        """End the innermost element, by its ``own`` end tag or together with one around it."""
        last = self.open.pop()
        if last.aside:
            self.close_line()
            # An element left open ends where an article begins in it.
            inside = self.articles[last.articles:last.articles + 1] if not own else []
            self.left_out.append((last.lines, inside[0] if inside else len(self.lines)))
        self.asides -= last.aside
        if last.bounds:
            self.known.pop()
        self.known[-1][last.name] -= 1
        if last.name in MAIN:
            self.mains[last.name] -= 1
            self.inside.pop()

    def end(self, name: str) -> None:
        """Apply an end tag, which may belong to no open element."""
        if (self.mains if name in MAIN else self.known[-1])[name] > 0:
            while self.open[-1].name != name:
                self.leave(False)
            self.leave(True)

    def finish(self) -> list[tuple[str, int]]:
        self.close_line()
        while self.open:
            self.leave(False)
        kept, at = [], 0
        for first, stop in sorted(self.left_out):
            kept += self.lines[at:first]
            at = max(at, stop)
        return kept + self.lines[at:]


def page_lines(html: str) -> list[tuple[str, int]]:
    """The text blocks of a page that its markup doesn't rule out, in page order, each with
    the number of the innermost article that it lies in, or 0. White space in a block is one space."""
    page, at = _Blocks(), 0
    while tag := TAG.search(html, at):
        if at < tag.start():
            page.parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        ends, name = bool(tag[1]), tag[2].lower()
        if name in RAW:
            end = None if ends else re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
            at = at if ends else end.end() if end else len(html)
            continue
        if name in BLOCKS or name in ASIDE:
            page.close_line()
        elif name == "br":
            page.parts.append(" ")
        if ends:
            page.end(name)
        elif name not in VOID:
            page.begin(name, tag[3])
    page.parts.append(html[at:])
    return page.finish()


def unshared(lines: list, other: list) -> set[int]:
    """Positions of ``lines`` outside the longest common subsequence with ``other``."""
    places = defaultdict(list)
    for k in range(len(other) - 1, -1, -1):
        places[other[k]].append(k)
    # For each length, where the common subsequence that ends first in ``other`` ends, and its lines.
    ends: list[int] = []
    chains: list[tuple] = []
    for k, line in enumerate(lines):
        for place in places.get(line, ()):
            size = bisect_left(ends, place)
            chain = (k, chains[size - 1] if size else None)
            ends[size:size + 1], chains[size:size + 1] = [place], [chain]
    left, chain = set(range(len(lines))), chains[-1] if chains else None
    while chain:
        left.remove(chain[0])
        chain = chain[1]
    return left


def template_lines(articles: list[int], before: list[int] | None, after: list[int] | None) -> list[int]:
    """Positions of a page's lines that belong to its site's template. ``articles`` has the article of
    each line; ``before`` and ``after`` are the lines shared with the nearest page on that side, if
    there is one."""
    if not any(articles):
        return (after or []) if before is None else before
    repeated = set(before or ()) & set(after or ())
    own = {article for k, article in enumerate(articles) if article and k not in repeated}
    return [k for k, article in enumerate(articles) if own and article and article not in own]


def main_lines(lines: list[tuple[str, int]], template: list[int]) -> list[str]:
    """The text of a page's ``lines`` without those of the template. Where there is an article, it
    alone counts."""
    left = set(template)
    own = [x for k, x in enumerate(lines) if k not in left]
    return [text for text, _ in [x for x in own if x[1]] or own]


class Page(NamedTuple):
    """A page as others are compared with it: digests of its lines, in order."""
    host: str
    lines: list[int]


def digests(lines: list[str]) -> list[int]:
    return [int.from_bytes(blake2b(x.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for x in lines]


def nearly_same(a: Page, b: Page) -> bool:
    """Whether at least nine of ten lines of both pages are the same: copies of one page, whose
    shared lines tell nothing about the site's template."""
    if a.lines == b.lines:
        return True
    return 10 * (Counter(a.lines) & Counter(b.lines)).total() >= 9 * max(len(a.lines), len(b.lines))


def follow(near: list[Page], page: Page) -> list[Page]:
    """The pages to compare the next one with, after ``page``: the nearest one, and the nearest
    of the same host that isn't nearly the same as that."""
    own = [x for x in near if x.host == page.host]
    return [page, *[x for x in own if not nearly_same(x, page)][:1]]


def partner(near: list[Page], page: Page) -> Page | None:
    return next((x for x in near if x.host == page.host and not nearly_same(x, page)), None)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What other partitions need of this one: the first pages and the last ones."""
    first: list[Page] = []
    last: list[Page] = []
    part = None
    for batch in batches:
        for row in batch.to_pylist():
            part, page = row["_part"], Page(row["_host"], row["lines"])
            last = follow(last, page)
            if not first or len(first) == 1 and partner(first, page):
                first.append(page)
    if part is not None:
        rows = [{"_part": part, "ahead": ahead, "host": x.host, "lines": x.lines}
                for ahead, pages in ((True, first), (False, last)) for x in pages]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            [("_part", pa.int32()), ("ahead", pa.bool_()), ("host", pa.string()), ("lines", pa.list_(pa.int64()))]))


def _around(ordered: DataFrame) -> dict[int, tuple[list[Page], list[Page]]]:
    """For each partition, the nearest pages before it and after it. At most four pages of each
    partition are collected, as digests."""
    edges: dict[int, tuple[list[Page], list[Page]]] = {}
    for r in ordered.select("_part", "_host", "lines").mapInArrow(
            _edges, "_part int, ahead boolean, host string, lines array<long>").collect():
        edges.setdefault(r["_part"], ([], []))[0 if r["ahead"] else 1].append(Page(r["host"], list(r["lines"])))
    before: dict[int, list[Page]] = {}
    after: dict[int, list[Page]] = {}
    for found, order, side in ((before, sorted(edges), 1), (after, sorted(edges, reverse=True), 0)):
        near: list[Page] = []
        for part in order:
            found[part] = near
            for page in reversed(edges[part][side]):
                near = follow(near, page)
    return {part: (before[part], after[part]) for part in edges}


def _outlines(pages: DataFrame) -> DataFrame:
    """Each distinct page with text as others are compared with it: digests of its lines, the article that
    each is in, and its place among the URLs."""
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [page_lines(html or "") for html in part.column("_html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_key"), part.column("_id"), part.column("_url"),
                     pa.array([digests([text for text, _ in page]) for page in found], pa.list_(pa.int64())),
                     pa.array([[article for _, article in page] for page in found], pa.list_(pa.int32()))],
                    ["_key", "_id", "_url", "lines", "articles"])

    kind = pages.schema["_id"].dataType.simpleString()
    host, path = F.regexp_extract("_url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.regexp_extract("_url", r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1)
    return (pages.select("_key", "_id", "_url", "_html")
            .mapInArrow(outline, f"_key string, _id {kind}, _url string, lines array<long>, articles array<int>").where(F.size("lines") > 0)
            .groupBy("_key").agg(F.min("_id").alias("_id"), *(F.first(c).alias(c) for c in ("_url", "lines", "articles")))
            .select("_key", "_id", "lines", "articles", F.coalesce(F.lower(host), F.lit("")).alias("_host"), F.coalesce(path, F.lit("")).alias("_path")))


def _template(outlines: DataFrame) -> DataFrame:
    """``_key`` and ``template``, the positions of template lines, of the pages that have any. Each page is compared with
    the nearest page of its host on either side, in the order of URLs, that isn't nearly the same."""
    order = ["_host", "_path", "_id", "_key"]
    ordered = checkpoint(outlines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))
    around = _around(ordered)

    def shared(side: int) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            near = None
            for batch in batches:
                found = []
                for part, host, lines in zip(*(batch.column(c).to_pylist() for c in ("_part", "_host", "lines"))):
                    page = Page(host, lines)
                    near = around[part][side] if near is None else near
                    other = partner(near, page)
                    found.append(None if other is None else sorted(set(range(len(lines))) - unshared(lines, other.lines)))
                    near = follow(near, page)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key"), batch.column("articles"), pa.array([side] * len(found), pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                    ["_key", "articles", "side", "shared"])

        rows = ordered if side == 0 else ordered.sortWithinPartitions(*(F.col(c).desc() for c in order))
        return (rows.select("_part", "_host", "lines", "_key", "articles")
                .mapInArrow(compare, "_key string, articles array<int>, side int, shared array<int>"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_lines(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("articles", "before", "after")))]
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(found, pa.list_(pa.int32()))], ["_key", "template"])

    both = shared(0).unionByName(shared(1)).groupBy("_key").agg(
        F.first("articles").alias("articles"), *(F.first(F.when(F.col("side") == side, F.col("shared")), ignorenulls=True).alias(name)
                                                 for side, name in enumerate(("before", "after"))))
    return both.mapInArrow(decide, "_key string, template array<int>").where(F.size("template") > 0)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row for each page: id, URL, ``text``, its blocks joined by line breaks, and
    ``n_chars``. Null or empty pages, and pages without main text, have an empty text. A page
    without an article and without another page to compare it with keeps all lines its markup doesn't rule out."""
    html, url = F.col(html_col), F.col(url_col)
    found = pages.select(F.col(id_col).alias("_id"), url.alias("_url"), html.alias("_html"),
                         F.md5(F.concat_ws("\n", F.coalesce(url, F.lit("")), F.coalesce(html, F.lit("")))).alias("_key"))
    # Only digests of lines are sorted and compared. Of most pages with an article nothing is left to
    # delete, so that they stay where they were read.
    template = broadcast_if_small(checkpoint(_template(_outlines(found))))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = zip(part.column("_html").to_pylist(), part.column("template").to_pylist())
                texts = ["\n".join(main_lines(page_lines(html or ""), left or [])) for html, left in rows]
                yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("_url"), pa.array(texts, pa.string())], ["_id", "_url", "text"])

    kind = found.schema["_id"].dataType.simpleString()
    texts = found.join(template, "_key", "left").select("_id", "_url", "_html", "template").mapInArrow(extract, f"_id {kind}, _url string, text string")
    return texts.select(F.col("_id").alias(id_col), F.col("_url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
