"""Main text of web pages: page furniture by its markup, site templates by how often they recur on a host."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordstats.llm.tables import ROW, broadcast_if_small, numbered
from recordstats.session import checkpointed

#: A comment, a tag with its attributes, or a declaration.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
#: Elements whose content is not markup: it ends at their end tag only.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that hold text of their own; in an article these are never taken for a template.
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table thead tbody tfoot tr td th caption dl dt dd li figure figcaption".split())
#: Elements that never belong to an article.
FURNITURE = frozenset("nav footer aside form button select option dialog menu svg canvas object audio video head".split())
ARTICLE = frozenset(("article", "main"))
_NAMED = r"""(?:^|\s)(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])"""
#: Words in class, id or role that mark furniture.
MARKED = re.compile(
    _NAMED + r"""(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert"""
    r"""|nav\w*|menu\w*|breadcrumbs?|pagination|footer|sidebar|complementary|contentinfo|search|comments?|replies|respond"""
    r"""|related|recommended|share|sharing|social|newsletter|subscribe|signup|login|popup|modal|overlay|widgets?)(?![a-z])""",
    re.I,
)
#: Words that mark a header, which is furniture outside of articles only.
HEADER = re.compile(_NAMED + r"(?:header|masthead)(?![a-z])", re.I)
#: A class, id or role that as a whole says that readers wrote the text.
READERS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*["']?(?:[^"'>]*\s)?(?:comments?|replies|respond)(?=["'\s>]|$)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Innermost elements that a start tag ends; every one ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: A subtree is a template if so many different pages of a host have it, or this share of them and at least so many.
ALWAYS_PAGES, TEMPLATE_SHARE, TEMPLATE_PAGES = 10, 0.3, 4


class _Element:
    __slots__ = ("name", "dropped", "in_article", "first_block", "parts", "counted", "chars", "article_chars", "doubt")

    def __init__(self, name: str, dropped: bool, in_article: bool, first_block: int, counted: bool = True, doubt: tuple[int, bool] | None = None):
        self.name, self.dropped, self.in_article, self.first_block, self.parts = name, dropped, in_article, first_block, []
        #: Whether its text counts as text of the page; how much it has, and how much of that in articles.
        self.counted, self.chars, self.article_chars = counted, 0, 0
        #: For an element left out by its attributes alone: where it starts, and whether readers wrote it.
        self.doubt = doubt


def page_blocks(page: str, templates: frozenset[int] = frozenset(), spared: frozenset[int] | None = None) -> tuple[list[tuple[str, bool]], set[int]]:
    """The text blocks of a page, each with whether it lies in an article, and the hashes of its element subtrees.

    Furniture is left out, and so are subtrees whose hash is in ``templates``.
    A subtree's hash covers its name, its texts and the hashes of its children, as if nothing had been left out
    for being a template. An element that only its attributes mark as furniture stays if it holds most of the page's text, because
    it is a wrapper then; the page is read again with the places of these elements in ``spared``. Unclosed, misplaced and repeated tags are read as a browser would, roughly.
    """
    blocks: list[tuple[str, bool]] = []
    seen: set[int] = set()
    root = _Element("", False, False, 0)
    stack, text, doubts = [root], [], []

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if stack[-1].counted:
                stack[-1].chars += len(block)
                stack[-1].article_chars += len(block) * stack[-1].in_article
            if block and not stack[-1].dropped:
                blocks.append((block, stack[-1].in_article))
                stack[-1].parts.append(block.encode("utf-8", "surrogatepass"))

    def close(depth: int) -> None:
        """End the open elements from this place in the stack on."""
        end_block()
        while len(stack) > depth:
            element = stack.pop()
            stack[-1].chars += element.chars
            stack[-1].article_chars += element.article_chars
            if element.doubt:
                doubts.append((*element.doubt, element.chars, element.article_chars))
            if not element.parts or element.dropped:
                continue
            mark = xxhash.xxh64_intdigest(element.name.encode("utf-8", "replace") + b"\0" + b"\0".join(element.parts)) >> 1
            stack[-1].parts.append(mark.to_bytes(8, "little"))
            if element.name not in ARTICLE and element.name not in ("html", "body") and not (element.in_article and element.name in TEXT):
                seen.add(mark)
                if mark in templates:
                    del blocks[element.first_block :]

    at = 0
    while (tag := MARKUP.search(page, at)) is not None:
        if tag.start() > at:
            text.append(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in INLINE:
            continue
        if name == "br":
            text.append(" ")
            continue
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name), 0)
            close(depth or len(stack))
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in EMPTY:
            if name == "hr":
                end_block()
            continue
        close(len(stack) - (stack[-1].name in ENDS.get(name, ()) or stack[-1].name == "p"))
        above, words, doubt = stack[-1], tag[3] if name not in ("html", "body") else "", None
        marked = name == "form" or bool(words) and bool(HIDDEN.search(words))
        if words and not marked and (name not in ARTICLE or any(e.name == "article" for e in stack)):  # an article in another is a comment
            marked = bool(MARKED.search(words)) or not above.in_article and bool(HEADER.search(words))
        if marked and tag.start() in (spared or ()):
            marked = False
        elif marked:
            doubt = tag.start(), bool(READERS.search(words))
        furniture = name in FURNITURE and name != "form" or name == "header" and not above.in_article
        dropped = marked or furniture or above.dropped
        counted = above.counted and not furniture
        stack.append(_Element(name, dropped, above.in_article or name in ARTICLE, len(blocks), counted, doubt))
    text.append(page[at:])
    close(1)
    if spared is None:
        wrappers = frozenset(
            start for start, readers, chars, article_chars in doubts
            if 2 * chars > root.chars and not (readers and root.article_chars > article_chars)
        )
        if wrappers:
            return page_blocks(page, templates, wrappers)
    return blocks, seen


def main_text(page: str | None, templates: frozenset[int] = frozenset()) -> str:
    """The blocks of the page's articles, or of the whole page if it has none, joined by spaces."""
    blocks, _ = page_blocks(page or "", templates)
    in_article = [block for block, inside in blocks if inside]
    return " ".join(in_article or [block for block, _ in blocks])


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bodies, marks = [], []
        for page in batch.column(2):
            blocks, seen = page_blocks(page.as_py() or "")
            body = xxhash.xxh64_intdigest("\0".join(b for b, inside in blocks if inside).encode("utf-8", "surrogatepass") or str(seen)) >> 1
            bodies.append(body), marks.append([0, *seen])  # 0 stands for the page itself
        found = [batch.column(0), batch.column(1), pa.array(bodies, pa.int64()), pa.array(marks, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(found, [ROW, "host", "body", "marks"])


def page_templates(pages: DataFrame) -> DataFrame:
    """(_row, templates): for each page that has any, the hashes of its subtrees that recur across its host.

    ``pages`` has ``_row``, ``host`` and ``html``. Pages with the same article count
    once, so that an article with many copies is not taken for a template. A subtree on ``ALWAYS_PAGES`` pages is one however
    large the host is. The counts are combined before each shuffle, so one very large host is no hot spot, and every page is
    matched with its own subtrees only.
    """
    found = checkpointed(pages.where("host != ''").select(ROW, "host", "html").mapInArrow(_subtrees, f"{ROW} bigint, host string, body bigint, marks array<bigint>"))
    each = found.select(ROW, "host", "body", F.explode("marks").alias("mark"))
    counts = checkpointed(each.select("host", "mark", "body").distinct().groupBy("host", "mark").agg(F.count("*").alias("pages")).where(f"mark = 0 or pages >= {TEMPLATE_PAGES}"))
    of_host = counts.where("mark = 0").select("host", F.col("pages").alias("all_pages"))
    often = F.col("pages") >= F.least(F.lit(ALWAYS_PAGES), TEMPLATE_SHARE * F.col("all_pages"))
    recurring = checkpointed(counts.where("mark != 0").join(of_host, "host").where(often).select("host", "mark"))
    return each.join(broadcast_if_small(recurring), ["host", "mark"]).groupBy(ROW).agg(F.collect_set("mark").alias("templates"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its article without menus, headers, footers, adverts, scripts and other furniture.

    Returns one row per row of ``pages``: ``id``, ``url`` and ``text``. White space inside a block becomes one
    space, and blocks are joined by one. A page without text, or a null one, gives an empty string. Pages without
    a host in their URL are cleaned by their markup alone. Other columns are not read.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    rows = numbered(pages).select(ROW, F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    templates = checkpointed(page_templates(rows))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column(3).to_pylist()
            found = [main_text(page.as_py(), frozenset(marks or ())) for page, marks in zip(batch.column(2), known)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string())], ["id", "url", "text"])

    known = rows.join(templates, ROW, "left").select("id", "url", "html", "templates")
    return known.mapInArrow(texts, "id bigint, url string, text string")
