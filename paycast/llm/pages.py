"""Main text of web pages, with what a site repeats from page to page removed.

A page is cut into text blocks.  Every element is hashed with all the text it contains;
hashes are counted per host over pages of different text, and elements that at
least ``TEMPLATE_SHARE`` of these pages have, and ``LEAST_PAGES`` of them, are
deleted with all their text.
Elements that say by tag, role or class that they are menus, headers, footers,
sidebars, notices, adverts, forms or reader comments go as well, unless they hold nearly
all of the page's text.  Where a name only hints at it, as in ``ad-slot``, the element
goes if elements of that name recur on the site like a template.  Where a page
marks an ``article`` or ``main`` element, the text is what is left in it.

Each page row gives one row, repeated rows and null ids included.  A null page or
one without main text has empty text; pages without a url share an empty host.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paycast.llm.steps import bit_filter, may_hold, saved
from paycast.llm.text import slices
from paycast.sources.tables import read_table

TEMPLATE_SHARE = 0.3
# What fewer pages have in common may as well be chance.
LEAST_PAGES = 3

# Share of a page's text that no menu, advert or sidebar has, whatever its name.
NEARLY_ALL = 0.9

# Elements that never hold article text.
SKIPPED = frozenset("nav footer aside script style noscript template iframe button select option svg canvas object"
                    " dialog menu head title textarea audio video".split())
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text runs on within the surrounding block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
                   " strike strong sub sup time tt u var wbr".split())
MAIN = frozenset(("article", "main"))
# Names in class, id or role that mark reader comments, which may be longer than the article.
COMMENTS = frozenset("comment comments disqus respond".split())
# Names that mark other page furniture.
FURNITURE = frozenset("ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary consent"
                      " contentinfo cookie cookies footer gdpr menu modal nav navbar navigation newsletter notice popup promo"
                      " related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# First parts of names that tell what a page has or lacks, not what the element is.
STATES = frozenset("has hide is no not show with without".split())

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)(?:>|\Z)", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# How sure it is that an element is page furniture.
PLAIN, HINTED, NAMED, SURE = range(4)


def furniture_kind(tag: str, names: list[str], in_main: bool) -> int:
    if tag in SKIPPED or (tag == "header" and not in_main):
        return SURE
    if tag in MAIN or tag in ("html", "body"):
        return PLAIN
    whole = {n.lower() for n in names}
    if not whole.isdisjoint(COMMENTS):
        return SURE
    if tag == "form" or not whole.isdisjoint(FURNITURE) or ("header" in whole and not in_main):
        return NAMED
    for name in names:
        parts = [p.lower() for p in _PART.findall(name)]
        if parts and parts[0] not in STATES and not (FURNITURE | COMMENTS).isdisjoint(parts):
            return HINTED
    return PLAIN


def text_hash(text: str, before: int = 0) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace"), before)


@dataclass(slots=True)
class Element:
    """An element that holds the blocks from ``first`` up to ``end``; ``digest`` covers its tags and text."""

    tag: str
    first: int
    kind: int
    in_main: bool
    digest: int
    # A hash of its tag and names.
    named: int = 0
    # Place among the open elements of the closest one around it, or itself, that isn't inline.
    block: int = 0
    end: int = 0


class Page:
    """The candidate ``texts`` of a page, block by block, and its ``elements`` as (hash, first block, end).

    Time and memory grow in step with the page, however deep its elements are nested.
    """

    def __init__(self, source: str):
        self.texts: list[str] = []
        self._closed: list[Element] = []
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._read(source)
        self._choose()

    def _add_text(self, text: str) -> None:
        if self._open:
            inner = self._open[-1]
            if inner.kind == SURE:
                return
            if own := text.strip():
                inner.digest = text_hash(own, inner.digest)
        self._text.append(text)

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        self._text.clear()
        if text:
            self.texts.append(text)

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.tag not in INLINE:
                self._end_block()
                element.end = len(self.texts)
                if element.end > element.first:
                    self._closed.append(element)
            self._open.pop()
            self._open_tags[element.tag] -= 1
            if self._open and element.kind != SURE:
                self._open[-1].digest = text_hash(f"{element.digest}", self._open[-1].digest)

    def _read(self, source: str) -> None:
        at = 0
        while match := _MARKUP.search(source, at):
            self._add_text(source[at:match.start()])
            at = match.end()
            closing, tag, attributes = match.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                if self._open_tags[tag]:
                    self._close(next(i for i in range(len(self._open) - 1, -1, -1) if self._open[i].tag == tag))
                continue
            if tag == "br":
                self._add_text(" ")
            if tag in VOID:
                if tag not in INLINE:
                    self._end_block()
                continue
            if tag not in INLINE:
                self._close_implied(tag)
                self._end_block()
            self._begin(tag, attributes)
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                self._close(len(self._open) - 1)
        self._add_text(source[at:])
        self._close(0)
        self._end_block()

    def _begin(self, tag: str, attributes: str) -> None:
        around = self._open[-1] if self._open else Element("", 0, PLAIN, False, 0)
        names = [n for m in _NAMED.findall(attributes) for n in "".join(m).split()] if attributes else []
        in_main = around.in_main or tag in MAIN
        kind = SURE if around.kind == SURE else furniture_kind(tag, names, in_main)
        # The text of a block runs on after a piece of furniture within it.
        if tag in INLINE and kind == NAMED:
            kind = SURE
        block = around.block if tag in INLINE else len(self._open)
        self._open.append(Element(tag, len(self.texts), kind, in_main, text_hash(tag), text_hash(" ".join([tag, *names])), block))
        self._open_tags[tag] += 1

    def _close_implied(self, tag: str) -> None:
        """End an open paragraph, or list item before the next one, that this block-level element can't stand in."""
        if self._open:
            at = self._open[-1].block
            other = self._open[at].tag
            if other == "p" or (other == tag and tag in ("li", "td", "th", "tr", "dt", "dd")):
                self._close(at)

    def _choose(self) -> None:
        """Keep the blocks of main text outside of furniture, and the elements that hold some of them."""
        main = covered([(e.first, e.end) for e in self._closed if e.tag in MAIN], len(self.texts))
        if not any(main):
            main = [True] * len(self.texts)
        before = [0, *accumulate(len(t) if m else 0 for t, m in zip(self.texts, main, strict=True))]
        small = [e for e in self._closed if before[e.end] - before[e.first] < NEARLY_ALL * before[-1]]
        gone = covered([(e.first, e.end) for e in small if e.kind == NAMED], len(self.texts))
        kept = [m and not g for m, g in zip(main, gone, strict=True)]
        place = [0, *accumulate(map(int, kept))]
        self.texts = [t for t, k in zip(self.texts, kept, strict=True) if k]
        found = [(e.digest, e) for e in self._closed] + [(e.named, e) for e in small if e.kind == HINTED]
        self.elements = [(digest >> 1, place[e.first], place[e.end]) for digest, e in found if place[e.first] < place[e.end]]


def covered(ranges: list[tuple[int, int]], count: int) -> list[bool]:
    """Which of ``count`` places lie in any of the ranges (end excluded)."""
    steps = [0] * (count + 1)
    for first, end in ranges:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:count])]


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next slash, question mark or hash, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def page_blocks(pages: DataFrame) -> DataFrame:
    """Per page row: row, page_id, url, host, a hash of its text (``content``), ``texts`` and ``elements`` as in ``Page``."""
    pages = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", host_of(F.col("url").cast("string")).alias("host"),
                         F.col("html").cast("string").alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            read = [Page(source or "") for source in batch.column("html").to_pylist()]
            columns = [pa.array([e[i] for p in read for e in p.elements], pa.int64()) for i in range(3)]
            offsets = pa.array([0, *accumulate(len(p.elements) for p in read)], pa.int32())
            elements = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, names=["element", "first", "end"]))
            content = [text_hash("\n".join(p.texts)) >> 1 for p in read]
            yield pa.record_batch({**{c: batch.column(c) for c in ("row", "page_id", "url", "host")}, "content": pa.array(content, pa.int64()),
                                   "texts": pa.array([p.texts for p in read], pa.list_(pa.string())), "elements": elements})

    return pages.mapInArrow(cut, f"row long, page_id {kinds['page_id']}, url {kinds['url']}, host string, content long,"
                                 " texts array<string>, elements array<struct<element:long,first:long,end:long>>")


def without_deleted(blocks: DataFrame) -> DataFrame:
    """Per row of texts and ``deleted`` ranges of them: page_id, url and the ``text`` that is left."""
    kinds = {f.name: f.dataType.simpleString() for f in blocks.schema}

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for texts, deleted in zip(batch.column("texts").to_pylist(), batch.column("deleted").to_pylist(), strict=True):
                gone = covered([(d["first"], d["end"]) for d in deleted or []], len(texts))
                left.append("\n".join(t for t, g in zip(texts, gone, strict=True) if not g))
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(left, pa.string())})

    return blocks.select("page_id", "url", "texts", "deleted").mapInArrow(
        join, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page row: page_id, url and its main ``text``, blocks joined by line feeds."""
    blocks = saved(page_blocks(pages), "blocks")
    # One row stands for all pages of a host with the same text.
    distinct = saved(blocks.where(F.size("texts") > 0).groupBy("host", "content").agg(F.min("row").alias("row")), "distinct")
    once = blocks.select("row", "host", F.explode(F.array_distinct("elements.element")).alias("element"))
    counts = once.join(distinct.select("row"), "row", "left_semi").groupBy("host", "element").agg(F.count("*").alias("n"))
    sizes = distinct.groupBy("host").agg(F.count("*").alias("pages"))
    template = counts.where(F.col("n") >= LEAST_PAGES).join(sizes, "host").where(F.col("n") >= TEMPLATE_SHARE * F.col("pages"))
    template = saved(template.select("host", "element"), "template")
    elements = blocks.select("row", "host", F.inline("elements"))
    shared = may_hold(elements, "element", bit_filter(template, "element")).join(template, ["host", "element"])
    deleted = saved(shared.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("deleted")), "deleted")
    return without_deleted(blocks.join(deleted, "row", "left"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
