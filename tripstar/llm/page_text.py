"""Main text of web pages, with the help of a style tree for every site.

Pages of one host share their frame. Each element of a page is a branch, named
by the tags and classes that lead to it. Merged over a host, a branch whose
content and layout hardly vary from page to page carries little information, so
it belongs to the frame: its importance is the entropy of what pages show there.
That holds inside a marked article too, where adverts and notices stand between
paragraphs. Elements whose tag or class already says what they are go as well.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_workspace

# A branch needs so many pages to be judged, and goes below this importance (0 to 1).
LEAST_PAGES = 4
IMPORTANCE = 0.4
# Share of the weight that the entropy of the layout has; that of the content has the rest.
LAYOUT_WEIGHT = 0.2
BROADCAST_BRANCHES = 100_000

FRAME_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "template", "noscript", "iframe", "button", "select", "head", "figure", "svg", "object"}
FRAME_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "login masthead menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
MAIN_TAGS = {"article", "main"}
INLINE_TAGS = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY_TAGS = set("area base br col embed hr img input link meta param source track".split())
# A new element of these closes an open one of the same kind.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Branch(NamedTuple):
    """All elements of a page at one place of the style tree: their blocks, and digests of both aspects."""

    path: str
    spans: list[tuple[int, int]]
    content: int
    layout: int


class Page(NamedTuple):
    """The blocks of a page, whether each may be main text, and the branches that hold them."""

    blocks: list[str]
    main: list[bool]
    branches: list[Branch]


class _Element:
    def __init__(self, tag: str, path: str, frame: bool, main: bool, first: int):
        self.tag, self.path, self.frame, self.main, self.first = tag, path, frame, main, first
        self.children: list[str] = []


def _digest(parts: Iterable[str]) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) >> 1


def parse(source: str) -> Page:
    """The blocks and branches of a page, without elements that are frame by tag or class.

    If the page marks an article, only blocks inside it may be main text. Broken
    markup is read as far as it goes: a tag that never closes ends with the page.
    """
    found, marked = [], []
    places: dict[str, tuple[list[tuple[int, int]], list[str]]] = {}
    stack = [_Element("", "", False, False, 0)]
    run: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text and not stack[-1].frame:
            found.append(text)
            marked.append(stack[-1].main)

    def close(depth: int) -> None:
        while len(stack) > depth:
            element = stack.pop()
            if len(found) > element.first and element.tag not in ("", "html", "body"):
                spans, layouts = places.setdefault(element.path, ([], []))
                spans.append((element.first, len(found)))
                layouts.append(" ".join(element.children))

    at = 0
    for token in _TOKEN.finditer(source):
        run.append(source[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag or tag in INLINE_TAGS:
            continue
        end_block()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                close(depth)
        elif tag not in EMPTY_TAGS and not token[4].endswith("/"):
            if tag in SELF_CLOSING and stack[-1].tag == tag:
                close(len(stack) - 1)
            above = stack[-1]
            names = " ".join(n.strip("\"'") for n in _NAMES.findall(token[4])).lower()
            frame = above.frame or tag in FRAME_TAGS or (tag == "header" and not above.main)
            frame = frame or (tag not in ("html", "body") and not FRAME_WORDS.isdisjoint(re.split(r"[^a-z]+", names)))
            above.children.append(tag)
            path = f"{above.path}/{tag}" + (f".{re.sub(r'[^a-z]+', '.', names)}" if names else "")
            stack.append(_Element(tag, path[-300:], frame, above.main or tag in MAIN_TAGS, len(found)))
    run.append(source[at:] if not source.startswith("<", at) else "")
    end_block()
    close(0)
    branches = [
        Branch(path, spans, _digest(text for first, last in spans for text in found[first:last]), _digest(layouts))
        for path, (spans, layouts) in places.items()
    ]
    return Page(found, marked if any(marked) else [True] * len(found), branches)


def main_text(source: str | None, frame: set[str]) -> str:
    """Text of a page without the branches in ``frame``; a branch with most of the text stays."""
    page = parse(source or "")
    keep = np.array(page.main, bool)
    lengths = np.where(keep, [len(text) for text in page.blocks], 0)
    for branch in page.branches:
        if branch.path in frame:
            held = np.zeros(len(keep), bool)
            for first, last in branch.spans:
                held[first:last] = True
            if 2 * lengths[held].sum() <= lengths.sum():
                keep[held] = False
    return "\n".join(text for text, stays in zip(page.blocks, keep, strict=True) if stays)


def style_tree(pages: DataFrame) -> DataFrame:
    """Rows (host, path, pages, importance): every branch of every site with enough pages.

    Pages of a site with the same main text count once: copies of an article
    under several addresses do not make it a part of the frame.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = parse(source or "")
                text = _digest(block for block, main in zip(page.blocks, page.main, strict=True) if main)
                rows += [(host, branch.path, text, branch.content, branch.layout) for branch in page.branches]
            columns = list(zip(*rows, strict=True)) or [[], [], [], [], []]
            kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "path", "text", "content", "layout"]
            )

    branches = pages.select("host", "html").mapInArrow(run, "host string, path string, text long, content long, layout long")
    branches = branches.groupBy("host", "path", "text").agg(F.min("content").alias("content"), F.min("layout").alias("layout"))
    aspects = branches.select("host", "path", F.explode(F.array(*(F.struct(F.lit(a).alias("aspect"), F.col(a).alias("seen")) for a in ("content", "layout")))).alias("x"))
    counts = aspects.groupBy("host", "path", "x.aspect", "x.seen").agg(F.count("*").alias("n"))
    # Entropy of n pages, as a share of the most there can be: ln(total) - sum(n ln n) / total.
    entropy = counts.groupBy("host", "path", "aspect").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("s")).where(F.col("pages") >= LEAST_PAGES)
    share = 1 - F.col("s") / F.col("pages") / F.log("pages")
    weight = F.when(F.col("aspect") == "layout", LAYOUT_WEIGHT).otherwise(1 - LAYOUT_WEIGHT)
    return entropy.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.sum(share * weight).alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text): the main text of every page, empty if it has none.

    ``pages`` needs page_id, url and html; other columns are ignored. Null
    pages count as empty, and pages without a host in their url as one site.
    """
    spark = pages.sparkSession
    folder = new_workspace(spark, "page-text")
    placed = pages.select("page_id", "url", "html", F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]*)", 1), F.lit(""))).alias("host"))
    frames = style_tree(placed).where(F.col("importance") < IMPORTANCE)
    frames.groupBy("host").agg(F.collect_list("path").alias("frame")).write.parquet(f"{folder}/frames")
    frames = spark.read.parquet(f"{folder}/frames")
    if (frames.agg(F.sum(F.size("frame"))).first()[0] or 0) <= BROADCAST_BRANCHES:
        frames = F.broadcast(frames)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                few = batch.slice(at, 500)
                texts = [main_text(s, set(f or ())) for s, f in zip(few.column("html").to_pylist(), few.column("frame").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([few.column("page_id"), few.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    fields = [placed.schema["page_id"], placed.schema["url"], T.StructField("text", T.StringType())]
    return placed.join(frames, "host", "left").select("page_id", "url", "html", "frame").mapInArrow(run, T.StructType(fields))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the ``pages`` table and its length in code points."""
    texts = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
