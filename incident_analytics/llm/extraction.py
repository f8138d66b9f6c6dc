"""Main text of web pages, with a host-wide suffix array for pages that don't mark it.

A page's markup is read once. Text inside ``article`` or ``main`` is its body; menus, headers,
footers, sidebars, notices, adverts, forms and comments are not, wherever they stand. Pages
without such an element keep the blocks that are their own: the words outside bodies of all
pages of a host form token streams, a suffix array per batch finds runs of ``RUN_WORDS`` words
that recur, and their sightings are merged over all batches. Runs pass over the ends of blocks, so
that a menu of short entries is found as a whole. Blocks mostly covered by runs that stand on two
different pages of the host are boilerplate.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incident_analytics.llm.fm_index import suffix_array
from incident_analytics.llm.texts import annotate, struct_array
from incident_analytics.llm.url_filter import url_host
from incident_analytics.session import work_path
from incident_analytics.sources import write_table

RUN_WORDS = 8
#: Share of a block's words in repeated runs from which it is boilerplate.
COVERED = 0.5

# A tag's attributes up to its end; quotes count only around values. Nothing is read twice, so
# tags that never close take linear time. Such a tag reaches to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|))*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(script|style|noscript|template|textarea|select|button|iframe|svg|title)(?=[\s/>]).*?"
    r"(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
#: Words in a class, id or role that mark what is not main text, and words that only say where
#: or how it is laid out. A name such as ``site-footer`` must consist of both kinds alone.
_CHROME_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice "
    "notices comment comments sidebar menu nav navigation navbar breadcrumb breadcrumbs footer "
    "header related share sharing social newsletter subscribe popup modal complementary "
    "contentinfo".split())
_LAYOUT_WORDS = frozenset(
    "site page main global top bottom left right primary secondary mobile sticky reader user box "
    "bar block buttons area section container wrapper wrap inner outer widget list item items "
    "links posts articles stories slot unit".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BODY = {"article", "main"}
_CHROME = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog"}
_BLOCKS = _BODY | _CHROME | _HEADINGS | {
    "div", "section", "ul", "ol", "table", "body", "figure", "p", "li", "tr", "td", "th", "pre",
    "blockquote", "dl", "dt", "dd", "hr", "figcaption", "address", "html"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# Elements that end where the next of them starts, with the elements that hold them.
_LIST = ("ul", "ol", "menu")
_ITEMS = {"li": (("li",), _LIST), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
          "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table", "tr")),
          "th": (("td", "th"), ("table", "tr"))}


def is_chrome(tag: str, attributes: str) -> bool:
    """Whether an element is a menu, advert, notice or the like by its name, class, id or role."""
    if tag in _CHROME:
        return True
    if tag in ("html", "body") or "=" not in attributes:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for token in value.strip("\"'").lower().split():
                words = set(re.split(r"[-_]+", token)) - {""}
                marks = words & _CHROME_WORDS
                if tag in _HEADINGS:
                    marks.discard("header")
                if marks and words <= _CHROME_WORDS | _LAYOUT_WORDS:
                    return True
    return False


class _Elements:
    """The open elements of a page with the zone their text belongs to."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, str]] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def zone(self) -> str:
        return self.stack[-1][1] if self.stack else "open"

    def last(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element of these, or -1."""
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def open(self, tag: str, zone: str) -> None:
        self.places.setdefault(tag, []).append(len(self.stack))
        if tag in _BLOCKS:
            self.blocks.append(len(self.stack))
        self.stack.append((tag, zone))

    def close(self, place: int) -> None:
        """Close the element at this place and all within it."""
        while len(self.stack) > place:
            tag = self.stack.pop()[0]
            self.places[tag].pop()
            if tag in _BLOCKS:
                self.blocks.pop()

    def start(self, tag: str) -> None:
        """Close the elements that end where this one starts."""
        if tag in _BLOCKS and (at := self.last(("p",))) >= 0:
            self.close(at)
        if tag in _ITEMS:
            same, holders = _ITEMS[tag]
            if (at := self.last(same)) > self.last(holders):
                self.close(at)

    def end(self, tag: str) -> None:
        """Close the element that an end tag refers to; one without such an element is ignored."""
        at = self.last((tag,))
        limit = self.last(_ITEMS[tag][1]) if tag in _ITEMS else -1
        if tag not in _BLOCKS and self.blocks:
            limit = self.blocks[-1]
        if at > limit:
            self.close(at)


def page_blocks(page: str) -> tuple[list[str], list[str], list[str], bool]:
    """Blocks of the body, open blocks and boilerplate blocks, and whether there is a body."""
    found: dict[str, list[str]] = {"body": [], "open": [], "chrome": []}
    parts: dict[str, list[str]] = {zone: [] for zone in found}
    elements = _Elements()
    seen, at = False, 0

    def close() -> None:
        for zone, texts in parts.items():
            if texts:
                text = " ".join(html.unescape("".join(texts)).split())
                if text:
                    found[zone].append(text)
                texts.clear()

    for token in _TOKEN.finditer(page):
        zone = elements.zone()
        if at < token.start():
            parts[zone].append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "br":
            parts[zone].append(" ")
        if tag in _BLOCKS:
            close()
        if not tag:
            continue
        if token[2]:
            elements.end(tag)
            continue
        elements.start(tag)
        if tag in _VOID or token[4].endswith("/"):
            continue
        zone = elements.zone()
        chrome = zone == "chrome" or is_chrome(tag, token[4])
        seen |= tag in _BODY and not chrome
        elements.open(tag, "chrome" if chrome else "body" if tag in _BODY else zone)
    parts[elements.zone()].append(page[at:])
    close()
    return found["body"], found["open"], found["chrome"], seen


def _windows(words: list[bytes]) -> np.ndarray:
    """A hash of every run of ``RUN_WORDS`` words."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    total = np.zeros(max(0, len(words) - RUN_WORDS + 1), np.uint64)
    for i in range(RUN_WORDS):
        total = (total ^ hashes[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(31)
    return total.view(np.int64)


def _repeated_runs(parsed: DataFrame) -> DataFrame:
    """Runs (``host``, ``run``) outside the bodies that stand on different pages of a host."""
    def sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, list[tuple[int, list[bytes]]]] = {}
            for host, page, text in zip(*(c.to_pylist() for c in batch.columns)):
                hosts.setdefault(host, []).append((page, text.encode().split()))
            out: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]] = []
            for host, pages in hosts.items():
                runs = [_windows(words) for _, words in pages]
                run = np.concatenate([np.append(r, np.zeros(RUN_WORDS, np.int64)) for r in runs])
                inside = np.concatenate([np.arange(len(r) + RUN_WORDS) < len(r) for r in runs])
                owner = np.repeat([p for p, _ in pages], [len(r) + RUN_WORDS for r in runs])
                ids = np.unique(run, return_inverse=True)[1]
                order = suffix_array(np.where(inside, ids, len(run) + np.arange(len(run))))
                order = order[inside[order]]
                if len(order):
                    first = np.flatnonzero(np.append(True, np.diff(run[order]) != 0))
                    out.append((host, run[order][first],
                                np.minimum.reduceat(owner[order], first),
                                np.maximum.reduceat(owner[order], first)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, r, _, _ in out for _ in range(len(r))], pa.string()),
                 *(pa.array(np.concatenate([x[i] for x in out] or [np.zeros(0, np.int64)]))
                   for i in (1, 2, 3))], ["host", "run", "low", "high"])

    return (parsed.select("host", "page", "outside")
            .mapInArrow(sightings, "host string, run bigint, low bigint, high bigint")
            .groupBy("host", "run").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .where("low != high").select("host", "run"))


def _own_blocks(parsed: DataFrame) -> DataFrame:
    """``row`` and ``own``, the text of the open blocks that repeated runs mostly don't cover."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, row, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                parts = [block.encode().split() for block in blocks]
                runs = _windows([word for words in parts for word in words]).tolist()
                first = 0
                for n, words in enumerate(parts):
                    last = first + len(words)
                    rows += [(host, row, n, len(words), max(i, first) - first,
                              min(i + RUN_WORDS, last) - first, runs[i])
                             for i in range(max(0, first - RUN_WORDS + 1), min(last, len(runs)))]
                    first = last
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("host", "row", "block", "words", "start", "stop", "run"), r))
                 for r in rows],
                pa.schema([("host", pa.string())] + [(c, pa.int64()) for c in (
                    "row", "block", "words", "start", "stop", "run")]))

    bare = parsed.where(~F.col("has_body"))
    runs = bare.select("host", "row", "open").mapInArrow(
        split, "host string, row bigint, block bigint, words bigint, start bigint, stop bigint, "
        "run bigint")
    hits = (runs.join(_repeated_runs(parsed), ["host", "run"])
            .groupBy("row", "block", "words")
            .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("places")))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("stop"))
    covered = F.aggregate("places", zero, lambda acc, x: F.struct(
        (acc["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(acc["stop"], x["start"])))
        .alias("n"), F.greatest(acc["stop"], x["stop"]).alias("stop")))["n"]
    boilerplate = (hits.where(covered >= COVERED * F.col("words")).groupBy("row")
                   .agg(F.collect_set("block").alias("drop")))
    kept = F.filter("open", lambda _, i: F.col("drop").isNull() | ~F.array_contains(
        F.col("drop"), i.cast("bigint")))
    return bare.join(boilerplate, "row", "left").select(
        "row", F.array_join(kept, "\n\n").alias("own"))


def extract_text(pages: DataFrame, page: str = "html", url: str = "url",
                 keep: list[str] | None = None) -> DataFrame:
    """Extract the main text of every page.

    Returns ``record`` (the ``keep`` columns) and ``text``: blocks in page order with an empty
    line between them, character references decoded and white space inside a block as single
    spaces. Null and empty pages, and pages with nothing of their own, give the empty text.
    Pages with a null URL share the host ``''``. Copies of a page don't make its text
    boilerplate. Repeated rows are extracted one by one.
    """
    def compute(texts: list[bytes]) -> pa.StructArray:
        found = [page_blocks(x.decode()) for x in texts]
        return struct_array(
            body=pa.array(["\n\n".join(f[0]) for f in found], pa.string()),
            open=pa.array([[] if f[3] else f[1] for f in found], pa.list_(pa.string())),
            outside=pa.array([" ".join(f[2] + f[1]) for f in found], pa.string()),
            has_body=pa.array([f[3] for f in found], pa.bool_()))

    names = list(pages.columns if keep is None else keep)
    rows = pages.select(F.struct(
        F.struct(*[pages[f"`{n}`"] for n in names]).alias("kept"),
        url_host(pages[f"`{url}`"]).alias("host"),
        F.xxhash64(pages[f"`{page}`"]).alias("page")).alias("source"),
        pages[f"`{page}`"].alias("html"))
    parsed = annotate(rows, "html", compute, "struct<body:string,open:array<string>,"
                      "outside:string,has_body:boolean>", ["source"])
    parsed = write_table(parsed.select("record.source.*", "result.*").withColumn(
        "row", F.monotonically_increasing_id()), work_path(pages.sparkSession, "parsed"))
    marked = parsed.where("has_body").select(F.col("kept").alias("record"),
                                             F.col("body").alias("text"))
    bare = parsed.where("not has_body").select("row", F.col("kept").alias("record"))
    return marked.unionByName(bare.join(_own_blocks(parsed), "row")
                              .select("record", F.col("own").alias("text")))
