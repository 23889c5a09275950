"""Main text of web pages: structure where the page declares it, page differencing elsewhere.

A page becomes lines, one per block, each in a zone: article, main part, page furniture, or
undeclared.  Pages are then sorted by host and URL path, and each is aligned with the nearest
different page of its host by the longest common subsequence of lines.  What both share is
template and goes, except inside an article element: mirrored articles agree there, too.
Copies and near copies of a page say nothing about its template and are passed over.

A null page has no lines and its text is empty.  Pages without a usable URL are not paired.
A host's page is paired within its sorted range; one without a different page there keeps its
lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.words import slices

ARTICLE, MAIN, UNDECLARED, FURNITURE = 3, 2, 1, 0
#: Pages that share this part of their text, or more, are copies of each other.
COPIED = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|title|iframe|textarea)\b"
    r"[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
#: These end text inside a block by a space.
_SPACES = frozenset(["br", "td", "th", "img", "wbr"])
_FURNITURE = frozenset("aside audio button canvas dialog footer form menu nav object select svg video".split())
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
#: Words in an element's class, id or role that name reader comments.
_COMMENTS = re.compile(r"(?<![a-z])(?:comments?|replies|reply|respond|disqus)(?![a-z])", re.IGNORECASE)
#: Words that name other page furniture.
_FURNISHED = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|footer|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|related|search|share|sharing|"
    r"sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?![a-z])",
    re.IGNORECASE,
)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.IGNORECASE)


def _zone(tag: str, attributes: str, around: int, fixed: bool) -> tuple[int, bool]:
    """Zone of an element's text, and whether nothing inside can change it."""
    if fixed:
        return around, True
    if tag in _FURNITURE or (tag == "header" and around < MAIN):
        return FURNITURE, True
    if attributes and tag not in ("html", "body"):
        names = " ".join(_NAMED.findall(attributes))
        if _HIDDEN.search(_NAMED.sub("", attributes)) or _COMMENTS.search(names):
            return FURNITURE, True
        if tag not in ("article", "main") and _FURNISHED.search(names):
            return FURNITURE, False
    if tag == "article":
        return ARTICLE, False
    return (max(MAIN, around), False) if tag == "main" else (around, False)


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The page's blocks of text, white space made single spaces, and their zones."""
    lines, zones, pieces = [], [], []
    stack: list[tuple[str, int, bool]] = [("", UNDECLARED, False)]

    def end_block() -> None:
        if pieces:
            line = " ".join(unescape("".join(pieces)).split())
            pieces.clear()
            if line:
                lines.append(line)
                zones.append(stack[-1][1])

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in _BLOCKS:
            end_block()
        elif tag in _SPACES:
            pieces.append(" ")
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                if stack[-1][1] != stack[depth - 1][1]:
                    end_block()
                del stack[depth:]
        elif tag not in _VOID:
            if tag in ("p", "li") and stack[-1][0] == tag:
                stack.pop()
            zone = _zone(tag, token[4], *stack[-1][1:])
            if zone[0] != stack[-1][1]:
                end_block()
            # Text never nests deeper than elements change zones, whatever stays unclosed.
            if tag in _BLOCKS or zone != stack[-1][1:]:
                stack.append((tag, *zone))
    pieces.append(html[at:])
    end_block()
    return lines, zones


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence with ``other``.

    Rows of the usual table are kept as bits of one number each; a 0 bit is where the
    length grows.
    """
    common = set(one) & set(other)
    mine = [i for i, line in enumerate(one) if line in common]
    theirs = [line for line in other if line in common]
    places: dict[str, int] = {}
    for i, line in enumerate(theirs):
        places[line] = places.get(line, 0) | (1 << i)
    full = (1 << len(theirs)) - 1
    rows = [full]
    for i in mine:
        match = rows[-1] & places[one[i]]
        rows.append(((rows[-1] + match) | (rows[-1] - match)) & full)
    found, row, column = set(), len(mine), len(theirs)
    while row and column:
        if rows[row] >> (column - 1) & 1:
            column -= 1
        elif rows[row - 1] >> (column - 1) & 1:
            row, column = row - 1, column - 1
            found.add(mine[row])
        else:
            row -= 1
    return found


def _body(lines: list[str], zones: list[int]) -> Counter[str]:
    """Lines of the page's most telling zone, with how often each occurs."""
    zone = max(zones, default=UNDECLARED)
    return Counter(line for line, of in zip(lines, zones, strict=True) if of == zone)


def are_copies(one: Counter[str], other: Counter[str]) -> bool:
    """Whether two pages have the same text, or nearly so."""
    size, shared = (sum(len(line) * n for line, n in x.items()) for x in (one + other, one & other))
    return 2 * shared >= COPIED * size


def _main_text(lines: list[str], zones: list[int], near: list[str] | None) -> str:
    zone = max(zones, default=UNDECLARED)
    if zone == ARTICLE:
        kept = range(len(lines))
    else:
        template = shared_lines(lines, near) if near else set()
        kept = [i for i in range(len(lines)) if i not in template]
    return "\n".join(lines[i] for i in kept if zones[i] == zone and zone != FURNITURE)


def main_texts(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """One row per page: key, url and the main ``text``."""

    def to_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "html")):
            found = [page_lines(page.as_py() or "") for page in part.column("html")]
            lines = pa.array([x[0] for x in found], pa.list_(pa.string()))
            zones = pa.array([x[1] for x in found], pa.list_(pa.int32()))
            kept = [part.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, lines, zones], names=[*names, "lines", "zones"])

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Neighbours that are copies wait together until a different page is known.
        before: tuple | None = None
        waiting: list[tuple] = []

        def closeness(one: tuple, other: tuple) -> int:
            a, b = one[3] or "", other[3] or ""
            return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

        def text_of(page: tuple, after: tuple | None) -> str:
            near = None
            if page[2] is not None and ARTICLE not in page[5]:
                others = [x for x in (before, after) if x and x[2] == page[2] and not are_copies(page[6], x[6])]
                near = max(others, key=lambda other: closeness(page, other), default=None)
            return _main_text(page[4], page[5], near[4] if near else None)

        def waits_with(page: tuple, last: tuple) -> bool:
            if page[2] is None or page[2] != last[2] or (ARTICLE in page[5] and ARTICLE in last[5]):
                return False
            return are_copies(page[6], last[6])

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [()] * 3
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], result)

        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            out: list[tuple] = []
            for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                page = (*row, _body(row[4], row[5]))
                if waiting and not waits_with(page, waiting[-1]):
                    out += [(*x[:2], text_of(x, page)) for x in waiting]
                    before, waiting = waiting[-1], []
                if waiting and page[4:6] == waiting[-1][4:6]:
                    page = (*page[:4], *waiting[-1][4:])  # equal lines are kept once
                waiting.append(page)
            yield as_batch(out)
        yield as_batch([(*x[:2], text_of(x, None)) for x in waiting])

    rows = pages.select(
        pages[key].cast("long").alias("key"),
        pages[url].alias("url"),
        F.lower(F.try_parse_url(pages[url], F.lit("HOST"))).alias("host"),
        F.try_parse_url(pages[url], F.lit("PATH")).alias("path"),
        pages[html].alias("html"),
    )
    names = ["key", "url", "host", "path"]
    result, kinds = ["key", "url", "text"], [pa.int64(), pa.string(), pa.string()]
    order = ["host", "path", "url", "key"]
    lined = rows.mapInArrow(to_lines, "key long, url string, host string, path string, lines array<string>, zones array<int>")
    return (
        lined.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(difference, "key long, url string, text string")
        .withColumnRenamed("key", key)
    )
