"""The main text of web pages, by their markup and by what neighbouring pages share.

Pages are paired with the page of the nearest URL path on the same host. Copies are passed
over, as they share all lines, and so are pages without open lines. Their lines are aligned by a longest common subsequence, and shared lines are page furniture. Two things
are decided by markup first, because differencing gets them wrong: menus, adverts and
footers can differ from page to page, and an article can stand on two pages. So marked
furniture always goes, lines inside an article always stay, and differencing decides on
all lines that the markup leaves open.

Defined results: a null or empty page has an empty text; a page without a host, or alone
on its host but for copies, has no partner and keeps its open lines; repeated rows are
separate pages; ids are numbers or text and may be null.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import islice
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .ordering import deal_beside_unlike

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|iframe|svg|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S | re.I)
# Elements that never are part of the text, and those that are so outside an article only.
FURNITURE = frozenset("nav footer aside form button select menu dialog".split())
OUTSIDE = frozenset(["header"])
ARTICLE = frozenset(["article", "main"])
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark picture q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark furniture. Inside an article they do so only as a whole name, alone or with a word for a part of a page.
_MARKS = ("(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|nav|navbar|"
          "navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe|widget)")
_PARTS = "(?:[-_](?:area|bar|block|box|buttons?|container|form|items?|links?|list|section|slot|unit|widget|wrapper))?"
_MARKED = re.compile(rf"\b(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z]){_MARKS}(?![a-z])", re.I)
_MARKED_WHOLE = re.compile(rf"\b(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?{_MARKS}{_PARTS}(?=[\"'\s>]|$)", re.I)


# Elements that may wrap the article although they are marked or a form; navigation and the like never do.
LANDMARKS = (FURNITURE | OUTSIDE) - {"form"}
# Start tags that end an open element whose end tag may be left out: which ones, and within which elements.
_ITEMS, _CELLS, _GROUPS = frozenset(["dt", "dd"]), frozenset(["td", "th"]), frozenset(["thead", "tbody", "tfoot"])
_TABLE = frozenset(["table"])
ENDS = {"li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])), **dict.fromkeys(_ITEMS, (_ITEMS, frozenset(["dl"]))),
        **dict.fromkeys(_CELLS, (_CELLS, _TABLE)), "tr": (frozenset(["tr"]), _TABLE), **dict.fromkeys(_GROUPS, (_GROUPS | {"tr"}, _TABLE))}
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
                   "header hgroup hr li main menu nav ol p pre search section summary table ul dt dd".split())


def element_ends(tokens: list[re.Match], length: int) -> dict[int, tuple[int, bool]]:
    """For the place of each start tag: where its element ends, by its end tag or implicitly, and whether it holds an article."""
    ends: dict[int, tuple[int, bool]] = {}
    stack: list[tuple[str, int, int]] = []  # tag, place, articles begun up to it
    opened: dict[str, list[int]] = {}  # the places in the stack of each tag
    blocks: list[int] = []
    articles = 0

    def last(tags: frozenset[str]) -> int:
        return max((opened[t][-1] for t in tags if opened.get(t)), default=-1)

    def close(depth: int, inner: int, outer: int) -> None:
        while len(stack) > depth:
            tag, start, before = stack.pop()
            opened[tag].pop()
            if blocks and blocks[-1] == len(stack):
                blocks.pop()
            ends[start] = (outer if len(stack) == depth else inner, articles > before)

    for m in tokens:
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            at = opened[tag][-1] if opened.get(tag) else -1
            if at >= 0 and (tag not in INLINE or not blocks or at > blocks[-1]):
                close(at, m.start(), m.end())
            continue
        if tag in ENDS_P and opened.get("p"):
            close(opened["p"][-1], m.start(), m.start())
        if tag in ENDS:
            ended, within = ENDS[tag]
            limit = last(within)
            open_now = [opened[t][-1] for t in ended if opened.get(t) and opened[t][-1] > limit]
            if open_now:
                close(min(open_now), m.start(), m.start())
        if tag not in EMPTY:
            articles += tag in ARTICLE
            opened.setdefault(tag, []).append(len(stack))
            if tag not in INLINE:
                blocks.append(len(stack))
            stack.append((tag, m.start(), articles))
    close(0, length, length)
    return ends


def page_lines(html: str) -> list[tuple[bool, str]]:
    """The lines of a page that are not marked as furniture; true for those inside an article.

    A marked element that wraps the article is no furniture. Inside an ``article``, nested ones are comments.
    """
    lines: list[tuple[bool, str]] = []
    buffer: list[str] = []
    depth, inner, at = 0, 0, 0
    tokens = list(_TOKEN.finditer(html))
    ends = element_ends(tokens, len(html))

    def flush() -> None:
        line = " ".join(unescape("".join(buffer)).split())
        if line:
            lines.append((depth > 0, line))
        buffer.clear()

    for m in tokens:
        if m.start() < at:  # inside furniture
            continue
        if m.start() > at:
            buffer.append(html[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, closing = m["tag"].lower(), bool(m["close"])
        marked = m["rest"] and (_MARKED_WHOLE if depth else _MARKED).search(m["rest"])
        if tag in INLINE and not marked:
            continue
        flush()
        if closing:
            depth -= tag in ARTICLE and depth > 0
            inner -= tag == "article" and inner > 0
            continue
        if tag not in EMPTY and tag not in ("html", "body") and (
                tag in FURNITURE or tag in OUTSIDE and not depth or tag not in ARTICLE and marked):
            end, wraps = ends[m.start()]
            if tag in LANDMARKS or inner or not wraps:
                at = end
                continue
        depth += tag in ARTICLE
        inner += tag == "article"
    buffer.append(html[at:])
    flush()
    return lines


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """The places in ``one`` of a longest common subsequence with ``other``.

    Each row of the alignment table is one integer with a bit per line of ``other``.
    """
    masks: dict[str, int] = {}
    for j, line in enumerate(other):
        masks[line] = masks.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    row, table = full, []
    for line in one:
        match = row & masks.get(line, 0)
        row = (row + match | row - match) & full
        table.append(row)
    found, i, j = set(), len(one), len(other)
    while i and j:
        if table[i - 1] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if not i or table[i - 1] >> j - 1 & 1:
                found.add(i)
                j -= 1
    return found


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: the id, the URL, ``text`` and ``n_chars``, its length in code points."""
    def open_lines(lines: list[tuple[bool, str]]) -> list[str]:
        return [line for inside, line in lines if not inside]

    def kinds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [page_lines(html.as_py() or "") for html in batch.column(1)]
            kind = [xxhash.xxh3_64_intdigest(repr(lines).encode()) - 2**63 if open_lines(lines) else None for lines in pages]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kind, pa.int64())], names=["k", "kind"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        before, copies, same = None, [], []  # copies of one page, which wait for the next page that differs, and their lines
        for batch in batches:
            for i, url, place, side, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lines = page_lines(html or "")
                if not open_lines(lines):
                    if side == 0:
                        yield i, url, " ".join(line for _, line in lines)
                    continue
                if copies and lines != same:
                    yield from main_texts(copies, same, before, (place, open_lines(lines)))
                    before, copies = (copies[-1][2], open_lines(same)), []
                same = lines
                copies.append((i, url, place, side))
        yield from main_texts(copies, same, before, None)

    def main_texts(copies: list[tuple], lines: list[tuple[bool, str]], before: tuple | None, after: tuple | None) -> Iterator[tuple]:
        found: dict[str | None, str] = {}
        for i, url, place, side in copies:
            if side:
                continue
            host = place.partition("\t")[0] + "\t"
            same_host = [p for p in (after, before) if p and len(host) > 1 and p[0].startswith(host)]
            partner = max(same_host, key=lambda p: len(commonprefix([p[0], place])), default=(None, []))
            if partner[0] not in found:
                found[partner[0]] = main_text(lines, partner[1])
            yield i, url, found[partner[0]]

    def main_text(lines: list[tuple[bool, str]], other: list[str]) -> str:
        shared, kept, k = shared_lines(open_lines(lines), other), [], -1
        for inside, line in lines:
            k += not inside
            if inside or k not in shared:
                kept.append(line)
        return " ".join(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = texts(batches)
        while out := [(i, url, text, len(text)) for i, url, text in islice(found, 500)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

    names = [id_col, url_col, "text", "n_chars"]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64()]
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.lower(F.regexp_extract(url, parts, 1))
    # The id makes the key unique, so that no range is larger for a URL that stands on many rows.
    key = F.concat_ws("\t", host, F.regexp_extract(url, parts, 2), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    wanted = pages.select(F.col(id_col).cast("string").alias("id"), F.col(url_col).alias("url"), key.alias("place"),
                          F.col(html_col).alias("html"))
    found = cut_lineage(wanted.select("place", "html").mapInArrow(kinds_of, "k string, kind long"))
    return deal_beside_unlike(wanted, F.col("place"), found).select("id", "url", "place", "_side", "html") \
        .mapInArrow(run, f"`{id_col}` string, `{url_col}` string, text string, n_chars long") \
        .withColumn(id_col, F.col(id_col).cast(pages.schema[id_col].dataType))
