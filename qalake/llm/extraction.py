"""Main text of web pages, by differencing each page with its nearest neighbour.

Pages of a host are sorted by URL path. Text lines that a page shares with the nearer of its
two neighbours, aligned by longest common subsequence, come from the site's template and are
deleted. Elements and class names that say what they hold (menus, adverts, forms, comments)
go first, because their text often differs from page to page.

A site also publishes copies. So the page is compared with all pages up to two places away, and
the one that shares least with it shows the template. A nearest neighbour that shares over three
quarters of what is left then is a copy, and the page is differenced with that other page instead.

Where a page marks an article, shared lines inside it are deleted only if they are nothing but
links, because articles of a site quote the same paragraphs. Lines outside it are text too
unless they are shared, because some pages mark only teasers.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from qalake.llm.batches import for_texts, map_rows

_OTHER = (r"<!--.*?(?:-->|\Z)|<![^>]*+>|<\?[^>]*+>"
          r"|<(script|style|noscript|template|textarea|svg|title)\b.*?(?:</\1\s*+>|\Z)"
          r"|<(/?)([a-z][a-z0-9:-]*+)")
#: What follows if none of these tags ends: the start of one that never does.
_OPEN = r"|(?P<open><(?:/?[a-z]|[!?]))"
_TAG = re.compile(_OTHER + r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>" + _OPEN, re.I | re.S)
_TAG_WITHOUT_QUOTES = re.compile(_OTHER + r"([^>]*+)>" + _OPEN, re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
                    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split())
_NEVER_TEXT = frozenset("aside button dialog footer form head iframe menu nav object select".split())
#: Words in class, id and role attributes that name something other than the article.
_BOILERPLATE = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
                         "consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation "
                         "newsletter notice notices popup promo promoted related respond search share sharing sidebar signup "
                         "social sponsor sponsored subscribe toolbar".split())
#: Words that add no subject of their own to a name, as in ``comment-list`` or ``related-posts``.
_LAYOUT = frozenset("area articles bar block body bottom box button buttons container content form group header icons inner "
                    "item items left link links list main module nav outer page panel post posts right section site slot stories text "
                    "title top unit user widget wrap wrapper".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

LINK, PLAIN, ARTICLE = 0, 1, 2
#: Equal lines of another page that a line has on average before they are taken all at once.
_OFTEN = 64
#: How far away in the order of URLs a page is still compared.
REACH = 2


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article.

    A class, id or role says so by any of its words. Within an article all of them must fit:
    ``comment-list`` goes, but ``related-work`` may be a part of the text."""
    if tag in _NEVER_TEXT:
        return True
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split() if "=" in attributes else ()
    if tag in ("article", "main", "body", "html"):
        return any(n in _BOILERPLATE for n in names)
    parts = [[x for x in re.split("[-_]+", n) if x] for n in names]
    return any(any(x in _BOILERPLATE for x in name) and (not in_article or all(x in _BOILERPLATE or x in _LAYOUT for x in name))
               for name in parts)


def _tags(page: str) -> Iterator[re.Match]:
    """Tags, comments and elements without text, in one pass over the page.

    If a tag never ends because a quote stays open, that tag and all later ones end at their
    next ``>``. If there is none, the rest is text."""
    at = 0
    for pattern in (_TAG, _TAG_WITHOUT_QUOTES):
        for token in pattern.finditer(page, at):
            if token["open"]:
                at = token.start()
                break
            yield token
        else:
            return


def page_lines(page: str) -> list[tuple[str, int]]:
    """Text lines of a page outside of boilerplate elements, with their kind.

    Unclosed elements end with what holds them; text in a page header counts only inside an
    article, and there only its headings. Character references are decoded and white space
    within a line becomes one space. The time taken grows with the page's length, however
    damaged its tags are."""
    lines: list[tuple[str, int]] = []
    stack: list[tuple[str, bool]] = []
    opened: Counter[str] = Counter()
    pieces: list[str] = []
    hidden = headings = 0
    only_links = True

    def flush() -> None:
        nonlocal only_links
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            lines.append((text, LINK if only_links else ARTICLE if opened["article"] or opened["main"] else PLAIN))
        pieces.clear()
        only_links = True

    at = 0
    for token in chain(_tags(page), [None]):
        text = page[at:token.start() if token else len(page)]
        if text and not hidden and (not opened["header"] or headings and (opened["article"] or opened["main"])):
            pieces.append(text)
            only_links &= opened["a"] > 0 or text.isspace()
        if token is None:
            break
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            flush()
        elif tag in ("br", "td", "th"):
            pieces.append(" ")
        if token[2]:
            while opened[tag]:
                top, drop = stack.pop()
                opened[top] -= 1
                hidden -= drop
                headings -= top in _HEADINGS
                if top == tag:
                    break
        elif tag not in _VOID and not token[4].endswith("/"):
            if tag in ("p", "li") and stack and stack[-1] == (tag, False):
                stack.pop()
                opened[tag] -= 1
            drop = _is_boilerplate(tag, token[4], opened["article"] + opened["main"] > 0)
            stack.append((tag, drop))
            opened[tag] += 1
            hidden += drop
            headings += tag in _HEADINGS
    flush()
    return lines


def _equal_ends(a: list[str], b: list[str]) -> tuple[int, int]:
    """How many lines are equal from the start, and how many of the others from the end."""
    start = end = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return start, end


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Numbers of the lines of ``a`` in a longest common subsequence with ``b``.

    Pairs of equal lines are followed one by one. Pages that repeat the same few lines have too
    many of them, so ``_shared_repeats`` takes all pairs of a line at once."""
    start, end = _equal_ends(a, b)
    places = defaultdict(list)
    for j in range(len(b) - end - 1, start - 1, -1):
        places[b[j]].append(j)
    found = {*range(start), *range(len(a) - end, len(a))}
    rows = [i for i in range(start, len(a) - end) if a[i] in places]
    if sum(len(places[a[i]]) for i in rows) > _OFTEN * len(rows):
        known = {a[i] for i in rows}
        shared = _shared_repeats([a[i] for i in rows], [x for x in b[start:len(b) - end] if x in known])
        return found | {rows[i] for i in shared}
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i in rows:
        for j in places[a[i]]:
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k:k + 1], chains[k:k + 1] = [j], [chain]
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def _shared_repeats(a: list[str], b: list[str]) -> set[int]:
    """``shared_lines`` of pages that have no lines but common ones.

    After each line of ``a``, bit ``j`` of a number is 0 if line ``j`` of ``b`` makes the longest
    common subsequence longer. A few operations on whole numbers lead from one to the next. Only
    some are kept; those between them are made again on the way back."""
    start, end = _equal_ends(a, b)
    found = {*range(start), *range(len(a) - end, len(a))}
    a, b = a[start:len(a) - end], b[start:len(b) - end]
    codes = {line: i for i, line in enumerate(dict.fromkeys(b))}
    coded = np.array([codes[line] for line in b], np.int32)
    full = (1 << len(b)) - 1

    @lru_cache(_OFTEN)
    def places(line: str) -> int:
        return int.from_bytes(np.packbits(coded == codes.get(line, -1), bitorder="little").tobytes(), "little")

    def states(state: int, lines: list[str]) -> Iterator[int]:
        for line in lines:
            yield state
            equal = state & places(line)
            state = (state + equal | state - equal) & full
        yield state

    step = isqrt(len(a)) + 1
    kept = []
    for i, state in enumerate(states(full, a)):
        if i % step == 0:
            kept.append(state)
    j = (full ^ state).bit_length() - 1
    for first in range(len(kept) * step - step, -1, -step):
        part = a[first:first + step]
        before = list(states(kept.pop(), part))
        for i in range(len(part) - 1, -1, -1):
            if j >= 0 and part[i] == b[j]:
                found.add(start + first + i)
                j = (~before[i] & (1 << j) - 1).bit_length() - 1
    return found


class Page(NamedTuple):
    """The text lines of a page and its place in the order of URLs."""

    page_id: int | None
    url: str | None
    lines: list[str]
    kinds: list[int]
    host: str
    path: str
    block: int
    guest: bool


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _size(lines: Iterable[str]) -> int:
    return sum(map(len, lines))


def own_lines(page: Page, before: list[Page], after: list[Page]) -> list[str]:
    """The lines of ``page`` that are not part of its site's template.

    ``before`` and ``after`` are the pages around it, nearest first. If even the page that
    shares least with it shares nine tenths of its text, all of them are copies and nothing is
    deleted. A single other page that shares more than half of the lines counts as a copy too."""
    lines, kinds = page.lines, page.kinds
    near = [[x for x in side if x.host == page.host] if page.host else [] for side in (before, after)]
    if not any(near) or all(kind == ARTICLE for kind in kinds):
        return lines
    nearest = max((side[0] for side in near if side), key=lambda x: _common(x.path, page.path))
    template = shared_lines(lines, nearest.lines)
    if ARTICLE not in kinds:
        others = [shared_lines(lines, x.lines) for x in chain(*near) if x is not nearest]
        if not others:
            return lines if 2 * len(template) > len(lines) else [x for i, x in enumerate(lines) if i not in template]
        least = min([template, *others], key=lambda shared: _size(lines[i] for i in shared))
        own = [i for i in range(len(lines)) if i not in least]
        if 10 * _size(lines[i] for i in own) <= _size(lines):
            return lines
        if 4 * _size(lines[i] for i in own if i in template) > 3 * _size(lines[i] for i in own):
            template = least
    return [x for i, x in enumerate(lines) if i not in template or kinds[i] == ARTICLE]


def _difference(pages: Iterable[Page]) -> Iterator[tuple]:
    """Texts of pages in the order of blocks and URLs; holds ``2 * REACH + 1`` pages at a time."""
    window: deque[Page | None] = deque([None] * (2 * REACH + 1), 2 * REACH + 1)
    for page in chain(pages, [None] * REACH):
        window.append(page)
        here = window[REACH]
        if here and not here.guest:
            around = [x if x and x.block == here.block else None for x in window]
            text = "\n".join(own_lines(here, [x for x in around[REACH - 1::-1] if x], [x for x in around[REACH + 1:] if x]))
            yield here.page_id, here.url, text, len(text)


def _order(host: str, path: str, page_id: int | None) -> tuple:
    """Sorts as Spark sorts the three columns."""
    return host, path, page_id is not None, page_id or 0


def page_blocks(places: DataFrame, n: int) -> tuple[list[tuple], dict[tuple, list[int]]]:
    """Cut the pages, in the order of ``host``, ``path`` and ``page_id``, into about ``n`` blocks.

    Returns the first place of every block but the first, and the places within ``REACH`` of a
    border with the blocks that need these pages as guests. Both grow with ``n`` only."""
    def ends(batches):
        first, last = [], deque(maxlen=REACH)
        for batch in batches:
            for place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not last or place != last[-1]:
                    last.append(place)
                    if len(first) < REACH:
                        first.append(place)
        found = sorted({*first, *last}, key=lambda x: _order(*x))
        if found:
            host, path, page_id = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(host), pa.array(path), pa.array(page_id, id_type),
                                              pa.array([i == 0 for i in range(len(found))])], ["host", "path", "page_id", "starts"])

    kind = places.schema["page_id"].dataType
    id_type = to_arrow_type(kind)
    rows = places.repartitionByRange(n, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    rows = rows.mapInArrow(ends, f"host string, path string, page_id {kind.simpleString()}, starts boolean").collect()
    found = sorted((_order(r.host, r.path, r.page_id), r.starts) for r in rows)
    starts = [i for i, (_, first) in enumerate(found) if first][1:]
    guests = defaultdict(list)
    for block, i in enumerate(starts, 1):
        for place, _ in found[max(0, i - REACH):i]:
            guests[place].append(block)
        for place, _ in found[i:i + REACH]:
            guests[place].append(block - 1)
    return [found[i][0] for i in starts], dict(guests)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (``page_id``,
    ``url``, ``html``).

    Lines are joined by line feeds. A null or blank page has the empty text. A page without
    a URL, or alone on its host, is compared with none. Pages are cut into blocks by host and
    path, so a large host spreads over many tasks. The pages at the border of two blocks go to
    both, so the texts do not depend on the number of blocks. Rows that repeat an id are
    treated as pages of their own."""
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = StructType.fromDDL(f"page_id {id_type}, url string, lines array<string>, kinds array<int>, "
                                "host string, path string, block int, guest boolean")
    place = [F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit("")).alias("host"),
             F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^?#]*)", 1), F.lit("")).alias("path")]
    n = min(int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + pages.count() // 500)
    starts, guests = page_blocks(pages.select(*place, "page_id"), n)

    def parse(rows):
        for page_id, url, page, host, path in rows:
            found = page_lines(page or "")
            here = _order(host, path, page_id)
            own = bisect_right(starts, here)
            for block in (own, *guests.get(here, ())):
                yield page_id, url, [t for t, _ in found], [k for _, k in found], host, path, block, block != own

    rows = map_rows(for_texts(pages).select("page_id", "url", "html", *place), parse, parsed.fields)
    rows = rows.repartitionById(len(starts) + 1, F.col("block")).sortWithinPartitions("block", "host", "path", "page_id", "lines")
    return map_rows(rows, lambda found: _difference(Page(*x) for x in found),
                    [parsed["page_id"], "url string", "text string", "n_chars long"])
