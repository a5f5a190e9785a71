"""Main text of web pages, chosen by text ratios of tag paths.

A page is a list of text blocks, each at the end of a path of tags from the root. Text length and
punctuation are summed per path and divided by the number of blocks, smoothed over the paths that
hang from the same parent, fused into one score and compared with a threshold relative to the page's
best path. The paths that reach it show which element holds the content, and all text in that element
is kept: titles, lists and tables too. Articles beside the longest one that have less than half of its
text are other stories and are left out. Parts that HTML itself marks as something else (navigation, forms, scripts), or whose
class, id or role names them so, take no part.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

THRESHOLD = 0.25

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？¿¡]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
                   "q s samp small span strike strong sub sup time tt u var wbr".split())
ASIDE = frozenset("head nav footer aside form button select dialog menu".split())
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2"))
#: Words that name a part beside the article when they make up a whole class, id or role.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "cookie cookies consent footer masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo related respond share sharing sidebar social sponsor sponsored subscribe "
    "teaser teasers toolbar widget complementary contentinfo search".split())
#: Words that may stand beside those in a name: site-footer, comments-area.
PLACE_NAMES = frozenset("area article block box container entry inner item items link links list "
                        "page post section site top wrap wrapper".split())
#: Elements that can hold a whole article.
CONTAINERS = frozenset("html body main article section div td form center".split())
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 "
                      "h6 header hr main nav ol p pre section table ul".split())
_CLOSES_OWN = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
               "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    #: Start of each element on the path.
    starts: tuple[int, ...]
    #: Length of the text in links.
    linked: int


class Place(NamedTuple):
    """Where the parser stands."""

    hidden: bool = False
    link: bool = False
    #: Start of the innermost article or main element, 0 outside of them.
    article: int = 0
    #: Start of the innermost element that stands beside the article unless it holds it, or 0.
    beside: int = 0


def _named_beside(attributes: str) -> bool:
    """Whether a whole class, id or role names a part beside the article."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""} - PLACE_NAMES
            if words and words <= ASIDE_NAMES:
                return True
    return False


def _holders(sizes: Counter, around: dict[int, int]) -> set[int]:
    """Elements that hold the article, though their tag or name says that they stand beside it.

    The article is the article or main element with the most text of its own. The text outside of
    such elements competes with them if all of them are in doubt themselves.
    """
    certain = any(article and not beside and size for (article, beside), size in sizes.items())
    texts: Counter = Counter()
    for (article, _), size in sizes.items():
        if article or not certain:
            texts[article] += size
    if not texts:
        return set()
    longest = max(texts, key=texts.__getitem__)
    held = {start: sizes[longest, start] for start in around}
    for start in reversed(around):  # inner elements come after those around them
        if around[start]:
            held[around[start]] += held[start]
    # Forms have negative numbers: they can enclose a whole page, but text alone does not show it.
    return {start for start, size in held.items()
            if 2 * size > texts[longest] and (longest or start > 0)}


def blocks(page: str) -> list[Block]:
    """Text blocks outside of the parts beside the article, in page order."""
    found, sizes, around = _parse(page, set())
    holders = _holders(sizes, around) if around else None
    return _parse(page, holders)[0] if holders else found


def _parse(page: str, holders: set[int]) -> tuple[list[Block], Counter, dict[int, int]]:
    """Text blocks, the length of text by article and element beside it, and what is around those."""
    found: list[Block] = []
    sizes: Counter = Counter()
    around: dict[int, int] = {}
    # Tag and start of each open element, and the place around it.
    stack: list[tuple[str, int, Place]] = []
    pieces: list[str] = []
    linked = 0
    here = Place()

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            path = [(t, start) for t, start, _ in stack if t not in INLINE]
            found.append(Block(tuple(t for t, _ in path), text, tuple(s for _, s in path), linked))
        linked = 0

    def pop(until: int) -> None:
        nonlocal here
        here = stack[until][2]
        del stack[until:]

    at = 0
    while at < len(page):
        markup = _MARKUP.search(page, at)
        if not here.hidden:
            piece = page[at:markup.start() if markup else len(page)]
            sizes[here.article, here.beside] += len(piece.strip())
            if not here.beside:
                pieces.append(piece)
                linked += here.link and len(piece.strip())
        if not markup:
            break
        at = markup.end()
        closing, tag, attributes = markup[1], (markup[2] or "").lower(), markup[3] or ""
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br" and not here.hidden and not here.beside:
            pieces.append(" ")
        if closing:
            places = [i for i, (t, _, _) in enumerate(stack) if t == tag]
            if places:
                pop(places[-1])
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            continue
        ends = ("p",) if tag in _CLOSES_P else _CLOSES_OWN.get(tag, ())
        for place in range(len(stack) - 1, -1, -1):
            if stack[place][0] in ends:
                pop(place)
                break
            if stack[place][0] not in INLINE and (tag in _CLOSES_P or stack[place][0] in
                                                  ("ul", "ol", "dl", "table")):
                break
        stack.append((tag, at, here))
        if tag == "a" and "href" in attributes.lower():
            here = here._replace(link=True)
        if tag in ARTICLE:
            here = here._replace(article=at)
        if tag == "form" or "=" in attributes and tag not in ("html", "body") and _named_beside(
                attributes):
            start = -at if tag == "form" else at
            if start not in holders:
                around[start] = here.beside
                here = here._replace(beside=start)
        if tag in ASIDE and tag != "form" or tag == "header" and not here.article:
            here = here._replace(hidden=True)
    flush()
    return found, sizes, around


def _shared(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """How many elements two paths have in common."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _content_depth(found: list[Block], best: list[Block]) -> int:
    """Length of the path to the element that holds the content, on the path of the first best block."""
    path, _, starts, _ = best[0]
    depth = min(_shared(starts, block.starts) for block in best)
    while depth and path[depth - 1] not in CONTAINERS:
        depth -= 1
    if not ARTICLE.isdisjoint(path[:depth]):
        return depth
    # Without a marked article the elements around belong to it until one adds mostly links.
    added = [[0, 0] for _ in range(len(path) + 1)]
    for block in found:
        sums = added[_shared(starts, block.starts)]
        sums[0] += len(block.text)
        sums[1] += block.linked
    while depth and 2 * added[depth - 1][1] <= added[depth - 1][0]:
        depth -= 1
    return depth


def _articles(block: Block) -> list[int]:
    """Starts of the article elements around a block, outermost first."""
    return [start for tag, start in zip(block.path, block.starts) if tag == "article"]


def _without_other_stories(found: list[Block]) -> list[Block]:
    """Blocks without the articles beside the longest one that have less than half of its text."""
    sizes: Counter = Counter()
    around: dict[int, list[int]] = {}
    for block in found:
        if articles := _articles(block):
            sizes[articles[-1]] += len(block.text)
            around[articles[-1]] = articles
    if len(sizes) < 2:
        return found
    longest = max(sizes, key=sizes.__getitem__)
    other = {start for start, articles in around.items()
             if longest not in articles and start not in around[longest]
             and 2 * sizes[start] < sizes[longest]}
    return [block for block in found if other.isdisjoint(_articles(block)[-1:])]


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """All text of the element that holds a page's content, one block per line.

    Marked articles are kept wherever they stand, unless they are short beside the longest one. If the
    content has no main heading of its own, the last one before it is kept too.
    """
    found = _without_other_stories(blocks(page))
    if not found:
        return ""
    by_path: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    by_parent: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, _, _ in found:
        for sums in (by_path[path], by_parent[path[:-1]]):
            sums[0] += len(text)
            sums[1] += len(_PUNCTUATION.findall(text))
            sums[2] += 1
    score = {}
    for path, (size, marks, count) in by_path.items():
        near = by_parent[path[:-1]]
        # Half of a path's ratio comes from its siblings, which keeps headings with their text.
        ratio = (size / count + near[0] / near[2]) / 2
        marked = (marks / count + near[1] / near[2]) / 2
        score[path] = (ratio * (1 + marked)) ** 0.5
    least = threshold * max(score.values())
    best = [block for block in found if score[block.path] >= least]
    content = best[0].starts[:_content_depth(found, best)]
    inside = [block.starts[:len(content)] == content or not ARTICLE.isdisjoint(block.path)
              for block in found]
    if not any(own and not HEADINGS.isdisjoint(block.path) for block, own in zip(found, inside)):
        before = [i for i in range(inside.index(True)) if "h1" in found[i].path]
        if before:
            inside[before[-1]] = True
    return "\n".join(block.text for block, own in zip(found, inside) if own)


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      output: str = "text") -> DataFrame:
    """``pages`` with ``output`` in place of ``html_column``; null and empty pages give ''.

    Repeated rows keep a row each, and pages of any length are read whole.
    """
    kept = [c for c in pages.columns if c not in (html_column, output)]
    schema = T.StructType([*(pages.schema[c] for c in kept), T.StructField(output, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [main_text(page) if page else "" for page in part.columns[-1].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())],
                                                 names=schema.names)

    return pages.select(*kept, F.col(html_column)).mapInArrow(run, schema)
