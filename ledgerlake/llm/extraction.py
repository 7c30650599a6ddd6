"""Main text of web pages by the ratios of their tag paths.

Every text of a page has a path of tags from the root.  Texts of an article share
few paths and are long and full of punctuation, while menus and notices have short
texts.  Text length and punctuation are added up for each path and divided by the
number of its nodes, smoothed over paths that follow each other in the page, fused
into one score, and compared with a threshold.  Paths that lie in the same part of
the page as a chosen one, such as an article's headings, belong to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.batches import map_slices, schema_of

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^'\">]|\"[^\"]*\"|'[^']*')*+)>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not start a new block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Blocks of text themselves; what holds them is a part of the page.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold everything but the article.
FURNITURE = frozenset("head title nav header footer aside button select option dialog menu".split())
#: Words in a class, id or role that furniture often has, but also what surrounds an article, as forms do.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|dialog|disqus|footer|header|masthead|menu|modal|nav\w*"
    r"|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。，]")
#: An element with such a name is no furniture if it has the lower share of the text and an element that articles have,
#: or the higher one in a page whose article is not marked elsewhere.
MOST, MUCH = 2 / 3, 1 / 3
ARTICLE = frozenset("article main h1".split())
#: Levels of nesting that a path names; deeper elements count as part of the last one.
DEPTH = 100
#: Share of the highest score from which a path is content.
THRESHOLD = 0.3


@dataclass
class Block:
    """A stretch of text between two block boundaries: its tag path, the part of the page that it lies in, its text, and the doubtful elements around it."""

    path: tuple[str, ...]
    part: tuple[str, ...]
    text: str
    doubtful: tuple[int, ...] = ()


def without_furniture(blocks: list[Block], with_article: set[int], marked: bool) -> list[Block]:
    """``blocks`` without those in doubtful elements that hold little of the text or, if the article is ``marked`` outside them all, no article.

    The largest elements come first.  What is in one that stays counts as text of the
    page for those after it, such as a sidebar inside a wrapper.
    """
    together: Counter[tuple[int, ...]] = Counter()
    for block in blocks:
        together[block.doubtful] += len(block.text)
    sizes: dict[int, int] = {}
    for around, size in together.items():
        for k in around:
            sizes[k] = sizes.get(k, 0) + size
    stay: set[int] = set()
    for k in sorted(sizes, key=lambda k: (-sizes[k], k)):
        plain = sum(size for around, size in together.items() if stay.issuperset(around))
        share = sizes[k] / (sizes[k] + plain)
        if share < MUCH:
            break
        if k in with_article or (share >= MOST and not marked):
            stay.add(k)
    return [block for block in blocks if stay.issuperset(block.doubtful)]


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in furniture; entities are decoded and white space is squeezed."""
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool]] = []  # tag, name in the path, furniture
    around: list[tuple[int, ...]] = []  # for each element of the stack, the doubtful ones that it lies in
    with_article: set[int] = set()
    n_doubtful, marked = 0, False
    open_text: list[str] = []
    blank = True  # whether the open text is white space so far
    opened: Counter[str] = Counter()  # how often each tag is on the stack
    parts: dict[tuple[str, ...], tuple[str, ...]] = {}
    at: tuple[str, ...] = ()
    inside: tuple[int, ...] = ()

    def leave(depth: int) -> None:
        opened.subtract(tag for tag, _, _ in stack[depth:])
        del stack[depth:], around[depth:]

    def close() -> None:
        nonlocal blank
        text = " ".join(html.unescape("".join(open_text)).split())
        open_text.clear()
        blank = True
        if text:
            if at not in parts:
                parts[at] = at[: next((k for k, name in enumerate(at) if name.partition(".")[0] in TEXT_BLOCKS | INLINE), len(at))]
            blocks.append(Block(at, parts[at], text, inside))

    for token in TOKENS.finditer(page):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            if not (stack and stack[-1][2]):
                if blank and not token["text"].isspace():
                    at, inside = tuple(name for _, name, _ in stack[:DEPTH]), around[-1] if around else ()
                    blank = False
                open_text.append(token["text"])
        elif tag in INLINE and tag == "br":
            open_text.append(" ")
        elif tag and token["end"]:
            if tag not in INLINE:
                close()
            if opened[tag]:
                leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag))
        elif tag:
            if tag not in INLINE:
                close()
                # A new block ends an open paragraph, and a new item ends the one before it.
                ends = tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"
                depth = len(stack) - 1 if opened[ends] else -1
                while depth >= 0 and stack[depth][0] in INLINE:
                    depth -= 1
                if depth >= 0 and stack[depth][0] == ends:
                    leave(depth)
            if tag not in VOID:
                names = " ".join(a or b or c for a, b, c in NAMES.findall(token["attributes"]))
                titles = tag == "header" and opened["article"] > 0  # an article's own header holds its title
                aside = (bool(stack) and stack[-1][2]) or (tag in FURNITURE and not titles)
                doubtful = tag == "form" or not titles and (tag not in HEADINGS | {"html", "body"} and bool(FURNITURE_NAMES.search(names)))
                outer = around[-1] if around else ()
                if doubtful and tag in INLINE:
                    aside = True  # part of a block, so too small to hold an article
                elif doubtful and not aside and len(outer) < DEPTH:
                    outer, n_doubtful = (*outer, n_doubtful), n_doubtful + 1
                if tag in ARTICLE and not aside:
                    with_article.update(outer)
                    marked |= not outer and tag != "h1"
                stack.append((tag, f"{tag}.{names}" if names else tag, aside))
                around.append(outer)
                opened[tag] += 1
    close()
    return without_furniture(blocks, with_article, marked)


def content_parts(blocks: list[Block]) -> set[tuple[str, ...]]:
    """The parts of a page with a path whose smoothed ratio of text and punctuation reaches the threshold."""
    paths = list(dict.fromkeys(block.path for block in blocks))
    places = {path: k for k, path in enumerate(paths)}
    own = np.array([places[block.path] for block in blocks])
    nodes = np.bincount(own)
    length = np.bincount(own, [len(block.text) for block in blocks]) / nodes
    marks = np.bincount(own, [len(PUNCTUATION.findall(block.text)) for block in blocks]) / nodes

    def smoothed(values: np.ndarray) -> np.ndarray:
        return np.convolve(np.pad(values, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")

    score = smoothed(length) * np.sqrt(1 + smoothed(marks))
    parts = {block.path: block.part for block in blocks}
    return {parts[path] for path, value in zip(paths, score) if value >= THRESHOLD * score.max()}


def main_text(page: str | None) -> str:
    """The text of a page's article, one line a block; empty if there is none."""
    blocks = page_blocks(page or "")
    if not blocks:
        return ""
    parts = content_parts(blocks)
    chosen = {own for own in {block.part for block in blocks} if any(own[: len(part)] == part for part in parts)}
    return "\n".join(block.text for block in blocks if block.part in chosen)


def extract_main_text(pages: DataFrame, kept: tuple[str, ...] = ("page_id",), html_col: str = "html") -> DataFrame:
    """One row per page: the columns ``kept`` and ``text``, which is empty for a null or empty page and for one without an article."""

    def extracted(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch.column("html").to_pylist()]
        return pa.record_batch([*[batch.column(k) for k in range(batch.num_columns - 1)], pa.array(texts, pa.string())], schema.names)

    rows = pages.select(*kept, pages[html_col].alias("html"))
    schema = schema_of(rows, list(kept), "text string")
    return map_slices(rows, "html", extracted, schema)
