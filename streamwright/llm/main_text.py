"""Main text of web pages, found by the ratios of their tag paths.

Every piece of text lies at the end of a path of tags from the root. Pieces with the same path
play the same part on a page, so text length and punctuation are added up per path and smoothed over the
enclosing elements. The paths that stand out tell which element holds the article, and all its text counts.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: What stands in a tag behind its name. Quotes open only after an equals sign, and a tag that isn't closed ends where the next one starts.
_INSIDE = r"""(?=[\s/>])(?:[^<>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<cdata>.*?)(?:\]\]>|\Z)"
    rf"|<svg{_INSIDE}(?<=/)>|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object){_INSIDE}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][\w:-]*+)(?P<attrs>{_INSIDE})>|<[!?/][^<>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table
tbody td tfoot th thead tr ul""".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
ASIDES = frozenset("nav header footer aside form button select menu dialog head label".split())
#: Words that mark the same things where a name in class, id or role consists of nothing else.
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices pager
pagination popup promo promoted related replies respond share sharing sidebar social sponsor sponsored subscribe
toolbar widget""".split())
#: A new one of these ends an open one, as their end tags may be left out.
_ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table div section article main body td th blockquote".split())

#: Elements that hold the content of a page, whatever their names say.
HOLDERS = frozenset("html body main article".split())

#: Share of the strongest path's weight that a path needs to tell where the article is.
THRESHOLD = 0.1


def _named_aside(attrs: str) -> bool:
    names = (name for m in _NAMES.finditer(attrs) for name in (m[1] or m[2] or m[3] or "").lower().split())
    return any(ASIDE_WORDS.issuperset(words) for name in names if (words := re.findall(r"[^\W\d_]+", name)))


class Element(NamedTuple):
    """An element of a page; its parent stands before it, and the first one, without a tag, holds the page."""

    parent: int
    tag: str
    path: int  #: number of its path of block tags
    aside: bool  #: whether its tag, or that of an element around it, marks an aside
    named: bool  #: whether its own names mark one
    link: bool


class Block(NamedTuple):
    """A line of text with single spaces, the element it starts in, and how many of its characters are links."""

    element: int
    text: str
    linked: int


def read_page(page: str) -> tuple[list[Element], list[int], list[Block]]:
    """Elements, the parent of each path of block tags, and blocks of text, all in page order."""
    elements, above, paths = [Element(0, "", 0, False, False, False)], [0], {}
    stack, blocks, parts = [0], [], []
    where = linked = 0

    def end_block() -> None:
        nonlocal parts, linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(Block(where, text, min(linked, len(text))))
        parts, linked = [], 0

    def leave(depth: int) -> None:
        if any(elements[e].named for e in stack[depth:]):
            end_block()
        del stack[depth:]

    for token in _TOKEN.finditer(page):
        text = token["text"] or token["cdata"]
        if text:
            if not parts:
                where = stack[-1]
            parts.append(text)
            linked += len(text) if elements[stack[-1]].link else 0
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            if parts:
                parts.append(" ")
            continue
        named = not token["close"] and tag not in HOLDERS and bool(token["attrs"]) and _named_aside(token["attrs"])
        if tag in BLOCKS or named or tag in ASIDES:
            end_block()
        if token["close"]:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    leave(i)
                    break
        elif tag not in VOID and not token["attrs"].endswith("/"):
            if tag in _ENDS:
                for i in range(len(stack) - 1, 0, -1):
                    if elements[stack[i]].tag in _ENDS[tag]:
                        leave(i)
                        break
                    if elements[stack[i]].tag in _SCOPES:
                        break
            around = elements[stack[-1]]
            # An article's own header holds its title.
            aside = tag in ASIDES and not (tag == "header" and any(elements[i].tag in ("article", "main") for i in stack))
            path = around.path
            if tag in BLOCKS:
                path = paths.setdefault((around.path, tag), len(above))
                if path == len(above):
                    above.append(around.path)
            stack.append(len(elements))
            elements.append(Element(stack[-2], tag, path, around.aside or aside, named, around.link or tag == "a"))
    end_block()
    return elements, above, blocks


def _sums(elements: list[Element], blocks: list[Block], value) -> list[int]:
    """``value`` of all blocks in each element."""
    sums = [0] * len(elements)
    for block in blocks:
        sums[block.element] += value(block)
    for e in range(len(elements) - 1, 0, -1):
        sums[elements[e].parent] += sums[e]
    return sums


def _outside(elements: list[Element], blocks: list[Block], named: set[int]) -> list[Block]:
    """Blocks that lie in none of the elements ``named``."""
    inside = [False] * len(elements)
    for e, element in enumerate(elements):
        inside[e] = e in named or inside[element.parent]
    return [b for b in blocks if not inside[b.element]]


def _telling(elements: list[Element], above: list[int], blocks: list[Block]) -> list[int]:
    """Elements whose paths stand out.

    A path weighs the characters and punctuation marks of its text. Half of an element's weight counts for
    the paths beside it, so headings and short paragraphs go with the article that holds them.
    """
    weights: dict[int, float] = defaultdict(float)
    for element, text, _ in blocks:
        weights[elements[element].path] += len(text) + 10 * len(re.findall(r"[.,;:!?…。，、]", text))
    around: dict[int, float] = defaultdict(float)
    for path, weight in weights.items():
        around[above[path]] += weight / 2
    fused = {path: weight + max(around[above[path]], around.get(path, 0.0)) for path, weight in weights.items()}
    least = THRESHOLD * max(fused.values(), default=0.0)
    return [b.element for b in blocks if fused[elements[b.element].path] >= least]


def _article(elements: list[Element], blocks: list[Block], telling: list[int]) -> int:
    """The element that holds the article: the one around all ``telling`` elements, or a wider one.

    The nearest article or main element around it counts. Where there is none, it widens within the body as long as
    that doesn't add mostly links.
    """
    def common(a: int, b: int) -> int:
        while a != b:
            a, b = min(a, b), elements[max(a, b)].parent
        return a

    root = holder = reduce(common, telling)
    while holder and elements[holder].tag not in ("article", "main"):
        holder = elements[holder].parent
    if holder:
        return holder
    chars, linked = _sums(elements, blocks, lambda b: len(b.text)), _sums(elements, blocks, lambda b: b.linked)
    while (wider := elements[root].parent) and elements[wider].tag not in HOLDERS:
        if 2 * (linked[wider] - linked[root]) > chars[wider] - chars[root]:
            break
        root = wider
    return root


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Every block of the element that holds the article counts, except in asides. Names mark an aside unless it holds
    most of the text of a page that has no article or main element besides.
    """
    elements, above, blocks = read_page(page or "")
    blocks = [b for b in blocks if not elements[b.element].aside]
    named = {e for e, element in enumerate(elements) if element.named}
    kept = _outside(elements, blocks, named)
    telling = _telling(elements, above, kept)
    if len(kept) < len(blocks):
        chars = _sums(elements, kept, lambda b: len(b.text))
        if not any(chars[e] for e, element in enumerate(elements) if element.tag in ("article", "main")):
            chars = _sums(elements, blocks, lambda b: len(b.text))
            named = {e for e in named if 2 * chars[e] <= chars[0]}
            kept = _outside(elements, blocks, named)
            telling += _telling(elements, above, kept)
    if not telling:
        return ""
    root = _article(elements, kept, telling)
    inside = [False] * len(elements)
    for e, element in enumerate(elements):
        inside[e] = e == root or inside[element.parent]
    return "\n".join(b.text for b in kept if inside[b.element])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (main text) and ``n_chars`` of every page.

    Reads the whole ``html``; null counts as empty. Other columns are ignored, and pages without an
    article keep their row with an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    ids = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {ids['page_id']}, url {ids['url']}, text string, n_chars long")
