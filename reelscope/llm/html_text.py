"""Main text of web pages.

Paragraphs pass points for their length and commas to the elements around
them, and links take points away.  The element with the most points is the
article; neighbours that read like parts of it are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import column, with_results

#: A comment, declaration or instruction, or a tag with its slash, name and attributes.  Unclosed ones reach to the end.
#: A quote opens a value only after an equals sign; elsewhere it is a character like any other.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"""
                    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that only mark up text within a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
#: Elements that never belong to the article.
BESIDE = frozenset("head nav header footer aside form button select dialog menu object svg canvas audio video".split())
#: The same by words in a role, and by those in a class or id unless most of the page's text has them.
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo promotion related reply replies respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words for what readers write, which may be longer than the article.
BY_READERS = frozenset("comment comments disqus replies reply respond".split())
#: Words that make a class tell what a page has, not what the element is.
LAYOUT_WORDS = frozenset("has with no without open closed enabled disabled".split())
#: Elements that a new one of the same group closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
WHOLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose text speaks for the element around them.
PARAGRAPHS = HEADINGS | {"p", "li", "pre"}


class Block(NamedTuple):
    """A block of text and how many of its characters are in links."""

    text: str
    linked: int


@dataclass
class Element:
    """An element with the blocks of text directly in it, its points and its sizes.

    ``marks`` are the class and id words, its own and those around it, that set it beside the article;
    ``in_whole`` tells whether it is in an ``article`` or ``main`` element.
    """

    tag: str
    parent: Element | None
    beside: bool
    marks: frozenset[str] = frozenset()
    in_whole: bool = False
    points: float = 0.0
    size: int = 0
    linked: int = 0
    children: list[Element | Block] = field(default_factory=list)


def _is_beside(tag: str, attributes: str) -> bool:
    """Whether the tag, the role or being hidden sets an element beside the article."""
    if tag in BESIDE:
        return True
    if not attributes or tag in ("html", "body", *WHOLE):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name == "role" and any(w.lower() in BESIDE_WORDS for w in NAME_PARTS.findall(value)):
            return True
    return False


def _marks(tag: str, attributes: str) -> frozenset[str]:
    """The words in class and id that speak for an element beside the article.

    A word that is only part of a name has a hyphen in front: ``widget-text`` says less than ``widget``.
    """
    if not attributes or tag in ("html", "body", *WHOLE):
        return frozenset()
    found = set()
    for attribute, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).split() if attribute.lower() in ("class", "id") else ():
            words = [w.lower() for w in NAME_PARTS.findall(name)]
            if LAYOUT_WORDS.isdisjoint(words):
                found.update(w if len(words) == 1 else f"-{w}" for w in words if w in BESIDE_WORDS)
    return frozenset(found)


def _meaningless(sizes: Counter[tuple[bool, frozenset[str]]]) -> frozenset[str]:
    """The marks that set nothing beside the article on a page, by the sizes from :func:`parse`.

    These are marks of over half of the text that readers did not write; on a
    page with an ``article`` or ``main`` element, of the text in it.  If all
    that text would still be left out, the marks of its largest part go, too.
    """
    written = {key: n for key, n in sizes.items() if BY_READERS.isdisjoint(m.lstrip("-") for m in key[1])} or sizes
    inside = any(in_whole for in_whole, _ in written)
    own = {marks: n for (in_whole, marks), n in written.items() if in_whole == inside}
    shares: Counter[str] = Counter()
    for marks, n in own.items():
        shares.update(dict.fromkeys(marks, n))
    ignored = frozenset(m for m, n in shares.items() if 2 * n > sum(own.values()))
    return ignored if not own or any(marks <= ignored for marks in own) else ignored | max(own, key=own.__getitem__)


def parse(html: str, ignored: frozenset[str] = frozenset()) -> tuple[Element, Counter[tuple[bool, frozenset[str]]]]:
    """The elements of a page with their text, without those beside the article.

    The marks in ``ignored`` do not count.  Also returned is how much unlinked
    text has each set of other marks, inside ``article`` and ``main`` elements and outside.
    """
    root = here = Element("", None, False)
    elements, still_open = [root], Counter([""])
    sizes: Counter[tuple[bool, frozenset[str]]] = Counter()
    text: list[str] = []
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        block = " ".join(unescape("".join(text)).split()) if text else ""
        if block and not here.beside:
            if len(block) > linked:
                sizes[here.in_whole, here.marks] += len(block) - linked
            if not here.marks:
                here.children.append(Block(block, min(linked, len(block))))
        text.clear()
        linked = 0

    at = 0
    while at < len(html):
        found = MARKUP.search(html, at)
        piece = html[at:found.start() if found else len(html)]
        if piece:
            text.append(piece)
            linked += len(piece) if in_link else 0
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            text.append(" ")
        elif tag in RAW and not closing:
            past = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
            at = past.end() if past else len(html)
        elif tag in INLINE and not (attributes and not closing and _is_beside(tag, attributes)):
            continue
        else:
            end_block()
            in_link = False
            if closing:
                while still_open[tag]:
                    still_open[here.tag] -= 1
                    closed, here = here, here.parent
                    if closed.tag == tag:
                        break
            elif tag not in VOID:
                while here.tag == "p" or here.tag in CLOSED_BY_NEXT.get(tag, ()):
                    still_open[here.tag] -= 1
                    here = here.parent
                here = Element(tag, here, here.beside or _is_beside(tag, attributes), here.marks | _marks(tag, attributes) - ignored,
                               here.in_whole or tag in WHOLE)
                here.parent.children.append(here)
                elements.append(here)
                still_open[tag] += 1
                if tag in WHOLE and not here.beside:
                    sizes[True, here.marks] += 0
    end_block()
    rate(elements)
    return root, sizes


def rate(elements: list[Element]) -> None:
    """Work out the sizes and points of all elements of a page, each of which comes after the one around it.

    A block gives its points to the element that holds the paragraph; every
    element passes half of its points on to the one around it.
    """
    for element in reversed(elements):
        for block in element.children:
            if isinstance(block, Block):
                size = len(block.text)
                points = (1.0 + block.text.count(",") + size / 100.0) * (1.0 - block.linked / size)
                holder = element.parent if element.parent and element.tag in PARAGRAPHS else element
                holder.points += points
                element.size, element.linked = element.size + size, element.linked + block.linked
        if element.parent:
            above = element.parent
            above.points += element.points / 2
            above.size, above.linked = above.size + element.size, above.linked + element.linked


def _elements(top: Element) -> Iterator[Element]:
    waiting = [top]
    while waiting:
        element = waiting.pop()
        yield element
        waiting.extend(c for c in reversed(element.children) if isinstance(c, Element) and not c.beside)


def _blocks(top: Element) -> Iterator[str]:
    waiting: list[Element | Block] = [top]
    while waiting:
        part = waiting.pop()
        if isinstance(part, Block):
            yield part.text
        elif not part.beside:
            waiting.extend(reversed(part.children))


def _gathered(root: Element, best: Element, points: float, rated: list[tuple[float, Element]]) -> Iterator[str]:
    """The blocks of an article that may be spread over several elements.

    It reaches up to the element that holds the best one and all others with a
    fifth of its points.  If there are such others, everything in there stays
    that is not mostly links.  Else, of what lies beside the best element,
    long texts with few links, headings and paragraphs stay.  Of the rest of
    the page, its main headings do.
    """
    line = [best]
    while line[-1].parent:
        line.append(line[-1].parent)
    above = {id(element): at for at, element in enumerate(line)}
    # Where the branch of each other element leaves the line from the best one up to the root.
    leaves, strong = dict(above), {id(element) for rate, element in rated if rate >= 0.2 * points}
    reach, several = 1, False
    for _, element in rated:
        if id(element) in strong and id(element) not in leaves:
            branch = []
            while id(element) not in leaves:
                branch.append(id(element))
                element = element.parent
            leaves.update(dict.fromkeys(branch, leaves[id(element)]))
            reach, several = max(reach, leaves[id(element)]), several or leaves[id(element)] > 0
    waiting: list[tuple[Element | Block, bool]] = [(root, False)]
    while waiting:
        part, within = waiting.pop()
        if isinstance(part, Block):
            if within and (several or len(part.text) > 80) and 2 * part.linked < len(part.text):
                yield part.text
        elif part.beside or not part.size:
            continue
        elif part is best or part.tag == "h1" and 2 * part.linked < part.size or within and id(part) not in above and (
                id(part) in strong or part.size > 80 and part.linked < 0.25 * part.size
                or (several or part.tag in ("p", *HEADINGS)) and 2 * part.linked < part.size):
            yield from _blocks(part)
        elif id(part) in above:
            waiting.extend((c, above[id(part)] <= reach) for c in reversed(part.children))
        else:
            waiting.extend((c, within) for c in reversed(part.children))


def main_text(html: str | None) -> str:
    """The article of a page, its blocks in page order joined by a space; empty if there is none.

    The best element's share of points shrinks with the share of its text in
    links.  If it lies in an ``article`` or ``main`` element, that is taken
    whole; else see :func:`_gathered`.
    """
    if not html:
        return ""
    root, sizes = parse(html)
    ignored = _meaningless(sizes)
    if ignored:
        root, _ = parse(html, ignored)
    rated = [(e.points * (1.0 - e.linked / e.size), e) for e in _elements(root) if e.size]
    if not rated:
        return ""
    points, best = max(rated, key=lambda r: r[0])
    around = best
    while around and around.tag not in WHOLE:
        around = around.parent
    if around:
        return " ".join(_blocks(around))
    return " ".join(_gathered(root, best, points, rated))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page (see :func:`main_text`), replacing a column of that name.

    A null or empty page has an empty text.
    """
    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"text": [main_text(page) for page in part]})

    return with_results(pages, F.pandas_udf(batches, "text string")(column(html)), ("text",))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
