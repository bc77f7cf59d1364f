"""No block of an article is lost, against plain versions of the scoring on made-up pages."""

from __future__ import annotations

import random
import time

import pytest

from reelscope.llm import html_text

TEXT = "Text, more text. " * 9 + "End."
SHORT = ["<ul><li>Short item</li></ul>", "<blockquote>Short item</blockquote>", "<table><tr><td>Short item</td></tr></table>",
         "<pre>Short item</pre>", "<figure><figcaption>Short item</figcaption></figure>", "<div>Short item</div>", "Short item"]


@pytest.mark.parametrize("short", SHORT)
def test_short_blocks_between_sections_stay(short):
    for count in (2, 3):
        sections = short.join([f"<section><div><p>{TEXT}</p></div></section>"] * count)
        page = f'<body><div><a href="/">Home</a> <a href="/b">More</a></div><div>{sections}</div></body>'
        assert html_text.main_text(page) == " Short item ".join([TEXT] * count)


def test_links_between_sections_go():
    links = '<ul><li><a href="/a">One more</a></li><li><a href="/b">Another</a></li></ul>'
    assert html_text.main_text(links.join([f"<section><div><p>{TEXT}</p></div></section>"] * 2)) == f"{TEXT} {TEXT}"


def test_quotes_in_attributes():
    assert html_text.main_text("<p title=Bob's>Hello it's me, reader.</p><p>Two</p>") == "Hello it's me, reader. Two"
    assert html_text.main_text("<p title='a > b' data-x=\"c > d\">One</p><p it's>Two</p><p title = 'x>y'>Three</p>") == "One Two Three"
    assert html_text.main_text('<p title="never closed>One</p><p>Two</p>') == "One Two"


def _pages(count):
    draw = random.Random(1)
    tags = ["div", "section", "p", "ul", "li", "h2", "pre", "a", "b", "td", "tr", "article", "br", "span"]
    for _ in range(count):
        yield "".join(draw.choice([f"<{t}>", f"</{t}>", f"<{t} class=x>", "word, ", "more words here "]) for t in draw.choices(tags, k=120))


def test_points_equal_those_passed_on_block_by_block():
    for page in _pages(200):
        root, _ = html_text.parse(page)
        elements, at = [root], 0
        while at < len(elements):
            elements += [c for c in elements[at].children if isinstance(c, html_text.Element)]
            at += 1
        points, sizes = dict.fromkeys(map(id, elements), 0.0), dict.fromkeys(map(id, elements), 0)
        for element in elements:
            for text, linked in (c for c in element.children if isinstance(c, html_text.Block)):
                given = (1 + text.count(",") + len(text) / 100) * (1 - linked / len(text))
                holder = element.parent if element.parent and element.tag in html_text.PARAGRAPHS else element
                while holder:
                    points[id(holder)] += given
                    holder, given = holder.parent, given / 2
                holder = element
                while holder:
                    sizes[id(holder)] += len(text)
                    holder = holder.parent
        for element in elements:
            assert element.points == pytest.approx(points[id(element)])
            assert element.size == sizes[id(element)]


def test_time_grows_with_the_page_not_with_its_depth():
    started = time.process_time()
    assert html_text.main_text("<div>a" * 100_000 + "</section>" * 100_000).count("a") == 100_000
    assert time.process_time() - started < 20


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>A", "old", 5), (2, None, "old", 6), (3, "", None, 7)], "page_id int, html string, Text string, result int")
    rows = html_text.extract_text(pages).orderBy("page_id").collect()
    assert [(r["text"], r["result"]) for r in rows] == [("A", 5), ("", 6), ("", 7)]
    assert html_text.extract_text(pages.limit(0)).count() == 0
