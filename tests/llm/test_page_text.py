"""Page text against pages whose text is known, as the test builds them from parts."""

import random

import pytest

from cashlake.llm import html_text

#: Made-up elements that belong to no article, and some that do though their names look alike.
OUTSIDE = ["<nav>{}</nav>", "<div class='comments-list'>{}</div>", "<section id=comments>{}</section>", "<aside>{}</aside>",
           "<div class='box cookieBanner'>{}</div>", "<article class=comment>{}</article>", "<div role='complementary'>{}</div>"]
WITHIN = ["<div>{}</div>", "<p class='share-price'>{}</p>", "<div data-id='search'>{}</div>", "<section title='class=menu'>{}</section>",
          "<blockquote class='has-sidebar'>{}</blockquote>", "<ul><li>{}<li></ul>", "<section><b>{}</b></section>"]


def build(draw: random.Random, depth: int, kept: bool, words: list[str]) -> str:
    """A random piece of a page; its text goes to ``words`` if it is ``kept``."""
    parts = []
    for _ in range(draw.randrange(1, 4)):
        kind = draw.random()
        if depth == 0 or kind < 0.4:
            word = f"w{draw.randrange(10**6)} &amp;\n x"
            words += [word.replace("&amp;\n", "&")] * kept
            parts.append(f"<div>{word}</div>")
        elif kind < 0.65:
            parts.append(draw.choice(OUTSIDE).format(build(draw, depth - 1, False, words)))
        elif kind < 0.75 and not kept:
            parts.append(f"<article>{build(draw, depth - 1, False, words)}</article>")
        else:
            # A paragraph can't hold blocks.
            box = draw.choice([x for x in WITHIN if not x.startswith("<p")])
            parts.append(box.format(build(draw, depth - 1, kept, words)))
    return "".join(parts)


def article_lines(html: str) -> list[str]:
    return [text for text, sure in html_text.page_lines(html) if sure]


def test_text_of_random_pages():
    draw = random.Random(4)
    for _ in range(500):
        words: list[str] = []
        article = build(draw, 4, True, words)
        after = draw.choice(OUTSIDE[:5]).format(build(draw, 3, False, []))
        page = f"<html><head><title>t</title></head><body><nav>menu</nav><article>{article}</article>{after}<footer>f</footer>"
        assert article_lines(page) == words


@pytest.mark.parametrize("html, text", [
    ("<article><p>a</article><div class=comments><article>c</article><article>d</article></div>", ["a"]),
    ("<article><p>a<div id='comments'><article>c</article></div><p>b</article>", ["a", "b"]),
    ("<article><p class='share-price'>a<p data-id='search'>b<p class='share'>c<p>d</article>", ["a", "b", "d"]),
    ("<nav><a>menu</a><article>a</article><footer>f", ["a"]),  # a menu left open
    ("<article>a<div class=comments>c</article><p>z</p></div>", ["a"]),  # comments left open
    ("<article>a</div></section><p>b</article>", ["a", "b"]),  # end tags of nothing
    ("<article>a</b><br>b<hr>c", ["a b", "c"]), ("<article>", []), ("", []), ("<", []),
])
def test_text_of_odd_markup(html, text):
    assert article_lines(html) == text


def test_a_long_page_with_elements_left_open():
    page = "<article>" + "<div><span class=ad>x<i>" * 20_000 + "</article>" + "</u>" * 20_000
    assert article_lines(page) == []
    assert len(article_lines("<article>" + "<p>word <b>" * 50_000)) == 50_000


def test_all_pages_are_compared_with_their_neighbours(spark):
    """Made-up sites: a teaser that is marked up as an article stands on every page; two pages of a listing share an article; and
    a page without an article stands between pages with one."""
    teaser, page = "<article><h2>Read this</h2><p>Best of the year</article>", "<div>Site</div>{}<article><h1>{}</h1><p>Good morning</article>"
    rows = [(k, f"http://a/{k}", page.format(teaser, f"Title {k}")) for k in range(5)]
    rows += [(k, f"http://b/{k}", f"<article>Post {k}</article><article>Post {k + 1}</article>") for k in range(5, 8)]
    rows += [(8, "http://c/1", "<div>Site</div><article>One</article>"), (9, "http://c/2", "<div>Site</div><div>Two</div>"),
             (10, "http://c/3", "<div>Site</div><article>Three</article>"), (11, "http://c/1/x", None)]
    rows.append(rows[2])
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == 13
    assert [texts[k] for k in (1, 2, 3)] == [f"Title {k}\nGood morning" for k in (1, 2, 3)]
    assert [texts[k] for k in (5, 6, 7)] == [f"Post {k}\nPost {k + 1}" for k in (5, 6, 7)]
    assert [texts[k] for k in (8, 9, 10, 11)] == ["One", "Two", "Three", ""]
