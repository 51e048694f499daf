"""Main text of made-up pages."""

from __future__ import annotations

import random
import time

import pytest

from starloom.llm.page_text import extract_text, page_blocks

FOOT = "<div>All rights reserved by the people who made this little site</div>"
PAGES = [
    (1, "http://a.example/1", '<head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Menu</a></nav><div class="ad">Buy</div><article><h1>Head\n  line</h1><p>One &amp; <b>t</b>wo<br>three<aside>no</aside><form>no</form><div class="comments">no</div></article><footer>&copy; no</footer>'),
    (2, "http://a.example/2", f"<body><p>Only this page says how the blue boat came home.</p>{FOOT}"),
    (3, "http://a.example/3", f"<body><p>Another story, told once.</p>{FOOT}"),
    (4, "http://b.example/4", f"<body>{FOOT}<!-- <p>no</p> --><p>1 < 2 and more"),
    (5, None, None),
    (6, "http://a.example/6", ""),
    (6, "http://a.example/6", ""),
    (None, "", "plain words"),
    (7, "http://a.example/7", "<main><p>cut off <di"),
]


def test_pages(spark):
    found = [(r.page_id, r.text, r.n_chars) for r in extract_text(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()]
    foot = "All rights reserved by the people who made this little site"
    texts = [(1, "Head line One & two three"), (2, "Only this page says how the blue boat came home."), (3, "Another story, told once."), (4, f"{foot} 1 < 2 and more"), (5, ""), (6, ""), (6, ""), (None, "plain words"), (7, "cut off")]
    assert sorted(found, key=str) == sorted(((i, t, len(t)) for i, t in texts), key=str)


def test_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def test_main_elements_in_scripts_and_comments_mark_nothing(spark):
    fakes = ['<script type="application/ld+json">{"articleBody": "no"}</script>', "<!-- <article> -->", "<script>var a = '<main>';</script>"]
    stories = ["The blue boat came home.", "A red kite flew away.", "Nobody saw the green door."]
    pages = [(i, "http://c.example/", f"<body>{fake}<p>{story}</p>{FOOT}") for i, (fake, story) in enumerate(zip(fakes, stories, strict=True))]
    found = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text) for r in found.collect()) == list(enumerate(stories))


@pytest.mark.parametrize("wrapper", ["<form action='x'>", '<div class="has-sidebar">', '<div class="content-sidebar-wrap">', '<form><div class="layout has-sidebar">', '<div class="menu">'])
@pytest.mark.parametrize("main", ["article", "main"])
def test_main_text_inside_a_form_or_a_wrapper_named_after_a_sidebar(wrapper, main):
    page = f'<body>{wrapper}<nav>no</nav><{main}><h1>Head</h1><p>Text</p><div class="comments">no</div></{main}><div class="sidebar">no</div></div></form>'
    assert page_blocks(page) == (["Head", "Text"], True)


def test_articles_among_other_texts_are_left_out():
    others = '<ol class="comment-list"><li><article>no</article></ol><div class="related-posts"><article>no</article></div><aside><article>no</article></aside>'
    assert page_blocks(f"<form><article>Text</article>{others}</form>") == (["Text"], True)
    assert page_blocks(f"<main><p>Text</p>{others}</main>") == (["Text"], True)


@pytest.mark.parametrize(
    ("inside", "blocks"),
    [
        ('<section id="side-effects"><h2 id="related-work">One</h2><h2 id="comments">Two</h2>Three</section>', ["One", "Two", "Three"]),
        ('<section id="search"><h2>Search</h2></section><section id="comments">no</section>', ["Search"]),
        ('One<div class="relatedPosts">no</div><ul id=commentList><li>no</ul><div id="div-gpt-ad-12-0">no</div>Two', ["One", "Two"]),
        ('<p title="a hidden door" data-x="y class=ad">One<pre><code><span class="comment"># two</span></code></pre>', ["One", "# two"]),
        ('<p class="ad">Buy now<p>Two<p>Three', ["Two", "Three"]),
        ('<ul><li class="ad">no<ul><li>no</ul>no<li>One</ul><dl><dt class="promo">no<dd>Two</dl>', ["One", "Two"]),
        ('<table><tr><td class="ad">no<td>One<tr class="ad"><td>no<tr><td>Two</div></table>Three', ["One", "Two", "Three"]),
        ("<p class=\"a\"\">One<p title=don't>It's", ["One", "It's"]),
        ("<b><div>One</b> two</div><!-->Three</3>", ["One two", "Three"]),
    ],
)
def test_names_end_tags_and_quotes(inside, blocks):
    assert page_blocks(f"<body><article>{inside}</article>") == (blocks, True)


def test_random_pages_with_and_without_optional_end_tags():
    rng = random.Random(8)
    optional = {"p", "li", "dt", "dd", "td", "tr"}
    inside = {"div": ["p", "div", "ul", "dl", "table"], "li": ["p", "ul", "div"], "dd": ["p", "dl"], "td": ["p", "table", "ul"], "ul": ["li"], "dl": ["dt", "dd"], "table": ["tr"], "tr": ["td"]}

    def write(name: str, depth: int, kept: bool, texts: list[str]) -> str:
        advert = rng.random() < 0.15
        page = f"<{name} class={'ad' if advert else 'x'}>"
        kept &= not advert
        if name not in ("ul", "dl", "table", "tr"):
            page += (word := f"w{rng.randrange(10**9)}")
            texts += [word] * kept
        if depth:
            page += "".join(write(rng.choice(inside[name]), depth - 1, kept, texts) for _ in range(rng.randrange(4)) if name in inside)
        return page if name in optional and rng.random() < 0.6 else f"{page}</{name}>"

    for _ in range(500):
        texts: list[str] = []
        page = "".join(write("div", 6, True, texts) for _ in range(3))
        assert page_blocks(f"<article>{page}</article>")[0] == texts, page


def test_deep_pages_with_stray_end_tags_take_little_time():
    start = time.process_time()
    page = "<section><table><td>" + "<div>" * 20_000 + "One" + "</section></p></span>" * 20_000 + "Two"
    assert page_blocks(page)[0] == ["One", "Two"]
    assert time.process_time() - start < 10
