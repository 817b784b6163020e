"""Main text of made-up pages."""

from __future__ import annotations

import time

from starloom.llm import html_text, queries

LONG = "This is the story of a town that was by the sea and of the people who lived in it for years."
ARTICLE = f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header class="site-header"><p>{LONG} header</p></header><nav><ul><li><a href="/x">The menu</a></li></ul></nav>
<div class="cookie-notice">{LONG} notice</div><article><header><h1>A  title &amp; more</h1></header>
<p>{LONG}<br>It goes&nbsp;on.<p>Short one.</p><form><p>{LONG} form</p></form><aside>{LONG} aside</aside>
<p title="a > b">{LONG} <b>End</b>.</p><div id="comments"><p>{LONG} comment</p></div></article><footer>{LONG} footer</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(ARTICLE) == f"A title & more\n{LONG} It goes on.\nShort one.\n{LONG} End."


def test_pages_without_article_tags():
    links = "<p>" + "".join(f'<a href="/{i}">Read the story of the day</a> ' for i in range(9)) + "</p>"
    page = f"<body><h1>Head</h1><p>{LONG}</p><p>Short.</p><p>{LONG}</p>{links}<p>Tiny</p>{links}</body>"
    assert html_text.main_text(page) == f"Head\n{LONG}\nShort.\n{LONG}"


def test_wrappers_do_not_hide_the_article():
    article = f"<article><p>{LONG}</p></article>"
    for start, end in (("<form id='all'>", "</form>"), ('<div class="has-sidebar">', "</div>"), ('<div class="page with-banner">', "</div>"),
                       ('<div class="search"><form>', "</form></div>"), ("<main><form>", "</form></main>")):
        assert html_text.main_text(f"<body>{start}<p>{LONG} beside</p>{article}{end}</body>").endswith(LONG), start
    assert html_text.main_text(f"<body><form><nav>{article}</nav><p>{LONG} alone</p></form></body>") == f"{LONG} alone"
    for start, end in (("<nav>", "</nav>"), ("<aside>", "</aside>"), ("<footer>", "</footer>"), ('<div id="comments">', "</div>"),
                       ('<div class="related-posts">', "</div>")):
        assert html_text.main_text(f"<body><p>{LONG} own</p>{start}{article}{end}</body>") == f"{LONG} own"


def test_unclosed_elements_do_not_hide_the_rest():
    text = f"<p>{LONG}</p>"
    for start in ("<head><title>T</title><meta charset=utf-8>", "<head><title>T", '<svg width="1"/>', "<svg>", "<button>", "<select>", "<canvas>", "<object data=x>"):
        assert html_text.main_text(f"<html>{start}<body><article>{text}</article></body></html>") == LONG, start
        assert html_text.main_text(f"<body><article>{start}{text}<button>Press</button><svg><title>Icon</title><text>Drawn</text></svg></article>") == LONG, start
    assert html_text.main_text(f"<title>The <script> tag</title><article>{text}<object>a<object>b</object>c</object><script>var a") == LONG


def test_an_article_keeps_paragraphs_full_of_links():
    links = " ".join(f'<a href="/{i}">The source of the story, part {i}</a>' for i in range(5))
    page = f"<article><p>{LONG}</p><p>See {links}.</p><ul><li>{links}</li></ul><p>{LONG}</p></article>"
    text = " ".join(f"The source of the story, part {i}" for i in range(5))
    assert html_text.main_text(page) == f"{LONG}\nSee {text}.\n{text}\n{LONG}"


def test_pages_in_languages_without_a_list_of_stop_words():
    # Made-up sentences; no article tag marks them.
    for text in ("这座小镇坐落在海边，镇上的人们多年来一直靠捕鱼为生，他们的故事就从这里开始，而且一直流传到今天。", "Город стоит у моря, и люди в нём много лет ловят рыбу.",
                 "Miasteczko leży nad morzem, a jego mieszkańcy od wielu lat żyją z połowu ryb i sprzedaży soli."):
        menu = "<ul>" + "".join(f'<li><a href="/{i}">{text[:9]}</a></li>' for i in range(9)) + "</ul>"
        assert html_text.main_text(f"<body>{menu}<div><p>{text}</p><p>{text}</p></div></body>") == f"{text}\n{text}"


def test_sections_of_an_article_stay_whatever_they_are_called():
    for name in ("related-work", "share-price", "search-results", "social-history", "banner-image"):
        assert html_text.main_text(f'<article><p>{LONG}</p><section class="{name}"><p>{LONG} too</p></section></article>') == f"{LONG}\n{LONG} too", name
    for name in ("related-posts", "shareButtons", "search", "social-links", "ad-banner", "cookie_notice", "newsletter-signup-box"):
        assert html_text.main_text(f'<article><p>{LONG}</p><section class="{name}"><p>{LONG} too</p></section></article>') == LONG, name


def test_formulas_stay_and_broken_tags_go():
    formula = "<math><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup><annotation>E=mc^2</annotation></math>"
    assert html_text.main_text(f"<article><p>{LONG} {formula}</p></article>") == f"{LONG} E=mc2"
    assert html_text.main_text(f'<article><p>{LONG}</p><p class="x>{LONG}</p></article>') == f"{LONG}\n{LONG}"


def test_hostile_pages_take_time_in_proportion():
    article = f"<article><p>{LONG}</p></article>"
    for part in ("<script ", "<title>", "<!--", "<a '", "<textarea", "<", "<div></p>", "</section>", '<p "'):
        start = time.perf_counter()
        html_text.main_text(article + part * (1_000_000 // len(part)))
        assert time.perf_counter() - start < 30, part


def test_odd_pages(spark, odd):
    pages = [(1, None, None), (2, "u", ""), (3, "u", "<p"), (4, "u", "<article><p>&#233;&lt;b&gt; <!-- x"), (4, "u", "<script>x"), (5, "u", "<div>" * 50_000 + "x")]
    found = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect())[:5] == [(1, "", 0), (2, "", 0), (3, "", 0), (4, "", 0), (4, "é<b>", 4)]
    every = queries.page_texts(spark, odd)
    assert every.count() == queries.table(spark, odd, "pages").count()
    assert every.filter("n_chars = 0").count() < 0.1 * every.count()
