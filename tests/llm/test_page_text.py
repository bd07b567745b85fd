"""Main texts of made-up pages: marked articles, templates without marks, and broken markup."""

from __future__ import annotations

import html
import re
import time

import pytest

from martkit.llm import page_text
from martkit.session import table
from tests.conftest import table_dirs

SCHEMA = "page_id bigint, url string, html string, text int"


def texts(spark, pages):
    found = page_text.main_texts(spark.createDataFrame(pages, SCHEMA))
    assert found.columns == ["page_id", "url", "text"]
    return {r.page_id: r.text for r in found.collect()}


def test_marked_articles(spark):
    marked = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
    <main><article class="post with-comments"><header><h1>A &amp; B</h1></header><p>One <b>bold</b>\n  word&nbsp;here<br>more<p>Two<ul><li>x<li>y</ul>
    <div class="ad">Buy</div><form>Mail <input></form><table><tr><td>c1<td>c2</table>tail<section id="comments"><p>First!</p></section></article></main>
    <aside>Related</aside><footer>&copy; me</footer></body></html>"""
    want = "A & B\n\nOne bold word here more\n\nTwo\n\nx\n\ny\n\nc1\n\nc2\n\ntail"
    cut = "<article><p>Whole</p><p>half &am"
    got = texts(spark, [(1, "http://a.b/", marked, 1), (2, None, None, 1), (3, "x", "", 1), (4, "x", cut, 1), (5, "x", cut + "p; <a hre", 1), (6, "x", "just text", 1), (6, "x", "just text", 1)])
    assert got == {1: want, 2: "", 3: "", 4: "Whole\n\nhalf &am", 5: "Whole\n\nhalf &", 6: "just text"}


def test_names_made_from_titles_keep_their_text():
    page = """<article id="share-price" class="post category-social-media"><h1 id="login">Log in</h1><section id="related-work"><h2 id="notice-period">Notice</h2>
    <p>The <span id="share-price">price</span> of <code><span class="token comment"># all</span></code></p></section><section id="promotion"><p>Rank</p></section>
    <div id="comments"><p>First!</p></div><div class="relatedPosts"><p>More</p></div><div class="share-buttons">Send</div><div class="ad">Buy</div></article>"""
    assert [b["text"] for b in page_text.page_blocks(page)["blocks"]] == ["Log in", "Notice", "The price of # all", "Rank"]


def test_templates_are_removed_by_importance(spark):
    page = ('<body><div class="top"><p>Welcome to our site</p></div><div class="c"><h2>Summary</h2><p>Story {0} begins</p>{1}</div>'
            '<div class="x7"><p>All rights are ours</p></div></body>')
    pages = [(i, f"http://site.com/{i}", page.format(i, f"<p>and {i} ends</p>" * (i % 4)), 1) for i in range(30)]
    pages += [(100, "http://other.com/", page.format(100, ""), 1)]
    pages += [(i, "http://copies.com/", "<p>Same text</p>", 1) for i in range(200, 210)]
    got = texts(spark, pages)
    for i in range(30):
        assert got[i].split("\n\n") == ["Summary", f"Story {i} begins", *[f"and {i} ends"] * (i % 4)]
    assert got[100].startswith("Welcome")
    assert got[205] == "Same text"


def test_copies_on_a_host_keep_their_text(spark):
    body = "".join(f"<p>Paragraph {n}</p>" for n in range(20))
    text = [f"Paragraph {n}" for n in range(20)]
    pages, want = [], {}
    for at, page in enumerate(("<article><h1>{0}</h1>{1}</article>", '<div class="c"><h1>{0}</h1>{1}</div>')):
        start = at * 1000
        for i in range(start, start + 6):  # one body under own headlines
            pages.append((i, f"http://near{at}.com/{i}", page.format(f"Title {i}", body), 1))
            want[i] = [f"Title {i}", *text]
        for i in range(start + 100, start + 400):  # copies of one page, and another page
            pages.append((i, f"http://same{at}.com/{i}", page.format("Title", body), 1))
            want[i] = ["Title", *text]
        pages.append((start + 400, f"http://same{at}.com/", page.format("Other", "<p>Own</p><p>words</p>"), 1))
        want[start + 400] = ["Other", "Own", "words"]
    for i in range(2000, 2006):  # one body with a line of its own on each page
        pages.append((i, f"http://lines.com/{i}", f"<article><h1>Title {i}</h1>{body}<div>Seen {i} times</div></article>", 1))
        want[i] = [f"Title {i}", *text, f"Seen {i} times"]
    got = texts(spark, pages)
    assert {i: t.split("\n\n") for i, t in got.items()} == want


def test_whole_articles_of_the_tables(spark):
    for tables_dir in table_dirs():
        pages = {r.page_id: r.html or "" for r in table(spark, tables_dir, "pages").collect()}
        for r in page_text.page_texts_job(spark, tables_dir).collect():
            article = page_text.readable(pages[r.page_id].partition("<article>")[2].partition("</article>")[0].partition("<footer>")[0])
            words = re.sub(r"<[^>]*>", " ", article)
            assert "".join(r.text.split()) == "".join(html.unescape(words).split())
            assert r.n_chars == len(r.text) and not re.search(r"(?<!\n)\n(?!\n)", r.text)


def test_deeply_nested_page():
    blocks = page_text.page_blocks("<div class='some-name'>x" * 20_000)["blocks"]
    assert len(blocks) == 20_000 and len({b["place"] for b in blocks}) == 20_000


def test_empty_table(spark):
    assert page_text.main_texts(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a</p><![ x>b", "a\n\nb"), ("<!-- a --!><p>b</p>", "b"), ("<p>a</p><!-- b <p>c</p>", "a"), ("<p>a<!-- x -->b</p><!---><p>c</p>", "ab\n\nc"),
    ("<p>a</p><![CDATA[ b ]]><?php c ?><!DOCTYPE html>", "a"), ("<script>'<!--'</script><p>a</p><style>p{", "a"),
    ("<p>a</p>" + "<a " * 350_000, "a"), ("<p>a</p>" + "<!--" * 250_000, "a"), ("<p>a &lt; b</p>" + "<![" * 300_000, "a < b"),
])
def test_malformed_markup(html, text):
    """Made-up broken pages are read quickly and give only what a browser shows."""
    began = time.monotonic()
    assert "\n\n".join(b["text"] for b in page_text.page_blocks(html)["blocks"]) == text
    assert time.monotonic() - began < 10
