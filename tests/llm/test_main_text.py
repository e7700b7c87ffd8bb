"""Articles of web pages: small made-up pages, and a plain cut of the generated ones."""

import html
import re

from bondlens.llm.main_text import extract_main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
<div class="content"><article><header><h2>Title {0}</h2></header><p>First&nbsp; &lt;b&gt; <b>bo</b>ld {0}<p>Second<br>line
<script>var t = "</p>";</script><div class="share-buttons">Share</div><ul><li>One<li>Two</ul></article></div>
<div id="comments"><article><p>Reader {0}</article></div><aside>Side</aside><!-- <p>no --><footer>&copy; Foot</footer></body></html>"""


def run(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in extract_main_text(pages).collect()}


def test_small_pages(spark):
    rows = [(n, f"http://a.example/{n}", PAGE.format(n)) for n in range(3)]
    rows += [(3, "http://b.example/", "<div>Plain &amp; short</div><div class='ad'>Buy</div>"), (4, None, None),
             (5, "http://b.example/x", ""), (6, "x", "no markup < at all"), (7, "//c.example", "<p>open <script> never closed"),
             (8, "http://b.example/l", "<div>" * 3000 + "deep"), (9, "http://b.example/l", "<a " * 50000)]
    got = run(spark, rows)
    for n in range(3):
        assert got[n] == f"Title {n} First <b> bold {n} Second line One Two"
    assert [got[n] for n in range(3, 10)] == ["Plain & short", "", "", "no markup < at all", "open", "deep", ""]
    assert run(spark, []) == {}


def test_texts_of_the_template_are_dropped_without_an_article(spark):
    plain = """<div id="header">Shop &amp; name</div><div class="text"><p>About {0}<p>More {0}</div><div class="bottom">(c) Firm</div>"""
    rows = [(n, f"http://plain.example/{n}", plain.format(n)) for n in range(5)]
    layouts = ["<div id='top'>Shop</div><article>{0}</article>", "<p>Shop</p><main>{0}</main>", "<div>Shop</div><div>{0}</div>"]
    rows += [(n, f"http://mixed.example/{n}", layouts[n % 3].format(f"Text {n}")) for n in range(5, 14)]
    rows += [(n, f"http://copies.example/{n}", "<p>Same text") for n in range(14, 18)]
    want = {n: f"About {n} More {n}" if n < 5 else f"Text {n}" if n < 14 else "Same text" for n in range(18)}
    assert run(spark, rows) == want


def test_names_and_loose_markup_do_not_hide_a_text(spark):
    pages = ["<html><head><title>x</title><body><p>Hello</p>", '<body class="home has-sidebar"><p>Hello</body>',
             '<div class="no-comments">Hello</div>', '<article class="post share">Hello</article>',
             """<div data-x="a > b" title='c > d'><p>Hello""", '<article class="comment">Reader</article><p>Hello',
             '<p data-class="menu">Hel<b title=">">lo</b></p><div class=menu>Home</div>', '<p>Hello</p><a href="never closed>',
             "<p>Hello" + '<a b="' * 40001]
    rows = [(n, f"http://{n}.example/", page) for n, page in enumerate(pages)]
    assert run(spark, rows) == dict.fromkeys(range(len(pages)), "Hello")


def test_classes_decide_what_belongs_to_the_template(spark):
    """Invented class names and no article tag: a shared sentence stays, a box on most pages goes."""
    def page(n):
        box = "<div class='qq'><p>Sale ends</p><p>on Monday</p></div>" if n % 4 else ""
        shared = "<p>As we said before." if n % 3 else ""
        return f"<div class='zz'>Shop<p>Open daily</div>{box}<div class='yy'><p>Story {n}{shared}<p>End {n}</div><div class='xx'>Firm</div>"

    rows = [(n, f"http://h.example/{n}", page(n)) for n in range(12)]
    # One page has the texts of the template in another order: the one out of order is its own.
    rows.append((12, "http://h.example/12", "<div class='zz'>Open daily<p>Shop</div><div class='yy'><p>Story 12</div><div class='xx'>Firm</div>"))
    got = run(spark, rows)
    assert {n: got[n] for n in range(12)} == {
        n: f"Story {n}{' As we said before.' if n % 3 else ''} End {n}" for n in range(12)}
    assert got[12] in ("Shop Story 12", "Open daily Story 12")


def test_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.example", "<p>One", "x", 2)], "page_id long, url string, html string, _template string, more int")
    assert [tuple(r) for r in extract_main_text(pages).collect()] == [(1, "http://a.example", 2, "One")]


def test_generated_pages_have_their_articles(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    got = {(r.page_id, r.url): r.text for r in extract_main_text(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html or "", re.S)
        inner = re.sub(r"</?b>", "", article[1]) if article else ""
        assert got[r.page_id, r.url] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner)).split())
