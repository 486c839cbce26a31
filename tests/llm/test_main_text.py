"""Main text of web pages; all pages and addresses are made up for the tests."""

from __future__ import annotations

from dukkan.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="wrap sidebar-left"><nav><a href="/">Home</a></nav><article><header><h1>On &lt;tags&gt; &amp; caf&eacute;s</h1></header>
<p>One <b>bold</b>word<a class="share">Share</a>,<br>two&nbsp; lines<p>left open<ul><li>first<li>second</ul>
<div class="notice">Closed on Monday</div><table><tr><td>1</td><td>2<tr><td>3</table><h2 id="related-work">Related work</h2>
<form>Your name <input></form><aside>See also</aside></article><section id="comments"><article class="comment">Nice!</article></section></div>
<footer>&copy; me</footer></body></html>"""


def test_page_parts():
    lines = ["On <tags> & cafés", "One boldword, two lines", "left open", "first", "second", "1 2", "3", "Related work"]
    assert main_text(PAGE, set()).split("\n") == lines


def test_broken_markup():
    assert main_text("", set()) == main_text("<script>if (a<b) x", set()) == ""
    assert main_text("1 < 2 <![foo[ x ]]><!-- a > b -->&amp;lt; <b>y", set()) == "1 < 2 &lt; y"
    assert main_text("<div class='no-sidebar'><p>text</div></div></p><a href='", set()) == "text"
    assert main_text("<div>" * 50_000 + "deep" + "</p>" * 50_000, set()) == "deep"


def test_site_templates_are_removed(spark):
    page = "<body><div><p>Welcome to our little site</p><span>Ring us</span></div><div><p>Story {0}</p><p>{1}</p></div><p>Bye</p></body>"
    common = lambda i: "A saying that some stories share" if i % 4 == 0 else f"Its end {i}"
    rows = [(i, f"https://Shop.example.org/{i}", page.format(i, common(i))) for i in range(40)]
    rows += [(100, "https://other.example.org/1", page.format(1, 2)), (101, "no address", page.format(1, 2)), (102, None, None), (103, "http://[", "")]
    # One story under many addresses is no template.
    rows += [(200 + i, f"https://copies.example.org/{i}", page.format(1, 2)) for i in range(30)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, text string, templates string")
    found = {r.page_id: r for r in extract_main_text(docs).collect()}
    whole = "Welcome to our little site Ring us Story 1 2 Bye"
    assert len(found) == len(rows) and found[0].templates == "y"
    assert all(found[i].text == f"Story {i}\n{common(i)}" for i in range(40))
    assert all(found[i].text.split() == whole.split() for i in (100, 101, *range(200, 230)))
    assert found[102].text == found[103].text == ""


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "url string, html string")).count() == 0
