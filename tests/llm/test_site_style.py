"""Main text of made-up pages whose article is known."""

import re
from html import unescape

from accrue.llm.site_style import Page, extract_main_text, main_text_report


def test_page_rules():
    def text(source):
        return Page(source).main_text(frozenset())

    assert text("") == text("<p></p><!-- x") == text("<script>var a = '<p>no</p>';") == ""
    assert text("plain &amp; simple") == "plain & simple"
    assert text("<p>one<p>two <b>bold</b>\n text<br>end</p><ul><li>a<li>b</ul>") == "one\ntwo bold text end\na\nb"
    assert text("<nav><p>menu</nav><article><header><h1>T</h1></header><p>x &lt;p&gt; &nbsp; y</p></article><p>late") == "T\nx <p> y"
    assert text("<div class='side-bar sidebar'>s</div><div>kept</div><form>f</form><DIV ID=comments><p>c</div>") == "kept"
    assert text('<p title="a > b">quoted</p><p title="broken>open</p>') == "quoted\nopen"
    assert text("</div></p>1 < 2 <p>3 > 2") == "1 < 2\n3 > 2"


def test_names_do_not_remove_the_article():
    def text(source, *weighed):
        return Page(source).main_text(frozenset(), *weighed)

    menu, story = "<nav><p>menu</nav>", "<p>A story that is longer than all the rest."
    plain = "A story that is longer than all the rest."
    assert text(f"<form id=aspnetForm>{menu}<article>{story}</article><footer>f</footer></form>") == plain
    assert text(f"<form>{menu}<article><p>short</article><footer>longer than the article</footer></form>") == "short"
    assert text(f"{menu}<div class='content-sidebar-wrap'>{story}</div><div class=sidebar>s</div>") == plain
    assert text(f"{menu}<article class='post tag-search'>{story}</article><div>late</div>") == plain
    assert text(f"<article>teaser</article><div class=story>{story}</div>{menu}") == f"teaser\n{plain}"
    assert text(f"<div>{story}</div><aside><article>teaser</article></aside>") == plain
    notes = f"<article>{story}</article><div class=related><p>Own notes</div>"
    assert text(notes) == plain
    assert text(notes, frozenset(Page(notes).elements)) == f"{plain}\nOwn notes"


def test_comments_and_adverts_go_whatever_they_hold(spark):
    rows = []
    for i in range(1, 13):
        comments = "".join(f"<{'p' if (i + k) % 2 else 'div'}>Reader {k} of {i} has much to say about this" for k in range(i + 3))
        advert = f"<div class='ad wide'>{'<b>Buy</b><p>now' * i} {i}</div>"
        rows.append((i, f"http://a.example/{i}", f"<div class=x><h1>Story {i}</h1><p>Its {i * i} words</div>{advert}<section id=comments>{comments}</section>"))
        rows.append((i + 100, f"http://b.example/{i}", f"<div class=x><p>Its {i * i} words</div><div id=comments><article>{comments}</article></div>"))
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Story {i}\nIts {i * i} words" for i in range(1, 13)} | {i + 100: f"Its {i * i} words" for i in range(1, 13)}


def test_empty_drawings_end_where_they_begin():
    assert Page("Before<svg/>, <svg width='1' /><p>after<svg><path/>no</svg>").main_text(frozenset()) == "Before,\nafter"


def test_importance_outvotes_names(spark):
    """Branches with the same kind of name: one has other text and tags on each page, one only other text."""
    rows = [
        (i, f"http://a.example/{i}", f"<article><p>{'Long story ' * 9}{i}</article><div class=related>{f'<p>Note {i}' * i}</div><div class=promo><p>Buy {i}</div>")
        for i in range(1, 13)
    ]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 12
    for r in got:
        i = r["page_id"]
        assert r["text"].split("\n") == [f"{'Long story ' * 9}{i}", *[f"Note {i}"] * i]


def test_small_sites_are_judged(spark):
    story = "<div class=x><p>Own words of a longer story number"
    rows = [(i, f"http://a.example/{i}", f"<div class=top><p>Welcome to us!</div>{story} {i}</div>") for i in range(3)]
    rows += [(i, f"http://b.example/{i}", f"<h1>Copy {i}</h1>{story} 1</div>") for i in range(10, 12)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    plain = "Own words of a longer story number"
    assert got == {i: f"{plain} {i}" for i in range(3)} | {i: f"Copy {i}\n{plain} 1" for i in (10, 11)}


def test_deep_nesting(spark):
    """Every one of 20,000 open elements has a word of its own; the end tags belong to none of them."""
    page = "".join(f"<div>w{i}" for i in range(20000)) + "</p></section>" * 20000
    got = extract_main_text(spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")).collect()
    assert got[0]["text"] == "\n".join(f"w{i}" for i in range(20000))


def test_same_branches_of_a_site_go(spark):
    rows = [(i, f"http://a.example/{i}", f"<div class=top><p>Welcome to us!</div><div class=x><p>Own words {i * i}</div>") for i in range(40)]
    rows += [(100, "http://b.example/", rows[0][2]), (None, None, None), (102, "no address", ""), (3, *rows[3][1:])]
    got = extract_main_text(spark.createDataFrame([(*r, "h") for r in rows], "page_id long, url string, html string, host string")).collect()
    texts = {(r["page_id"], r["url"]): r["text"] for r in got}
    assert len(got) == len(rows)
    assert all(texts[i, f"http://a.example/{i}"] == f"Own words {i * i}" for i in range(40))
    assert texts[100, "http://b.example/"] == "Welcome to us!\nOwn words 0"  # one page says nothing about its site
    assert texts[None, None] == texts[102, "no address"] == ""
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(empty).count() == 0


def test_whole_table(spark, sf001):
    """The tables' pages hold one article each, of headings and paragraphs."""
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = main_text_report(spark, sf001).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r["page_id"]], re.S)[1]
        words = unescape(re.sub(r"<[^>]*>", " ", article)).split()
        assert r["text"].split() == words and r["n_chars"] == len(r["text"])
