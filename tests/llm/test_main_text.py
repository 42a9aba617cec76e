"""Articles of made-up web pages."""

import pytest

from quarry.llm.main_text import Page, main_texts

STORY = "<h1>The &lt;b&gt; title</h1><p>Hello <b>wor</b>ld, this<br>is a   story &amp; a <i>long</i> one."
TEXT = "The <b> title Hello world, this is a story & a long one."
AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
{}<aside>More</aside><form>Mail <input></form><footer>&copy; me</footer><script>var x = "</p>";</script></body></html>"""


def text_of(source):
    page = Page(source)
    found = page.containers()
    return page.text(max(found, key=found.get)) if found else ""


@pytest.mark.parametrize("article", [
    f"<article>{STORY}</article>", f'<div id="wrap"><div class="post-17 entry">{STORY}</div></div>',
    f'<main>{STORY}<section id="comments"><p>Nice post!</p></section></main>',
    f"<article>{STORY}<ul><li><a>one</a><li><a>two</a><li><a>three</a></ul></article>",
    f"<article><header>{STORY}</header></article>"])
def test_what_surrounds_an_article_goes(article):
    assert text_of(AROUND.format(article)) == TEXT


@pytest.mark.parametrize("source, text", [
    ("", ""), ("just text &amp; more", "just text & more"), ("<p", "<p"), ("<!-- never closed", ""),
    ("</div></p>a<b>c", "ac"), ('<a title="x > y">a</a> b', "a b"), ("<p>one<p>two", "one two")])
def test_broken_markup(source, text):
    page = Page(source)
    assert page.text(0) == text


def test_long_broken_pages_take_linear_time():
    for part in ('<a href="', "<a b='\"", "<script ", "<div><section>", "<!--"):
        Page(part * 50_000)


def test_pages_of_a_host_agree(spark):
    plain = AROUND.format('<div class="story">STORY</div><div class="talk">TALK</div>')
    long, short = "A long story that goes on and on. " * 9, "A short one."
    rows = [(i, f"https://news.example.com/{i}", plain.replace("STORY", long).replace("TALK", short)) for i in range(4)]
    # On its own, this page would give the longer discussion.
    rows += [(9, "http://news.example.com:80/9", plain.replace("STORY", short).replace("TALK", long))]
    rows += [rows[0], (None, None, None), (11, "not an address", ""), (12, None, f"<article>{STORY}</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' text", "1 path")
    got = sorted(((r.page_id, r.url, r.text) for r in main_texts(pages).collect()), key=repr)
    texts = [long.strip()] * 4 + [short, long.strip(), "", "", TEXT]
    assert got == sorted(((i, url, text) for (i, url, _), text in zip(rows, texts)), key=repr)
    assert main_texts(pages.limit(0)).collect() == []
