import random
import time
from html import escape

import pytest

from churnlens.llm.main_text import Page, extracted, is_part

#: Made-up boilerplate around the articles of these tests.
AROUND = [
    '<nav><ul><li><a href="/a">News, and more</a></li><li><a href="/b">Sport</a></ul></nav>', "<header><h2>The Daily</h2></header>",
    '<div class="ad-slot">Buy now, save big, pay less, smile.</div>', '<div id="cookieNotice"><p>We use cookies, as all do.</p></div>',
    '<aside><p>Also read, if you like: nothing.</p></aside>', "<form><label>Name</label><input><p>Send us your thoughts, please.</p></form>",
    "<script>var a = '<p>no, never</p>';</script>", "<style>p > b {color: red}</style>", "<!-- <p>hidden, too</p> -->",
    '<section class="comments"><article class="comment"><p>First, as always! A long comment, with commas, and more, and more.</p></article></section>',
    "<footer><p>&copy; The Daily, all rights reserved</p></footer>", '<div class="share-buttons"><a href="#">Share</a></div>']


def paragraph(r: random.Random) -> str:
    words = ["tea & cake", "a < b", "so", "über", "it’s", "rain,", "“yes”", "漢字", "\U0001f600", "plain", "words"]
    return " ".join(r.choice(words) for _ in range(r.choice([1, 3, 12, 80])))


@pytest.mark.parametrize("seed", range(60))
def test_finds_the_article_whatever_stands_around_it(seed):
    r = random.Random(seed)
    blocks = [paragraph(r) for _ in range(r.choice([1, 2, 5, 30]))]
    tag, end = r.choice([("<p>", "</p>"), ("<p><b>", "</b>"), ("<p>", ""), ("<p class='with-sidebar'>", "</p>")])
    body = "\n ".join(tag + escape(x).replace(" ", r.choice([" ", "\n\t", "<br>"])) + end for x in blocks)
    box = r.choice(["article", "main", "div"])
    around = r.sample(AROUND, r.randint(0, len(AROUND)))
    cut = r.randint(0, len(around))
    page = "".join(around[:cut]) + f"<{box}><h1>A title</h1>{body}</{box}>" + "".join(around[cut:])
    page = r.choice(["{}", "<html><head><title>x</title></head><body class=no-comments>{}", "<body><div><form id=page>{}</form></div></body>"]).format(page)
    assert Page(page).main_text() == "\n".join(["A title", *blocks])


def test_sections_lists_and_tables_of_an_article_stay():
    page = """<div><h1>T</h1><div class=body><p>One, two, three, four, five, and so on, and on.<ul><li>a<li>b <i>c</i>d</ul>
              <table><tr><td>x<td>y</table><blockquote>Said.</blockquote></div></div><ul><li><a href=/>elsewhere</a></ul>"""
    assert Page(page).main_text() == "T\nOne, two, three, four, five, and so on, and on.\na\nb cd\nx\ny\nSaid."
    teasers = "".join(f"<article><h2>Story {i}</h2><p>Much, much to say here.</p></article>" for i in range(3))
    assert Page(f"<body>{teasers}</body>").main_text().count("Story") == 3


def test_names_of_parts():
    assert all(is_part(x) for x in (' class="top-ad"', " id=siteFooter", " class='x sidebar-left'", ' role="navigation"'))
    assert not any(is_part(x) for x in (' class="with-sidebar"', " id=no-comments", ' data-class="ad"', " class='download load-more'", ""))


@pytest.mark.parametrize("page", ["", "no tags at all", "<", "<<<a", "<p", "<script>never ends", "<!-- never ends", "</ >x", "<p>a</div></p>b"])
def test_broken_pages(page):
    assert isinstance(Page(page).main_text(), str)


@pytest.mark.parametrize("part", ["<div>", '<a "', "<li><div>", "<!--", "</p>", "<p><b>", "&amp", "<script>", "<td><ul>"])
def test_time_grows_with_the_length_only(part):
    start = time.process_time()
    Page(part * 100_000).main_text()
    assert time.process_time() - start < 20


def test_every_row_has_a_result(spark):
    rows = [(1, "http://a.example/", None, "x"), (2, None, "", "x"), (2, None, "<p>Twice</p>", "x"), (2, None, "<p>Twice</p>", "x"),
            (None, "", "<article>&eacute;&nbsp;té &#128512;</article>", "x"), (3, "", "<p>" + "long, " * 200_000, "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    got = sorted(((r.page_id, r.text[:9], r.n_chars) for r in extracted(pages).collect()), key=str)
    assert got == sorted([(1, "", 0), (2, "", 0), (2, "Twice", 5), (2, "Twice", 5), (None, "é té \U0001f600", 6), (3, "long, lon", 1_199_999)], key=str)
    assert extracted(pages.limit(0)).count() == 0
