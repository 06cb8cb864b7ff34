import html
import random
import re

from graphloom.llm import jobs
from graphloom.llm import page_text as pages

# Pages here are made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Site &amp; name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>The  title</h1></header><p>One &lt;b&gt; <b>bold</b>,<br>two.<p>Three &copy;&nbsp;x<script>var t="</p>";</script>
<div class="ad">Buy</div><form>Mail <input name=x></form><section id="comments"><p>First!</p></section><blockquote>Last</blockquote></article>
<aside>Other</aside><footer>Foot</footer></body></html>"""


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(2000):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 12))] for _ in range(2))
        shared = sorted(pages.shared_lines(a, b))
        assert len(shared) == longest(a, b)
        rest = iter(b)
        assert all(a[i] in rest for i in shared)


def test_article_without_its_surroundings():
    assert pages.main_text(pages.page_lines(PAGE), None) == "The title\n\nOne <b> bold, two.\n\nThree © x\n\nLast"


def test_only_real_attributes_leave_text_out():
    page = """<div style="overflow:hidden" aria-hidden="false" data-id="menu"><article><h2 id="related-work">Related work</h2>
    <p id=share title='x hidden class="ad"'>See <a href=/hidden-gems>hidden gems</a> and <span id="Social_life">more</span>.</p>
    <p hidden>Gone</p><div HIDDEN="">Gone</div><div id='related'>Gone</div><p class = "ad">Gone</p></article></div>"""
    assert pages.main_text(pages.page_lines(page), None) == "Related work\n\nSee hidden gems and more."


def test_wrappers_and_headers_of_an_article_stay():
    page = """<body class="home"><div class="site has-sidebar no-footer"><div class="site-header">Site</div><article class="post">
    <header class="entry-header"><h1>Title</h1></header><div class="post-header">By A</div><p>Text</p>
    <div class="header ads">Buy</div><footer class="entry-footer">Tags</footer></article><div class="sidebar">Side</div></div>"""
    assert pages.main_text(pages.page_lines(page), None) == "Title\n\nBy A\n\nText"


def test_neighbours_beyond_copies_and_by_query(spark):
    page = "<div>Menu</div><div>{}</div><div>Foot</div>"
    rows = [(i, "http://a.example/one", page.format("One")) for i in range(3)]
    rows += [(3, "http://a.example/two", page.format("Two"))]
    rows += [(i, f"http://b.example/?p={i}", page.format(f"Post {i}")) for i in range(4, 8)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = {r.page_id: r.text for r in pages.extract_pages(df).collect()}
    assert got == dict(enumerate(["One", "One", "One", "Two", "Post 4", "Post 5", "Post 6", "Post 7"]))


def test_neighbours_show_what_belongs_to_the_template(spark):
    page = "<div>Welcome to the site</div><div>{}</div><div>{}</div><div>All rights kept</div>"
    rows = [(i, f"http://a.example/{'news' if i < 4 else 'blog'}/{i}", page.format(f"Story {i}", f"More {i}")) for i in range(8)]
    rows += [(8, "http://b.example/", page.format("Alone", "here")), (9, None, None), (10, "x", ""), (None, None, "<p>Only"), (0, rows[0][1], rows[0][2])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, host int")
    got = [(r.page_id, r.text) for r in pages.extract_pages(df.coalesce(1)).collect()]
    assert len(got) == len(rows) and got.count((0, "Story 0\n\nMore 0")) == 2
    texts = dict(got)
    assert all(texts[i] == f"Story {i}\n\nMore {i}" for i in range(8))
    assert texts[8] == "Welcome to the site\n\nAlone\n\nhere\n\nAll rights kept"
    assert texts[9] == texts[10] == "" and texts[None] == "Only"
    assert pages.extract_pages(df.limit(0)).count() == 0


def test_corpus_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = jobs.table(spark, f"{data_root}/{folder}", "pages").collect()
        got = jobs.extract_articles(spark, f"{data_root}/{folder}").collect()
        want = []
        for r in source:
            article = re.search(r"<article>(.*?)</article>", r.html or "", re.S)
            blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
            texts = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
            want.append((str(r.page_id), "\n\n".join(t for t in texts if t)))
        assert sorted((str(r.page_id), r.text) for r in got) == sorted(want)
        assert all(r.n_chars == len(r.text) for r in got)
