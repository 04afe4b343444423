"""Main text of made-up pages from two templates."""

from ledgerline.llm.extract import align, extract_text, fold

NEWS = ('<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><div id="cookie-notice">No</div><nav><ul>%s</ul></nav>'
        '<!-- no --><div class="ad">No</div><article><h1>Title &amp; more</h1>%s</article><section class="comments"><p>No</p></section>'
        '<script>var t="</p><article>No";</script><footer>&copy; No</footer></body></html>')
BLOG = ('<body><header>No</header><div class="post"><p>%s<p>Second&nbsp; <i>pa</i>rt<br>end</div><aside>No</aside>'
        '<form>No<input></form></body>')


def test_articles_are_read_without_what_stands_around_them(spark):
    rows, want = [], {}
    for i in range(40):
        news = NEWS % ("<li><a href='/'>No</a></li>" * (i % 5 + 1), "".join(f"<p>Part {i}\n {j} &lt;b></p>" for j in range(i % 4)))
        rows += [(2 * i, f"http://news.test/{i}", news), (2 * i + 1, f"http://blog.test/{i}", BLOG % f"<b>First {i}</b>")]
        want[2 * i] = "\n\n".join(["Title & more"] + [f"Part {i} {j} <b>" for j in range(i % 4)])
        want[2 * i + 1] = f"First {i}\n\nSecond part end"
    rows += [(100, None, None), (101, "http://news.test/x", ""), (102, "http://news.test/y", "plain < text"), (103, "x", "<nav>No")]
    want |= {100: "", 101: "", 102: "plain < text", 103: ""}
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(pages.repartition(5)).collect()}
    assert {i: r.text for i, r in got.items()} == want and all(r.n_chars == len(r.text) for r in got.values())
    assert extract_text(pages.limit(0)).count() == 0


def test_wrappers_fold_repeats_and_make_parts_optional():
    one, two = fold(list("a(#)(#)(#)b")), fold(list("a(#)cb"))
    assert one == [("a", False, False), *[(t, False, True) for t in "(#)"], ("b", False, False)]
    assert align(one, two) == [("a", False, False), *[(t, False, True) for t in "(#)"], ("c", True, False), ("b", False, False)]


def test_words_on_the_page_itself_do_not_make_it_an_aside(spark):
    # Made-up pages with classes as blog systems write them.
    page = ('<html class="custom-header"><body class="no-sidebar"><div id="page"><main class="has-sidebar"><article class="comments-open">'
            '<p>Text %s</p></article><div id="comments"><article class="comment-body">No</article></div></main></div></body></html>')
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", page % i) for i in range(3)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == {i: f"Text {i}" for i in range(3)}


def test_a_notice_on_every_page_of_a_host_is_no_article_text(spark):
    # Made-up pages; the notices have no telling names, and one article is there under three addresses.
    page = "<body><div>We moved <b>house</b></div><article><div class='x1'>Call us</div><p>Text %s</p></article></body>"
    rows = [(i, f"http://a.test/{i}", page % i) for i in range(5)] + [(i, f"http://b.test/{i}", page % "same") for i in range(5, 8)]
    rows += [(i, f"http://c.test/{i}", f"<body><div>Call us</div><div>Text {i}</div></body>") for i in range(8, 12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = {i: "Call us\n\nText same" if 5 <= i < 8 else f"Text {i}" for i in range(12)}
    assert {r.page_id: r.text for r in extract_text(pages).collect()} == want
