"""Main text and URL verdicts of pages, on markup and addresses made up for the tests."""

import time

import pytest

from dotsearch.llm import html_text, url_filter

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everyone does, and more text here.</p></div>
<article><h1>Title &amp; more</h1><p>First <b>bo</b>ld sentence, with marks.<br>And a second,
 longer sentence follows here.<p>Short.</p><ul><li>An item</li></ul></article>
<aside><p>Side text, which is long enough to look like an article.</p></aside>
<div id="comments"><p>Reader comment, also long enough to look like an article.</p></div>
<footer>&copy; someone</footer></body></html>"""


def test_main_text_is_the_article():
    assert html_text.main_text(PAGE) == (
        "Title & more First bold sentence, with marks. And a second, longer sentence follows here. Short. An item")


LONG = "A sentence of the article, with marks, and more words to read. " * 9


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="no-sidebar"', 'div id="has-comments"', "form"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_do_not_hide_the_article(wrapper, inner):
    page = (f"<body><{wrapper}><{inner}><p>{LONG}</p></{inner}><div class='sidebar'><p>Side text, rather short.</p></div>"
            f"</{wrapper.split()[0]}></body>")
    assert html_text.main_text(page) == LONG.strip()


def test_long_comments_beside_an_article_stay_out():
    comments = f'<div id="comments"><article class="comment-body"><p>{LONG}</p></article><p>{LONG}</p></div>'
    assert html_text.main_text(f"<article><p>A short article, here.</p></article>{comments}") == "A short article, here."


def test_quotations_and_lists_with_paragraphs_belong_to_the_article():
    quote = "A quotation of about a hundred characters that someone once said and that the article has to cite."
    page = (f"<body><article><p>{LONG}</p><blockquote><p>{quote}</p></blockquote><p>{LONG}</p>"
            "<div><ul><li><p>An item</p></li></ul></div></article></body>")
    assert html_text.main_text(page) == f"{LONG}{quote} {LONG}An item"


@pytest.mark.parametrize("part", ["<div>x ", "<a ", "<ul><li>x ", "<nav><article>x ", "<script ", "<a '"])
def test_long_pages_take_time_in_proportion(part):
    started = time.monotonic()
    html_text.main_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - started < 30  # a quadratic step would take many minutes


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<p>a < b"), (4, "u", "<script>x"), (4, "u", "<b")],
                                  "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_main_text(pages).orderBy("page_id").collect()][:4] == ["", "", "a < b", ""]


def test_a_url_found_everywhere_fills_no_sample(spark):
    urls = ["http://hot.com/a"] * 3000 + [f"http://h{i}.{s}/{i}" for i in range(200) for s in ("com", "net")]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://x.net.org/1"])), "page_id long, url string")
    rules = [("com/", "allow"), ("net/", "block")]
    few = pages.dropDuplicates(["url"])
    verdicts = [{r.verdict for r in url_filter.judge_urls(p, rules, most=100).filter("rule IS NULL").collect()} for p in (pages, few)]
    assert verdicts[0] == verdicts[1]


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/", "block")]
    urls = [None, "no host", "https://A.Example.com/en/1?x=1", "http://www.example.com/en/", "http://com", "ftp://x.net/#a"]
    urls += [f"http://h{i}.com/{i}" for i in range(40)] + [f"http://h{i}.net/a?b={i}" for i in range(40)] + ["http://x.org/a/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"), ("com", "", None), ("x.net", "/", "net/")]
    assert [got[i].verdict for i in (2, 3, 5)] == ["block", "allow", "block"]
    assert {r.verdict for r in got.values()} == {"allow", "block"} and len(got) == len(urls)
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}
