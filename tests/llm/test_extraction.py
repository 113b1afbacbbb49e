"""Main text of pages against pages whose article is known."""

from __future__ import annotations

import html
import re

from ccikit.llm.extraction import LABELLED_BLOCKS, decide, extract_text, main_text, page_texts, text_blocks, train_tree

TREE = train_tree(LABELLED_BLOCKS)


def test_tree_learns_its_table():
    assert all(decide(TREE, row[:-1]) == bool(row[-1]) for row in LABELLED_BLOCKS)


def test_page_with_every_kind_of_furniture():
    long = "A paragraph of the article that is long enough to count as running text on any page, with &eacute; and &#38; in it."
    page = f"""<!DOCTYPE html><html><head><title>Not this</title><meta charset=utf-8></head><body class="page">
    <header><h1>Site name</h1></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies to make this site work as well as we can for all of you.</p></div>
    <article><header><h1>Title</h1></header><p>{long}</p><script>var a = "<p>no</p>";</script><!-- <p>no</p> -->
    <p>Short.<p title="a > b">two<br>lines &lt;b&gt; <b>bo</b>ld</p><div class='ad'>Buy this now</div>
    <form><label>Name</label><input name=x></form><ul><li>item</li></ul></article>
    <aside>Related stories</aside><section id="comments"><p>{long}</p></section><footer>&copy; us</footer></body></html>"""
    paragraph = html.unescape(long)
    assert main_text(page, TREE) == f"Title {paragraph} Short. two lines <b> bold item"


def test_page_without_article_markup():
    text = " ".join(["word"] * 60)
    page = f"<div><a href=x>Home</a></div><div><a href=y>News</a></div><h1>A short title here</h1><p>{text}<p>{text}</p><div><a href=z>More</a></div>"
    assert main_text(page, TREE) == f"A short title here {text} {text}"


def test_names_of_the_page_and_the_article_mark_nothing():
    text = " ".join(["word"] * 60)
    for name in ("has-sidebar", "no-sidebar", "header-fixed", "search-result"):
        for inside in (f"<p>{text}</p>", f"<article class='{name}'><p>{text}</p></article>", f"<main id={name}><p>{text}</p></main>"):
            page = f'<body class="{name}">{inside}<div class="sidebar"><p>{text} aside</p></div></body>'
            assert main_text(page, TREE) == text


# Made-up pages of many layouts. {text} is the article, {other} is text that must not come through.
LAYOUTS = [
    '<div class="site has-sidebar"><p>{text}</p><div class="sidebar"><p>{other}</p></div></div>',
    '<div class="container right-sidebar"><main><p>{text}</p></main><div class="right-sidebar"><p>{other}</p></div></div>',
    '<div class="content-with-sidebar"><main><p>{text}</p></main><aside>{other}</aside></div>',
    '<form id="aspnetForm"><div class="top-nav"><a href=x>{other}</a></div><div id="main"><p>{text}</p></div></form>',
    '<form><article><p>{text}</p></article><div class="comments"><p>{other}</p></div></form>',
    '<article><header class="entry-header"><h1>{text}</h1></header><footer>{other}</footer></article>',
    '<div class="post"><p>{text}</p></div><div id="disqus_thread"><p>{other}</p></div>',
    '<section class="share-price"><p>{text}</p></section><div class="share-buttons">{other}</div>',
    '<section id="search-results"><p>{text}</p></section><div class="search-form">{other}</div>',
    '<table><tr><td class="menu"><a href=x>{other}</a></td><td><p>{text}</p></td></tr></table>',
    '<div class="wrapper no-sidebar"><div class="entry"><p>{text}</p></div><div class="cookie-notice">{other}</div></div>',
    '<main><div class="related-work"><p>{text}</p></div></main><section class="related-posts"><p>{other}</p></section>',
    '<div role="main"><p>{text}</p></div><div role="navigation"><a href=x>{other}</a></div>',
    '<div class="sidebar-left layout"><article><p>{text}</p></article></div><footer>{other}</footer>',
    '<div id="page" class="header-fixed"><p>{text}</p><div class="newsletter-signup"><p>{other}</p></div></div>',
    '<article><p>{text}</p></article><ol class="comment-list"><li><article><p>{other}</p></article></li></ol>',
    '<div class="story"><div class="ad-slot">{other}</div><p>{text}</p></div>',
    '<dialog>{other}</dialog><div class="text"><p>{text}</p></div>',
    '<div class="x1"><a href=a>{other}</a></div><div class="x2"><p>{text}</p></div><div class="x3"><a href=b>{other}</a></div>',
    '<center><font><a href=a>Home</a> <a href=b>News</a></font></center><blockquote>{text}</blockquote>',
    '<ul><li><a href=a>One</a><li><a href=b>Two</a></ul><p>{text}</p><ul><li><a href=c>Three</a></ul>',
    '<div class="modal-open page"><p>{text}</p><div class="modal">{other}</div></div>',
]


def test_layouts():
    text, other = " ".join(f"word{k}" for k in range(90)), "nothing of this belongs to the article"
    for layout in LAYOUTS:
        page = "<html><head><title>t</title></head><body>" + layout.format(text=text, other=other) + "</body></html>"
        assert main_text(page, TREE) == text, layout


def test_words_and_links_alone_decide():
    text = " ".join(["word"] * 40)
    page = f"<p><a href=a>Start</a></p><p><a href=b>All our other pages</a></p><p>{text}</p><p>{text}</p><p><a href=c>Imprint</a></p>"
    assert not any(b.furniture or b.article for b in text_blocks(page))
    assert main_text(page, TREE) == f"{text} {text}"


def test_odd_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", "plain < text", "x"), (4, "u", "<article>" + "long " * 100_000, "x"),
            (5, "u", "<article><p>cut <a href='", "x"), (6, "u", "<p " * 5000, "x"), (7, "u", "<article>a&nbsp;\n b<", "x"), (7, "u", "</div></p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(extract_text(pages).collect(), key=str)
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    texts = {r.page_id: r.text for r in got if r.page_id in (1, 2, 4)}
    assert texts == {1: "", 2: "", 4: ("long " * 100_000).strip()}
    assert "a b<" in {r.text for r in got}
    assert extract_text(pages.limit(0)).count() == 0


def test_articles_of_the_pages_table(spark, sf001):
    got = {r.page_id: r.text for r in page_texts(spark, sf001).collect()}
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    assert len(got) == len(pages)
    for page in pages:
        inside = re.search(r"<article>(.*?)</article>", page.html or "", re.S)
        if inside:
            assert got[page.page_id] == " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inside[1])).split())
