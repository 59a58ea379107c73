import html
import re

import pytest

from paylake.llm.main_text import extract_main_text, main_text, page_texts

LONG = "It was the best of times and it was the worst of times, as the book has it, and so it is for us in the end of the day, or so they say to all of us."
RUSSIAN = "Утром туман лежал над рекой, лодки стояли у берега, рыбаки молча чинили сети, дети бежали вдоль воды, смеялись, звали собаку, искали камни."

# Pages made up for these tests.
PAGES = {
    "": "",
    "just words": "",
    "<p>one &amp; two<p>the <b>bo</b>ld\n  of it": "the bold of it",
    f"<nav><a href=x>The of and is</a></nav><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><footer>The end of it</footer>": f"{LONG} Yes. {LONG}",
    f"<div class='side ad'>{LONG}</div><article><header><h1>Title</h1></header><p>Text.<div class=comments>{LONG}</div></article>": "Title Text.",
    f"<article><p>a<br>b &lt;i&gt;</p><script>var a='<p>no</p>'</script><!-- <p>no --><form>no</form>c<p title='>'>d": "a b <i> c d",
    f"<ul><li><a href=1>{LONG}</a></ul>": "",
    # The text lies beside cards that lead to other pages.
    f"<div><h1>Title</h1><p>{LONG}</p></div>"
    + "<article><h3><a href=1>Other news</a></h3><p>What it is about.</p></article>" * 3: f"Title {LONG}",
    f"<main><p>{LONG}</p><article><h3>Other news</h3><p>It is short.</p><a href=1>Read on</a></article></main>": LONG,
    # Links without a telling class inside the article.
    f"<article><h1>Title</h1><p>{LONG}</p><h4>Read on</h4><ul><li><a href=1>One of the others</a><li><a href=2>Two</a></ul>"
    f"<div><a href=3>Buy the best of shoes</a></div><p>{LONG}</p><p>Fin.</p></article>": f"Title {LONG} {LONG} Fin.",
    # Wrappers whose attributes only look like marks.
    f"<div class='page has-sidebar' style='overflow:hidden' aria-hidden='false' data-id=ad><p>{LONG}</p><p class=ad>Buy it.</p></div>": LONG,
    f"<div style='color:red; display: none'>It is</div><div aria-hidden=true>It is</div><p hidden>It is</p><p>{LONG}</p>": LONG,
    # Longer names that tell boilerplate by one of their parts.
    "".join(f"<div class='{name}'><p>{LONG}</p></div>" for name in ("comments-area", "comment-list", "reader-comments", "cookie-banner", "site-footer", "related_posts"))
    + f"<div class='page-with-sidebar no-comments'><article><p>{LONG}</p></article></div>": LONG,
    # Languages without known stop words.
    f"<nav>Меню</nav><div><p>{RUSSIAN}</p><p>{RUSSIAN}</p></div><footer>Конец</footer>": f"{RUSSIAN} {RUSSIAN}",
    # A marked element that holds most of the text.
    f"<form><div class=widget><p>{LONG}</p><p>{LONG}</p><div class=ad>It is new.</div></div></form><p>{LONG}</p>": f"{LONG} {LONG} {LONG}",
    # A list of articles under linked titles.
    "<article><h2><a href=1>One</a></h2><p>Text.</p></article>" * 2: "One Text. One Text.",
}


@pytest.mark.parametrize("page", PAGES)
def test_pages(page):
    assert main_text(page) == PAGES[page]


def test_hostile_markup_is_fast():
    for page in ("<" * 200_000, "<a " * 100_000, "<p '" * 50_000, "<div>" * 50_000 + "</p>" * 50, "<!--" * 50_000, "<p class=ad>a" * 50_000, "<p a" + "='" * 50_000, "<script>" * 20_000):
        main_text(page)


def test_odd_rows(spark):
    rows = [(None, None, None, "x"), (1, "u", "", "x"), (1, "u", "<article>a</article>", "x"), (1, "u", "<article>a</article>", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r.text for r in extract_main_text(frame).collect()) == ["", "", "a", "a"]
    assert extract_main_text(frame.limit(0)).collect() == []


def test_corpus(spark, sf001):
    pages = {p.page_id: p.html for p in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    got = page_texts(spark, sf001).collect()
    assert len(got) == len(pages)
    for row in got:
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[row.page_id], re.S)[1]
        want = " ".join(html.unescape(re.sub(r"<[^>]*(>|\Z)", " ", article)).split())
        assert row.text == want and row.n_chars == len(want)
