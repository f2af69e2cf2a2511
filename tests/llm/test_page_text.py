import time

import pytest

from starmart.llm.page_text import FEATURES, block_tree, extract_pages, main_text, text_blocks

#: Made-up pages.
ARTICLE = (
    "<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var a='</p><p>no';</script></head><body class='has-sidebar'>"
    "<header><h2>Site name</h2><form><label>Search</label><input></form></header>"
    "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul></nav><!-- <p>hidden</p> -->"
    "<div class=\"cookie-notice\"><p>We use cookies to make this page work well for all of our many readers.</p></div>"
    "<article><header><h1>A   title&nbsp;here</h1></header><p><b>First &lt;b&gt; line\n of text, caf&eacute;.<br><p>Ok.</p>"
    "<div class='ad'>Buy this wonderful thing now, it is cheap and good and you need it.</div>"
    "<p>A longer paragraph with a <a href='x>y'>link</a> inside and many more words after it.</p>"
    "<section id='comments'><p>I am a reader and I write a long comment that looks like text of the page.</p></section></article>"
    "<aside><p>Other stories that you may like to read on this site.</p></aside><footer>&copy; Site. All rights reserved by us.</footer></body></html>")
PLAIN = (
    "<body><table><tr><td><a href=1>Home</a></td><td><a href=2>Links</a></td></tr></table>"
    "<p>This page has no marked parts but it does hold quite a long paragraph of words that people would read.</p>"
    "<p>It has another one, too, which is about as long as the first and has no links in it at all.</p>"
    "<p><a href=3>Next page</a></p></body>")


def test_main_text(spark):
    rows = [(1, "u", ARTICLE), (2, None, PLAIN), (3, "u", None), (4, "u", ""), (5, "u", "<p"), (6, "u", "<script>" * 20_000),
            (7, "u", "<a b='" * 50_000), (8, "u", "<div>" * 5_000 + "<article><p>Deep text of a page.</p>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'x' AS text")
    got = {row.page_id: row for row in extract_pages(pages).collect()}
    assert got[1].text.split("\n") == [
        "A title here", "First <b> line of text, café.", "Ok.", "A longer paragraph with a link inside and many more words after it."]
    assert got[2].text.count("\n") == 1 and got[2].text.startswith("This page")
    assert [got[i].text for i in (3, 4, 6)] == ["", "", ""] and got[8].text == "Deep text of a page."
    assert all(row.n_chars == len(row.text) for row in got.values())
    assert extract_pages(pages.limit(0)).count() == 0


def test_long_attributes_stay_in_their_tag():
    long = "if (a > b) { show('<p class=ad>'); } " * 100
    page = (f'<article data-state="{long}" class="post"><p onclick="{long}">The text of a made-up page, which is all that counts.</p>'
            f'<div style="{long}" class="comments"><p>I am a reader and I write a long comment that looks like text.</p></div></article>')
    assert main_text(page, block_tree()) == "The text of a made-up page, which is all that counts."
    many = "".join(f' data-{i}="a > b"' for i in range(200))
    assert [block[0] for block in text_blocks(f"<p{many}>Text</p>")] == ["Text"]


def test_stray_quotes_do_not_swallow_text():
    page = '<p class="x"">One.</p><p title=it\'s>Two.</p><a href="x">Three.</a><p title="open>Four.</p>'
    assert [block[0] for block in text_blocks(page)] == ["One.", "Two.", "Three.", "Four."]


@pytest.mark.parametrize("part", ["<a b='", '<a b=">"', "<a b=\">' ", "<a \">\"", "<a b= ", "<p =", "<script a='>"])
def test_broken_tags_take_linear_time(part):
    start = time.process_time()
    text_blocks(part * 50_000)
    text_blocks(part * 50_001 + '"')
    assert time.process_time() - start < 5


def test_neighbours_tell_short_lines_from_teasers():
    """Two lines of equal length on a made-up page without marked parts: one between links, one between paragraphs."""
    text = "<p>" + "This is one of the long paragraphs of the text, with no link in it at all. " * 2 + "</p>"
    link = "<p><a href=1>More of this</a></p>"
    page = f"{link}<p>Five words about another story</p>{link}{link}{text}<p>A short line of text</p>{text}{link}"
    kept = main_text(page, block_tree()).split("\n")
    assert "A short line of text" in kept and len(kept) == 3
    alone = ("links", "main", "side", "words")
    assert any(FEATURES[feature] not in alone for feature in used(block_tree()))


def used(node):
    return {node[0]} | used(node[2]) | used(node[3]) if isinstance(node, tuple) else set()


def test_comments_and_related_stories_in_article_tags():
    """A made-up page whose comments and teasers are articles of their own."""
    page = ("<article class='post has-comments'><p>The text of the page is in this paragraph.</p>"
            "<article class='comment'><p>I am a reader and I have a long opinion on this text.</p></article></article>"
            "<article class='related-story'><p>Another story that you may like to read on this site.</p></article>")
    assert main_text(page, block_tree()) == "The text of the page is in this paragraph."
