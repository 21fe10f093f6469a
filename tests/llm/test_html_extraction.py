"""Test article extraction on synthetic HTML pages, with and without semantic markup."""

import pytest

from tests.rows import values
from tillbook.llm.html_extraction import extract_main_text, extract_article

FIRST_PARAGRAPH = "The river froze early this year, and the ferry stopped running for most of the winter."
SECOND_PARAGRAPH = "Nobody in the town could remember the ice being thick enough to carry a loaded cart."
ARTICLE = f"<h1>Ice</h1><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Ice\n{FIRST_PARAGRAPH}\nShort.\n{SECOND_PARAGRAPH}"
LINKS = "<ul>" + '<li><a href="/x">Another story from the town</a>' * 8 + "</ul>"
COMMENT = f"<p>{'A reader goes on and on about something else entirely. ' * 9}</p>"

PAGES = {
    "semantic tags": f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style>
        <script>var p = "</p>";</script></head><body><header><h1>Site</h1></header>
        <nav>{LINKS}</nav><!-- note --><article>{ARTICLE}</article>
        <aside>{COMMENT}</aside><footer>&copy; Us""",
    "only divs": f"""<div>{LINKS}</div><div><div>{ARTICLE}</div><div>Buy now{LINKS}</div></div>
        <div>All ours. <a href="/">Home</a></div>""",
    "unmarked notice and comments": f"""<div><p>{SECOND_PARAGRAPH} We use biscuits.</p></div>{LINKS}
        <div>{ARTICLE}</div>
        <div><h3>Replies</h3>{f"<div><b>Bo</b><p>{FIRST_PARAGRAPH}</p></div>" * 6}</div>""",
    "a headline apart": f"""{LINKS}<div><div class="post-header"><h1>Ice</h1></div>
        <div><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p></div></div><p>All ours.</p>""",
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table>",
    "longer comments": f"""<div class="post">{ARTICLE}</div>
        <div id="readerComments"><article>{COMMENT * 3}</article></div>""",
    "clutter inside": f"""<div class="cookie-notice">{COMMENT}</div><article>
        <header><h1>Ice</h1></header><div><p>{FIRST_PARAGRAPH}</p><div class="ad">{COMMENT}</div><p>Short.</p>
        <form><label>Name <input></label></form><p hidden>No</p><p>{SECOND_PARAGRAPH}</p></div></article>""",
    "misleading wrappers": f'<form><div class="with-sidebar"><div>{ARTICLE}</div></div></form>',
    "parts": f"""{LINKS}<div><h1>Ice</h1><p>{FIRST_PARAGRAPH}</p></div>{LINKS}
        <div><p>Short.</p><p>{SECOND_PARAGRAPH}</p></div>{LINKS}""",
    "line breaks": f"{LINKS}<div>Ice<br>{FIRST_PARAGRAPH}<br><br>Short.<br/>{SECOND_PARAGRAPH}</div>",
    "unclosed tags": f"{LINKS}<div><h1>Ice</h1><p><b>{FIRST_PARAGRAPH}<br><p>Short.<p>{SECOND_PARAGRAPH}</i></div>",
    "a dense quote": f"""{LINKS}<div><h2>Ice</h2>
        <blockquote><p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p></blockquote></div>""",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    assert extract_article(PAGES[name]) == EXPECTED_TEXT


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    html = '<p> A&amp;amp;B &lt;p&gt;\n\t caf&eacute; &#x1F600; <a href="/">li</a><i>nk</i> </p>'
    assert extract_article(html) == "A&amp;B <p> café 😀 link"
    assert extract_article(f"a&#{'9' * 5000};") == "a\N{REPLACEMENT CHARACTER}"


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_article("<div><span>" * 10_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH
    assert extract_article(f"<p>{FIRST_PARAGRAPH}" * 10_000) == "\n".join(
        [FIRST_PARAGRAPH] * 10_000
    )


@pytest.mark.parametrize(
    "html", ["", " ", "<", "<![x]>", "</p></div>", f"<nav>{LINKS}</nav>"]
)
def test_page_without_article_returns_no_words(html):
    assert extract_article(html).strip("<") == ""


def test_extract_main_text_preserves_rows_and_sets_text_column(spark):
    rows = [
        (1, PAGES["only divs"], "old"),
        (None, None, None),
        *[(2, "bare", "old")] * 2,
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert values(extract_main_text(pages), "page_id", "text") == [
        (None, ""),
        (1, EXPECTED_TEXT),
        (2, "bare"),
        (2, "bare"),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
