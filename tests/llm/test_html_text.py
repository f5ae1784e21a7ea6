"""Test main-text extraction on synthetic pages and on sample pages with a known layout."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loglens.llm import queries
from loglens.llm.html_blocks import Block
from loglens.llm.html_text import (
    Label,
    extract_main_text,
    propagate_labels,
    classify_block,
    extract_page_text,
)
from loglens.sources.tables import read_table
from tests.llm.corpus import collect_sorted, generate_text

FIRST, SECOND, NOISE = (generate_text(seed, 60, line_words=60) for seed in range(3))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4)) + "</ul>"
)
BODY = f"<p>{FIRST}<h2>Part two</h2><p>Yes.<p>{SECOND}<ul><li>one<li>two</ul><p>The end.</p>"
ARTICLE_HTML = f"<h1>Title</h1>{BODY}"
ARTICLE_TEXT = "\n".join(
    ["Title", FIRST, "Part two", "Yes.", SECOND, "one", "two", "The end."]
)
COMMENT = f'<div><p><a href="/ann">ann</a> wrote:</p><p>{NOISE}</p></div>'

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>"
    "<header><h1>Title</h1></header>"
    f"<aside>{NOISE}</aside>{BODY}<article>{NOISE}</article></article><form>{NOISE}</form>"
    f"<article><h2>Teaser</h2>{NOISE}</article></main><footer>{NOISE}</footer>",
    "named": f'<div id="cookieNotice">{NOISE}</div>{MENU}<div class="page has-sidebar"><div>{ARTICLE_HTML}'
    f'<div class="ad-slot">{NOISE}</div><div class="comments">{COMMENT * 5}</div></div></div>',
    "unnamed": f"<div>{NOISE}</div><div>{MENU}</div><div><div>{ARTICLE_HTML}</div><div><h3>Replies</h3>"
    f"{COMMENT * 5}</div></div><div><p>Contact us</p><p>{NOISE}</p></div>",
    "title apart": f"{MENU}<div><h1>Title</h1><div>{BODY}</div><div>{COMMENT * 2}</div></div>",
    "sections": f"{MENU}<div><h1>Title</h1><section><p>{FIRST}<h2>Part two</h2></section>"
    f"<section><p>Yes.<p>{SECOND}<ul><li>one<li>two</ul><p>The end.</section></div><p>Contact us",
    "table": f"<table><tr><td colspan=2>Site<tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>© Site</table>",
    "headline before the article": f"<main><h1>Title</h1><article>{BODY}</article></main>{NOISE}",
    "comments as articles": f"<main><div>{ARTICLE_HTML}</div>{f'<article>{COMMENT}</article>' * 3}</main>",
    "inside a form": f"<form>{MENU}<div>{ARTICLE_HTML}</div><p>Contact us</p></form>",
}
MARKUP_FRAGMENTS = [
    *re.findall("<[^>]*>", LAYOUTS["semantic"]),
    *'<>&#;![-"x \0',
    FIRST,
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>w('</p><p>x')</script></head>"
    assert (
        extract_page_text(
            f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "text, link_share, label",
    [
        (FIRST, 0.1, Label.GOOD),
        (FIRST[:100], 0, Label.LIKELY),
        (FIRST[:30], 0, Label.UNDECIDED),
        ("cheap watches " * 30, 0, Label.UNDECIDED),
        (FIRST, 0.4, Label.UNDECIDED),
        (FIRST, 0.9, Label.BAD),
    ],
    ids=["long", "medium", "short", "no stop words", "some links", "links"],
)
def test_classifies_blocks_by_length_stop_words_and_link_density(
    text, link_share, label
):
    assert classify_block(Block(text, link_share, "p", 0)) is label


def test_propagates_labels_from_nearest_classified_neighbours():
    label_by_code = {
        "G": Label.GOOD,
        "L": Label.LIKELY,
        "u": Label.UNDECIDED,
        "B": Label.BAD,
    }
    labels = [label_by_code[code] for code in "uBuBuGuuGLBLBu"]
    keep_mask = propagate_labels(
        [Block("x", 0, "p", 0)] * len(labels), labels, Label.BAD
    )
    assert "".join("+" if is_kept else "-" for is_kept in keep_mask) == "-----+++++----"


def test_flat_page_uses_only_block_classification_and_label_propagation():
    article = f"<h1>Title</h1><p>{FIRST}<p>Yes.<p>{SECOND}"
    page = f"<p>Welcome{MENU}<p>Sale{MENU}{article}{MENU}<p>Imprint"
    assert extract_page_text(page) == "\n".join(["Title", FIRST, "Yes.", SECOND])


def test_unambiguous_article_is_extracted_regardless_of_length_or_stop_words():
    page_with_classes = '<div class="menu">Home</div><div><h1>Title</h1><p>Yes.</p></div><p class="footer">Bye'
    assert extract_page_text(page_with_classes) == "Title\nYes."
    assert extract_page_text("bare < text") == "bare < text"
    assert (
        extract_page_text(f"{MENU}<p>{'日本語' * 80}{MENU}<p>Imprint") == "日本語" * 80
    )


def test_handles_entities_whitespace_line_breaks_and_hidden_text():
    page = """<article><p> a&amp;b &lt;i&gt;&#233;&#x1F512;&copy x\t\n&nbsp;y <b>bo</b>ld<br>next
        <br> <br>new<!-- <p>no --><span hidden>no</span><button>no</button>
        <p style="display: none">no
        <p>a <a href="/x">link</a> inside</p><noscript><p>no</p></noscript></article>"""
    assert extract_page_text(page) == "a&b <i>é🔒© x y bold next\nnew\na link inside"


@pytest.mark.parametrize(
    "page", ["", " ", "<p>", MENU, "<script>never closed", "<![odd[x]]>"]
)
def test_page_without_content_returns_empty_string(page):
    assert extract_page_text(page) == ""


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_malformed_markup_yields_normalised_whitespace(fragments):
    text = extract_page_text("".join(fragments))
    assert all(
        line and line == " ".join(line.split()) for line in text.split("\n") if text
    )


def test_very_long_and_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(f"<div><p>{FIRST}" * 5000) == "\n".join([FIRST] * 5000)
    assert extract_page_text(f"<article>a&#{'9' * 5000};b&#00000000065;") == "a�bA"


@pytest.mark.parametrize("opening", ["<a ", "</a ", "<!--", "<?"])
def test_drops_long_unterminated_markup(opening):
    assert extract_page_text(f"<article><p>{FIRST}{opening * 30_000}") == FIRST


@pytest.mark.parametrize(
    "layout",
    [
        '<article class="post comments-open">{}</article>',
        '<div class="content sidebar-left"><article>{}</article></div>',
    ],
)
def test_keeps_article_shorter_than_comments_despite_boilerplate_like_class(layout):
    comments = f"<p>{SECOND}</p>" * 5
    page = (
        layout.format(f"<h1>Title</h1><p>{FIRST}</p>")
        + f'<div id="comments">{comments}</div>'
    )
    assert extract_page_text(page) == f"Title\n{FIRST}"


def test_inline_boilerplate_class_applies_only_when_spanning_entire_block():
    advert = '<p> <span class="ad"><b>Buy now</b></span> </p>'
    mentions = (
        '<p><i class="ad">Sale</i> it said</p><p>It said <i class="ad">Sale</i></p>'
    )
    page = f"<article><p>{FIRST}</p>{advert}{mentions}</article>"
    assert extract_page_text(page) == f"{FIRST}\nSale it said\nIt said Sale"


def test_replaces_invalid_utf8_in_binary_payloads(spark):
    pages_df = spark.createDataFrame(
        [(b"<article>caf\xe9</article>",)], "payload binary"
    )
    assert extract_main_text(pages_df, "payload").first().text == "caf\ufffd"


def test_query_extracts_articles_from_sample_pages(spark, data_dir):
    pages = collect_sorted(read_table(spark, data_dir, "pages"), "page_id")
    for page, row in zip(
        pages,
        collect_sorted(queries.page_texts(spark, data_dir), "page_id"),
        strict=True,
    ):
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected_text = "\n".join(filter(None, blocks))
        assert row == (page.page_id, page.url, expected_text, len(expected_text))
