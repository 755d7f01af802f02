"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzztape.llm.html_extraction import (
    BlockLabel,
    extract_main_text,
    classify_by_context,
    extract_page_text,
)
from tests.llm.samples import generate_text, table, with_conflicting_columns

FIRST, SECOND, OTHER = (generate_text(seed, 80) for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = f"Title\n\n{FIRST}\n\nYes.\n\n{SECOND}\n\nThe end."
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a></ul>'


@pytest.mark.parametrize(
    "html",
    [
        f"<title>x</title><header>{OTHER}</header><nav>{NAV_LINKS_HTML}</nav><article>{BODY_HTML}</article><footer>{OTHER}</footer>",
        f"<article>{BODY_HTML}<form><label>{OTHER}</label></form><section id=comments><p>{OTHER}</p></section></article>",
        f"<div class='cookie-notice'>{OTHER}</div><main><article>{BODY_HTML}</article><aside>{OTHER}</aside></main>",
        f"<div class='has-sidebar'><div class=storyBody>{BODY_HTML}</div><div class=sidebar><p>{OTHER}</div></div>",
        f"<article>{BODY_HTML}</article><article><h2>Read next</h2><p>{OTHER[:90]}</p></article>",
        f"<article><script>var a = '</p>';</script><!-- <p>x</p> -->{BODY_HTML}<p hidden>{OTHER}</p><style>p{{}}</style>",
        f"<article>{BODY_HTML.replace('<p>Yes', '<div class=ad>Buy now</div><p>Yes')}{NAV_LINKS_HTML}</article>",
        f"<div>{NAV_LINKS_HTML}</div><div class=x1>{BODY_HTML}</div><div>Imprint</div><div>&copy; {OTHER[:100]}</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>Contact us</table>",
        f"<form>{NAV_LINKS_HTML}<article class='post tag-social'>{BODY_HTML}</article><label>{OTHER}</label></form>",
        f"<main>{BODY_HTML.replace('<p>', '</section><section><p>')}</section></main><div>Imprint</div>",
    ],
    ids="semantic comments notice classes teaser unseen advert unnamed table form sections".split(),
)
def test_extracts_article_across_layouts(html):
    assert extract_page_text(html) == ARTICLE_TEXT


def test_keeps_content_blocks_outside_article():
    html = f"<div>{OTHER}</div><div>{BODY_HTML}</div><div><h3>Readers say</h3><div><a href=u>ann</a><p>{OTHER}</div></div>"
    assert extract_page_text(html) == f"{OTHER}\n\n{ARTICLE_TEXT}\n\n{OTHER}"
    html = f"{BODY_HTML.replace('</h1>', '</h1><div class=post-body>')}</div><div>{OTHER}</div>"
    assert extract_page_text(html) == f"{ARTICLE_TEXT}\n\n{OTHER}"


@pytest.mark.parametrize(
    "texts",
    [
        [FIRST, "Yes.", SECOND, "The end."],
        [FIRST[:150].strip()] * 2,
        ["これは試験のために作られた文です。" * 10] * 2,
    ],
    ids=["long", "medium", "japanese"],
)
def test_title_with_content_class_is_not_treated_as_whole_article(texts):
    html = f"<h1 class=post-title>Title</h1><div class=content><p>{'<p>'.join(texts)}</div><div>Imprint</div>"
    assert extract_page_text(html) == "\n\n".join(["Title", *texts])


@pytest.mark.parametrize("mark", ["", "class=post-header"])
def test_keeps_body_when_title_and_lead_have_separate_wrapper(mark):
    last_paragraph = OTHER[:150].strip()
    html = f"<div {mark}><h1>Title</h1><p>{FIRST}</div><div><p>Yes.<p>{SECOND}<p>{last_paragraph}</div>{NAV_LINKS_HTML}"
    assert extract_page_text(html) == "\n\n".join(
        ["Title", FIRST, "Yes.", SECOND, last_paragraph]
    )


def test_stop_word_length_and_context_heuristics_apply_inside_article():
    keywords = " ".join(["cheap", "flights", "hotels"] * 20)
    html = f"<article>{BODY_HTML}{NAV_LINKS_HTML}<p>More</p>{NAV_LINKS_HTML}<p>{keywords}</p>{NAV_LINKS_HTML}<p>{OTHER}</p>{NAV_LINKS_HTML}</article>"
    assert extract_page_text(html) == f"{ARTICLE_TEXT}\n\n{OTHER}"


def test_keeps_title_and_short_blocks_adjacent_to_ads_and_links():
    ad_html = "<div class=ad>Buy now</div>"
    body = BODY_HTML.replace("</h1>", f"</h1>{NAV_LINKS_HTML}").replace(
        "<p>Yes.</p>", f"{ad_html}<p>Yes.</p>{ad_html}"
    )
    assert (
        extract_page_text(f"{NAV_LINKS_HTML}<article>{body}</article>") == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f"<article>{NAV_LINKS_HTML}<p>Red sky<p>Grey sea{NAV_LINKS_HTML}</article>"
        )
        == "Red sky\n\nGrey sea"
    )


def test_keeps_article_inside_wrapper_with_sidebar_class():
    inner_html = f"<article>{BODY_HTML}<div class=comments><p>{OTHER}</div></article><div class=sidebar><p>{OTHER}</div>"
    assert (
        extract_page_text(
            f"{NAV_LINKS_HTML}<div class=content-sidebar-wrap>{inner_html}</div>"
        )
        == ARTICLE_TEXT
    )
    assert (
        extract_page_text(
            f"{NAV_LINKS_HTML}<div id=comments><article>{BODY_HTML}</article></div>"
        )
        == ""
    )


def test_keeps_headings_regardless_of_ids_and_self_links():
    html = (
        f"<article><h1><a href='/2020/title'>Title</a></h1><p>{FIRST}</p><h2 id=related-work>Related work</h2>"
        f"<h2><a id=share-prices href='#share-prices'>Share prices</a></h2><p>{SECOND}</p>"
        "<h3><a href='/next'>Read next</a></h3><h3 class=comments-title>Two replies</h3></article>"
    )
    assert (
        extract_page_text(html)
        == f"Title\n\n{FIRST}\n\nRelated work\n\nShare prices\n\n{SECOND}"
    )


def test_highlighted_code_comment_is_not_treated_as_user_comment():
    code_block = (
        "<pre><code>x = 1 <span class='token comment'># one</span></code></pre>"
    )
    assert (
        extract_page_text(
            f"<article>{BODY_HTML}{code_block}<span class=comment>Nice</span>"
        )
        == f"{ARTICLE_TEXT}\n\nx = 1 # one"
    )


def test_keeps_unmarked_article_in_language_without_known_stop_words():
    text = "これは試験のために作られた文です。" * 10
    assert (
        extract_page_text(
            f"{NAV_LINKS_HTML}<main><h1>題</h1><p>{text}</p></main><div>&copy; 2020</div>"
        )
        == f"題\n\n{text}"
    )


def test_unstructured_page_falls_back_to_block_heuristics():
    keywords = " ".join(["cheap", "flights", "hotels"] * 20)
    html = f"<p>Log in</p>{NAV_LINKS_HTML}<p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>{keywords}</p><p>Imprint</p>"
    assert extract_page_text(html) == f"{FIRST}\n\nYes.\n\n{SECOND}"


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ("GSSG", "1111"),
        ("BSB", "000"),
        ("GSB", "100"),
        ("GSNSB", "11100"),
        ("BNB", "000"),
        ("SNG", "011"),
        ("", ""),
    ],
)
def test_ambiguous_blocks_are_classified_by_context(labels, kept):
    by_initial = {label.name[0]: label for label in BlockLabel}
    assert classify_by_context(
        [by_initial[initial] for initial in labels], BlockLabel.BAD
    ) == [flag == "1" for flag in kept]


def test_decodes_entities_and_collapses_whitespace():
    html = "<article><p> A&amp;B &lt;i&gt;\n\t<b>bo</b>ld<br>line&#33; <a href=x>see</a></p><p> </p>one<br> <br>two"
    assert extract_page_text(html) == "A&B <i> bold line! see\n\none\n\ntwo"
    assert extract_page_text(f"<article>&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<![",
                "<!--",
                "&#",
                "p",
                "article",
                "script",
                "a ",
                "'",
                "=",
                "9",
            ]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark):
    nested_html = "<article>" + f"<div><p>{FIRST}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (None, f"<nav>{NAV_LINKS_HTML}</nav>"),
        *[(3, f"<article>{BODY_HTML}")] * 2,
        (4, nested_html),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    texts = [row.text for row in extract_main_text(pages).collect()]
    assert texts == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST] * 5000),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
