"""Tests for HTML text extraction. All pages, notices and reader comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from wearline.llm.html_blocks import split_blocks
from wearline.llm.html_text import (
    BAD,
    GOOD,
    NEARLY_GOOD,
    UNDECIDED,
    BlockRules,
    classify_block,
    extract_main_text,
    main_text,
)

FIRST, SECOND, OTHER = (corpora.generate_prose(seed, 80) for seed in (1, 2, 3))
KEYWORDS = " ".join(["cheap flights hotels"] * 9)
LINKS = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<p>Short one.<p>{SECOND}<p>The end."
ARTICLE_TEXT = f"Title {FIRST} Short one. {SECOND} The end."


def test_classifies_blocks_by_length_stop_words_and_links():
    medium_text = "It is one of the sentences that are too short to be sure of and too long to ignore."
    page = (
        f"<p>{FIRST}<p>{medium_text}<p>Short.<p>{KEYWORDS}<p><a href=/>{FIRST}</a> more"
    )
    labels = [classify_block(block, BlockRules()) for block in split_blocks(page)]
    assert labels == [GOOD, NEARLY_GOOD, UNDECIDED, BAD, BAD]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Site</div>{LINKS}<div>{ARTICLE_HTML}</div><div>Follow us</div>{LINKS}<p>Imprint",
        f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td>{KEYWORDS}</table><div>&copy; Someone</div>",
        f"<header><h1>Site</h1></header><nav>{OTHER}</nav><article>{ARTICLE_HTML}</article><p>{OTHER}",
        f"<main>{ARTICLE_HTML}<aside>{OTHER}</aside><form><p>{OTHER}</form><footer>{OTHER}</main>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>{OTHER}</div>{LINKS}</article>",
        f"<article><header><h1>Title</h1></header>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</article>",
        f"<div id=cookieNotice>{OTHER}</div><div class=post>{ARTICLE_HTML}</div><div>{OTHER}</div>",
        f"<div>{ARTICLE_HTML}</div><section id=comments>{f'<article>{OTHER}</article>' * 9}</section>",
        f"<article>{ARTICLE_HTML}</article><article><h2>Elsewhere</h2><p>{OTHER}</article>",
        f"<article><a href=/x>A teaser</a></article><div>{ARTICLE_HTML}</div>",
        f"<body class=has-sidebar><form><div class='with-sidebar'>{LINKS}<div>{ARTICLE_HTML}</div></form>",
        f"<title>x</title><script>'</p>{OTHER}'</script><!-- {OTHER} --><![odd]>{ARTICLE_HTML}</i></td>",
        f"{ARTICLE_HTML}<p hidden>{OTHER}<p style='display: none'>{OTHER}<p class=ad>{OTHER}",
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert main_text(page) == ARTICLE_TEXT


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    page = f"{LINKS}<h3>Menu</h3>{LINKS}<p>{FIRST}</p><div>Kept</div><div>too</div><p>{SECOND}"
    assert main_text(page) == f"{FIRST} Kept too {SECOND}"
    assert main_text(f"<article>{page}</article>") == f"{FIRST} Kept too {SECOND}"


def test_keeps_non_prose_text_inside_article_tag():
    assert (
        main_text(f"<p>{OTHER}<article><h1>T</h1><p>{KEYWORDS}</article>")
        == f"T {KEYWORDS}"
    )


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<article><p> a&amp;lt;b \n\t &#233;&#x20AC;&eacute; un<b>bro</b>ken<br>line<p>next"
    assert main_text(page) == "a&lt;b é€é unbroken line next"


FRAGMENTS = "< > </ <p> </p> <div </div> <a <li> <!-- --> <![ <! <? &# &#x ; ' = x <svg> <script>"


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS.split(), " ", "<article>", "9" * 5000]), max_size=25
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_case_pages(spark):
    pages = [
        (1, None, ""),
        (2, "", ""),
        (3, LINKS, ""),
        *[(4, "<main>東😀</main>", "東😀")] * 2,
        (None, FIRST, FIRST),
        (5, "<div>" * 20_000 + FIRST, FIRST),
        (6, f"<p>{FIRST}" * 5_000, " ".join([FIRST] * 5_000)),
    ]
    pages_df = spark.createDataFrame(
        [page[:2] for page in pages], "page_id bigint, html string"
    )
    actual = extract_main_text(corpora.with_conflicting_columns(pages_df)).collect()
    assert corpora.to_sorted_tuples(
        (row.page_id, row.text, row.n_chars) for row in actual
    ) == corpora.to_sorted_tuples(
        (page_id, text, len(text)) for page_id, _, text in pages
    )
    corpora.assert_columns_preserved(actual[0])
    assert extract_main_text(pages_df.limit(0)).isEmpty()
