"""Tests for main-text extraction on synthetic pages, and for minimum cut against brute force."""

import html
import itertools
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import sample_rows, add_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, table
from tripmill.llm import queries
from tripmill.llm.block_weights import fit_block_weights
from tripmill.llm.extraction import (
    BlockWeights,
    extract_main_text,
    extract_page_text,
    minimum_cut,
)

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower meadows were under water. " * 3
)
SECOND = (
    "Farmers moved their herds uphill and waited for the levels to fall again. " * 2
)
COMMENT_TEXT = (
    "I have lived here for forty years and have never seen anything like it, honestly. "
    * 4
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Then rain.</p><h2>Later</h2><p>{SECOND}</p>"
EXPECTED_ARTICLE = "\n".join(
    ["Flood", FIRST_PARAGRAPH.strip(), "Then rain.", "Later", SECOND.strip()]
)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6))

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><p>All the news.</p></header><nav><ul>{NAV_LINKS_HTML}</ul></nav>
        <main><article><header><h1>Flood</h1></header>{BODY_HTML}<footer>Filed under weather.</footer>
        </article><section id="comments"><article><p>{COMMENT_TEXT}</p></article></section></main>
        <aside><p>{SECOND}</p></aside><form><label>Your name</label><input></form>""",
    "named boxes": f"""<div id="cookieBanner">{SECOND}</div><div class="wrap has-sidebar">
        <div class="post"><h1>Flood</h1><div class="ad-slot">Buy boots today.</div>{BODY_HTML}</div>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><div class="footer">All rights.</div>""",
    "nameless boxes": f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use cookies.</div>
        <div><div><h1>Flood</h1>{BODY_HTML}</div><div><p>Try our shop.</p><ul>{NAV_LINKS_HTML}</ul></div></div>
        <div>&copy; Daily &middot; <a href="/t">Terms</a></div>""",
    "table": f"""<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td><h1>Flood</h1>{BODY_HTML}
        <tr><td colspan=2>Printed daily</table>""",
    "wrapped in a form": f"""<form><nav>{NAV_LINKS_HTML}</nav><div><h1>Flood</h1>{BODY_HTML}</div></form>""",
    "title apart": f"""<ul>{NAV_LINKS_HTML}</ul><div><h1>Flood</h1><div>{BODY_HTML}</div></div><p>Imprint</p>""",
    "a box per paragraph": f"""<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div>
        <div><p>Then rain.</p></div><h2>Later</h2><div>{SECOND}</div></div><div>Imprint</div>""",
    "nameless comments": f"""<div><h1>Flood</h1><div>{BODY_HTML}</div>
        <div>{f"<div><p>Sam wrote</p><p>{COMMENT_TEXT}</p></div>" * 5}</div></div>""",
    "split by an advert": f"""<div class="x1"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Then rain.</p></div>
        <div class="x2"><p>Boots</p><p>Now half price.</p></div>
        <div class="x1"><h2>Later</h2><p>{SECOND}</p></div>""",
    "links in the article": f"""<article><h1>Flood</h1>{BODY_HTML}<ul>{NAV_LINKS_HTML}</ul></article>""",
    "hidden parts": f"""<title>Daily</title><script>x = "</p><p>{FIRST_PARAGRAPH}"</script><article>
        <h1>Flood</h1><!-- <p>old</p> --><![if x]><p hidden>{FIRST_PARAGRAPH}</p><style>p {{}}</style>
        <div style="display: none"><p>{SECOND}</p></div>{BODY_HTML}<button>Print</button></article>""",
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}")
        == EXPECTED_ARTICLE
    )


def test_strips_inline_markup_decodes_entities_and_normalizes_whitespace():
    page = "<article><p>A <b>bo</b>ld &amp;\n\t<a href=x>linked</a> &lt;p&gt;"
    page += " &#233;&#x1F600;<p> Two "
    assert extract_page_text(page) == "A bold & linked <p> é😀\nTwo"


def test_keeps_link_between_content_paragraphs():
    page = f"<div><p>{FIRST_PARAGRAPH}</p><p><a href=x>the map</a></p><p>{SECOND}</p></div><ul>{NAV_LINKS_HTML}</ul>"
    assert extract_page_text(page) == "\n".join(
        [FIRST_PARAGRAPH.strip(), "the map", SECOND.strip()]
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_page_text("<article>" + "<p><b>A line of text." * 20_000).count("\n")
        == 19_999
    )
    assert (
        extract_page_text("<div>" * 20_000 + FIRST_PARAGRAPH) == FIRST_PARAGRAPH.strip()
    )


@given(st.lists(st.sampled_from([*TAGS, "x", "<", "&"])))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


@given(
    st.lists(st.integers(-4, 4), min_size=6, max_size=6),
    st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 5), st.integers(0, 3)), max_size=10
    ),
)
def test_minimum_cut_minimizes_cost_and_breaks_ties_by_fewest_content_labels(
    terminals, edges
):
    def compute_cost(labels):
        unary_cost = sum(
            abs(log_odds)
            for log_odds, label in zip(terminals, labels)
            if (log_odds > 0) != label
        )
        pairwise_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return unary_cost + pairwise_cost, sum(labels)

    best_labels = min(itertools.product([False, True], repeat=6), key=compute_cost)
    assert minimum_cut(terminals, edges) == list(best_labels)


def test_returns_one_row_per_input_for_null_empty_and_duplicate_pages(spark):
    schema = "page_id long, url string, html string"
    page = "<article><p>Hi 😀</article>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (3, "u", f"<nav>{NAV_LINKS_HTML}"),
        *[(4, "v", page)] * 2,
    ]
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        (3, "u", "", 0),
        *[(4, "v", "Hi 😀", 4)] * 2,
    ]
    assert_rows_equal(
        extract_main_text(add_conflicting_columns(table(spark, schema, rows))), expected
    )
    assert extract_main_text(table(spark, schema, [])).isEmpty()


def test_fitted_weights_generalize_to_unseen_layouts(spark):
    # In this training set, link lists inside an article are labelled as content.
    article_with_links = EXPECTED_ARTICLE + "".join(f"\nSection {n}" for n in range(6))
    training_rows = [
        (LAYOUTS["links in the article"], article_with_links),
        (LAYOUTS["nameless boxes"], EXPECTED_ARTICLE),
    ] * 20
    schema = "html string, article string"
    weights = fit_block_weights(
        table(spark, schema, [*training_rows, (None, ""), ("<p>x", None)])
    )
    unseen_page = f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Flood</h1>{BODY_HTML}<ol>{NAV_LINKS_HTML}</ol></div><p>Imprint"
    assert (
        extract_page_text(unseen_page),
        extract_page_text(unseen_page, weights),
    ) == (EXPECTED_ARTICLE, article_with_links)
    assert fit_block_weights(table(spark, schema, [])) == BlockWeights()


def test_page_texts_query_returns_article_element_text(spark):
    expected = []
    for page_id, url, page in sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.1"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, get_data_dir("sf0.1")), expected)
