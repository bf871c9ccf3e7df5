"""All pages in this file are synthetic test data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm.html_extraction import (
    find_max_subarray,
    extract_main_text,
    learn_weights,
)
from shelfmart.llm.html_tokens import read_page
from shelfmart.llm.queries import page_main_text, read_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST = generate_text(1, 60)
SECOND = generate_text(2, 45)
NOISE = generate_text(3, 9)
RANT = generate_text(4, 150)
STORY = f"<p>{FIRST}</p><p>{SECOND}</p>"
TEXT = f"{FIRST}\n{SECOND}"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a></li>' for n in range(8))
    + "</ul>"
)
LAYOUTS = {
    "declared": f"<header>{NOISE}</header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<section id=comments><article><p>{RANT}</p></article></section></main><footer>{NOISE}",
    "declared among boxes": f"<div><p>{RANT}</p></div><article>{STORY}</article><p>{NOISE}",
    "interrupted": f"<article><p>{FIRST}</p><div class='ad-slot'><p>{NOISE}</p>{MENU}</div>"
    f"<form><label>{NOISE}</label><input></form><p><a href=x>{NOISE}</a></p><p>{SECOND}</article>",
    "named": f"<div id=cookieNotice>{NOISE}</div><div class=menu>{MENU}</div><div>{STORY}</div>"
    f"<div class=sidebar><p>{RANT}</p></div><div class=comment-list><p>{RANT}</p></div>",
    "named and interrupted": f"<div><p>{FIRST}</p><div class=promo>{NOISE}</div><p>{SECOND}</div>",
    "nameless": f"<div><div>{MENU}</div></div><div>{STORY}</div><div>{MENU}</div><div>{NOISE}",
    "table": f"<table><tr><td>{MENU}<td>{FIRST}<br><br>{SECOND}<tr><td>{MENU}{NOISE}</table>",
    "teasers": f"<aside><article>{RANT}</article></aside><div>{STORY}</div><div>{MENU}</div>",
}
CASES = {
    **{name: (page, TEXT) for name, page in LAYOUTS.items()},
    "wrapped in a form": (
        f"<form><nav>{MENU}</nav><h1>A b c</h1>{STORY}</form>",
        f"A b c\n{TEXT}",
    ),
    "headline": (
        f"<article><header><h1>A</h1><p>By B</p></header>{STORY}",
        f"A\n{TEXT}",
    ),
    "qualified": (f"<div class='page has-sidebar'>{STORY}</div>", TEXT),
    "references": (
        "<article><p> a&amp;b &#233;&#x1F4DA;\n\t&lt;p&gt; </article>",
        "a&b é📚 <p>",
    ),
    "inline": (
        "<article><p>un<b>bro</b>ken <a title='a>b'>link</a> 1 < 2",
        "unbroken link 1 < 2",
    ),
    "unread": (
        "<article>a<script>'</p>x'</script><!-- <p>y --><STYLE>z</STYLE>b</article>",
        "ab",
    ),
    "stray ends": ("</div></p><article></span>kept</article></article>", "kept"),
    "plain": ("no markup at all", "no markup at all"),
    "huge reference": ("<p>a &#" + "9" * 5000 + ";", "a �"),
    "only furniture": (f"<nav>{MENU}</nav><footer>{NOISE}</footer>", ""),
    "long": (
        f"<article>{'<div>' * 5000}{STORY * 2000}</article>",
        "\n".join([TEXT] * 2000),
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark, sample):
    """Extract each case's text with weights trained on no pages, the layouts, or sample pages."""
    pages_df = table(
        spark, [(None, name, page) for name, (page, _) in CASES.items()], PAGE_SCHEMA
    )
    training_sets = {
        "none": table(spark, [], PAGE_SCHEMA),
        "layouts": table(
            spark, [(1, None, page) for page in LAYOUTS.values()] * 50, PAGE_SCHEMA
        ),
        "sample": read_table(spark, sample("sf0.01"), "pages"),
    }
    return {
        name: {
            row.url: row
            for row in extract_main_text(pages_df, learn_weights(training_df)).collect()
        }
        for name, training_df in training_sets.items()
    }


@pytest.mark.parametrize("teacher", ["none", "layouts", "sample"])
@pytest.mark.parametrize("case", CASES)
def test_extracts_article_text(extracted, teacher, case):
    row = extracted[teacher][case]
    expected = CASES[case][1]
    assert (row.text, row.n_chars) == (expected, len(expected))


def test_word_weights_are_positive_and_tag_weights_negative(spark):
    weights = learn_weights(
        table(spark, [(1, None, page) for page in LAYOUTS.values()], PAGE_SCHEMA)
    )
    assert all(
        w > 0 if kind == "words" else w < 0 for (_, kind, _), w in weights.items()
    )
    assert weights != learn_weights(table(spark, [], PAGE_SCHEMA))
    assert extract_main_text(table(spark, [], PAGE_SCHEMA), weights).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[i] for i in find_max_subarray(scores)) == max(sums)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <a <nav> <article> <li> <!-- <script ' = &# x".split()
        )
    )
)
def test_parses_malformed_markup(fragments):
    tokens, article_span = read_page("".join(fragments))
    assert article_span is None or article_span.stop <= len(tokens)


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = to_sorted_rows(
        read_table(spark, sample("sf0.01"), "pages"), "page_id", "html"
    )
    actual = to_sorted_rows(page_main_text(spark, sample("sf0.01")), "page_id", "text")
    assert actual == [(page_id, extract_article(page)) for page_id, page in pages]
