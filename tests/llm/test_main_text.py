"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskweave.llm import queries
from riskweave.llm.dom import DomForest
from riskweave.llm.layouts import generate_labelled_page
from riskweave.llm.main_text import (
    decode,
    fit_default_extractor,
    fit_extractor,
    with_main_text,
)
from tests.support import make_df, read_table

FIRST_PARAGRAPH = "The river rose overnight, and by dawn the lower fields lay under water. Farmers moved their herds uphill."
SECOND_PARAGRAPH = "Officials expect the level to fall by Friday, although more rain is forecast for the hills next week."
READER_COMMENT = (
    "I have lived here for thirty years, and I have never seen anything like it, not even in the big storm. "
    * 3
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/w">World</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>No.</p><p>{SECOND_PARAGRAPH}</p>"
)

HAND_WRITTEN_PAGES = [
    f"<header><h1>Daily</h1><p>All the news.</p><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article><p>{READER_COMMENT}</p></article></section></main><footer><p>{READER_COMMENT}</footer>",
    f"<div class='cookie-bar'><p>{READER_COMMENT}</p></div><div id='wrap' class='with-sidebar'><div class='postBody'>{ARTICLE_HTML}"
    f"</div><div class='sidebar'><h3>About</h3><p>{READER_COMMENT}</p></div></div><div id='footer'>Contact us.</div>",
    f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class='advert'>Buy boots today, only here.</div>"
    f"<p>No.</p><form><p>Sign up for our letter.</p><input></form><p>{SECOND_PARAGRAPH}</p><aside>{READER_COMMENT}</aside></article>",
    f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div></div><div>Copyright the paper.</div>",
    f"<form><table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table></form>",
]


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_default_extractor(spark)


@pytest.mark.parametrize(
    "page", HAND_WRITTEN_PAGES, ids=["semantic", "named", "insets", "bare", "table"]
)
def test_extracts_article_from_hand_written_pages(extractor, page):
    assert extractor.extract([f"<html><body>{page}</body></html>"]) == [
        f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}"
    ]


OPENING = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>"
CLOSING = f"<p>{SECOND_PARAGRAPH}</p>"
MISLEADING_PAGES = {
    "section id": f"<article>{OPENING}<section id='related-work'><h2>Then</h2>{CLOSING}</section></article>",
    "longer id": f"<article>{OPENING}<section id='search-and-rescue'><h2>Then</h2>{CLOSING}</section></article>",
    "division id": f"<main>{OPENING}<div id='social-impact'><h2>Then</h2>{CLOSING}</div></main>",
    "topic class": f"<article class='post category-legal'><h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><p>Then</p>{CLOSING}</article>",
    "link paragraph": f"<article>{OPENING}<p><a href='/report'>Then</a></p>{CLOSING}</article>",
    "unknown advert": f"<article>{OPENING}<div class='dfp-slot'>Buy boots today, only here.</div><p>Then</p>{CLOSING}",
    "linked advert": f"<article>{OPENING}<h2>Then</h2>{CLOSING}<div id='mpu-2'><a href='/x'>Cheap flights</a></div>",
    "unknown names": f"<div class='k-top'>{MENU_HTML}</div><div class='k-col'>{OPENING}<div class='hilite'><pre>Then</pre>"
    f"</div>{CLOSING}</div><div class='k-more'><h3>More</h3>{MENU_HTML}</div>",
    "classed paragraphs": f"<article><h1>Flood</h1><p class='css-9x'>{FIRST_PARAGRAPH}<h2>Then</h2><p class='css-9x'>{SECOND_PARAGRAPH}",
}


@pytest.mark.parametrize("name", MISLEADING_PAGES)
def test_handles_misleading_and_unknown_ids_and_classes(extractor, name):
    with_boilerplate = f"<nav>{MENU_HTML}</nav><div>{MISLEADING_PAGES[name]}</div><footer><p>Copyright the paper.</p></footer>"
    pages = [
        f"<html><body>{body}</body></html>"
        for body in (MISLEADING_PAGES[name], with_boilerplate)
    ]
    assert (
        extractor.extract(pages)
        == [f"Flood\n{FIRST_PARAGRAPH}\nThen\n{SECOND_PARAGRAPH}"] * 2
    )


def test_learns_site_specific_class_names_from_labelled_pages(spark):
    def make_page(content: str, boilerplate: str, content_first: bool) -> str:
        divs = [
            f"<div class='alpha'><p>{content}</p></div>",
            f"<div class='omega'><p>{boilerplate}</p></div>",
        ]
        return "".join(divs if content_first else divs[::-1])

    pairs = itertools.permutations(
        [FIRST_PARAGRAPH[:length].strip() for length in range(20, 100, 10)], 2
    )
    training_rows = [
        (make_page(content, boilerplate, content_first), content)
        for content, boilerplate in pairs
        for content_first in (False, True)
    ]
    site_extractor = fit_extractor(
        make_df(spark, "html string, text string", training_rows), n_trees=2
    )
    assert site_extractor.extract(
        [
            make_page("Short.", READER_COMMENT, False),
            make_page(SECOND_PARAGRAPH, "Short.", True),
        ]
    ) == ["Short.", SECOND_PARAGRAPH]


def test_query_extracts_article_for_every_page(spark, extractor, tiny_dir):
    pages = read_table(tiny_dir, "pages").sort_values("page_id")
    expected = [
        (*page, text, len(text))
        for *page, text in zip(pages.page_id, pages.url, extractor.extract(pages.html))
    ]
    assert sorted(queries.page_articles(spark, tiny_dir).collect()) == expected


def test_precision_and_recall_on_unseen_layouts(extractor):
    pages = [generate_labelled_page(seed) for seed in range(10_000, 10_400)]
    actual = [
        set(text.split("\n"))
        for text in extractor.extract(page["html"] for page in pages)
    ]
    expected = [set(page["text"].split("\n")) for page in pages]
    true_positives = sum(
        len(actual_lines & expected_lines)
        for actual_lines, expected_lines in zip(actual, expected)
    )
    assert (
        true_positives / sum(map(len, actual)) > 0.97
        and true_positives / sum(map(len, expected)) > 0.97
    )


def test_extracted_text_matches_article_element_of_crawled_pages(extractor, large_dir):
    pages = read_table(large_dir, "pages")["html"].tolist()
    for page, text in zip(pages, extractor.extract(pages), strict=True):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        assert text == "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )


def test_handles_edge_case_pages(spark, extractor):
    long_page = "<article><h1>T</h1>" + f"<p>{FIRST_PARAGRAPH}" * 5000
    mixed_markup = (
        f"<article><h1> A&amp;B\n&#8364;5 </h1><p>{FIRST_PARAGRAPH}<script>'</p>'</script> Su<b>ch</b> <a href=x>as</a><br>this"
        "<span hidden>no</span>.<!-- no --></p><p style='display: none'>no</p><style>p {}</style></article>"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        (4, long_page),
        (None, mixed_markup),
        (None, mixed_markup),
    ]
    pages_df = make_df(spark, "page_id int, html string", rows).withColumns(
        {"text": F.lit(0), "a.b": F.lit(7)}
    )
    actual = [
        row.text
        for row in with_main_text(pages_df, extractor).collect()
        if row["a.b"] == 7
    ]
    assert actual == [
        "",
        "",
        "",
        "\n".join(["T", *[FIRST_PARAGRAPH] * 5000]),
        *[f"A&B €5\n{FIRST_PARAGRAPH} Such as this."] * 2,
    ]
    assert with_main_text(pages_df.limit(0), extractor).collect() == []
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extractor(make_df(spark, "html string, text string", [(None, None)]))


HTML_FRAGMENTS = [
    *"<div> </div> <p> </p> <li> x <![ <! &# <svg> < ]>".split(),
    "<a href>",
    "9" * 5000,
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=9), st.integers(0, 99))
@settings(deadline=None, max_examples=300)
def test_decode_finds_optimal_consistent_labels_for_any_markup(fragments, seed):
    forest = DomForest(["".join(fragments)])
    log_odds = np.random.default_rng(seed).normal(size=len(forest.tags))
    assignments = itertools.product([False, True], repeat=len(forest.texts))
    text_masks = (
        np.isin(
            np.arange(len(log_odds)), list(itertools.compress(forest.texts, labels))
        )
        for labels in assignments
    )
    best_mask = max(
        (forest.below(text_mask) > 0 for text_mask in text_masks),
        key=lambda node_mask: log_odds[node_mask].sum(),
    )
    assert decode(forest, log_odds) == best_mask.tolist()


def test_deep_nesting_does_not_hit_recursion_limit(extractor):
    assert extractor.extract(["<div>" * 20_000 + f"<article>{ARTICLE_HTML}"]) == [
        f"Flood\n{FIRST_PARAGRAPH}\nNo.\n{SECOND_PARAGRAPH}"
    ]
