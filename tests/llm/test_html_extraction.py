"""HTML main-text extraction tests. The inline pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm import jobs
from tablewright.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_weights,
    extract_page_text,
)
from tests.helpers import load, rows, values
from tests.llm.samples import generate_text

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
ASIDE = generate_text(3, 70)
ARTICLE_HTML = f"<h1>Fish &amp; chips</h1><p>{FIRST}<p>Un<b>broken</b>\n <a href='/x?a>b'>link</a>&#33;"
ARTICLE_HTML += f"<div class=ad-slot><p>Buy now</div><p>{SECOND}</p><p>End.</p>"
EXPECTED_TEXT = f"Fish & chips {FIRST} Unbroken link! {SECOND} End."
NAV_LINKS_HTML = "<ul>" + "<li><a href=/>Home page</a>" * 6 + "</ul>"


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return fit_weights(spark.read.parquet(f"{data_dir}/pages.parquet"))


def test_job_extracts_article_text(spark, large_data_dir):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = load(large_data_dir, "pages")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages.itertuples()
    ]
    assert sorted(rows(jobs.page_texts(spark, large_data_dir))) == expected


def test_held_out_precision_and_recall_without_semantic_markup(weights, large_data_dir):
    n_extracted = n_expected = n_matched = 0
    for page in load(large_data_dir, "pages").html[-300:]:
        stripped_page = re.sub(
            r"<(/?)(?:article|nav|footer|div)[^>]*>", r"<\1div>", page
        )
        expected = set(extract_page_text(page, weights).split())
        actual = set(extract_page_text(stripped_page, weights).split())
        n_extracted = n_extracted + len(actual)
        n_expected = n_expected + len(expected)
        n_matched = n_matched + len(actual & expected)
    assert n_matched > 0.99 * n_expected and n_matched > 0.93 * n_extracted


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Site</title><script>x='<p>{ASIDE}'</script><header><h1>Site</h1></header>"
        f"<ARTICLE>{ARTICLE_HTML}</ARTICLE><aside>{ASIDE}",
        f"<body class='has-sidebar'><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div id=userComments><p>{ASIDE}</div>",
        f"<div>{ASIDE}</div><main><article>{ARTICLE_HTML}<form><p>Your name</form></article><div><p>{ASIDE}</div></main>",
        f"<form><nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML}"
        f"<section class=comments><article>{ASIDE}</article></section></main></form>",
        f"<div role=dialog><p>{ASIDE}</div><!-- <p>{ASIDE} -->"
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<p hidden>{ASIDE}<td>{NAV_LINKS_HTML}",
        f"<form><div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div class=sidebar>{ASIDE}</div></div>",
        f"<div class='layout with-sidebar'>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}<article><a href=/next>Read this next</a></article>",
        "<main>"
        + ARTICLE_HTML.replace("</h1>", "</h1><article>")
        + f"</article></main><div><p>{ASIDE}</div>",
        "<article><div><div>"
        + ARTICLE_HTML.replace("<p>End", "</div></div><div><div><p>End")
        + "</div></div></article>",
        f"<div><p>{ASIDE}</div><div role='main'>{ARTICLE_HTML}</div><div><p>{ASIDE}</div>",
        f"<main><article>{ARTICLE_HTML}<section><article><p>{ASIDE} {ASIDE}</article></section></article></main>",
        "<article>"
        + ARTICLE_HTML.replace("<h1>", "<h1 id=on-the-menu>")
        + f"</article><main hidden><p>{ASIDE}</main>",
    ],
)
def test_extracts_main_text_across_layouts(weights, page):
    assert extract_page_text(page, weights) == EXPECTED_TEXT


@pytest.mark.parametrize("title", ["h1", "h2", "p"])
@pytest.mark.parametrize("depth", [1, 5, 5000])
@pytest.mark.parametrize(
    "name, attributes", [("form", ""), ("div", " class=content-sidebar-wrap")]
)
def test_extracts_article_from_nested_wrappers(weights, name, attributes, depth, title):
    inner_html = f"{ARTICLE_HTML.replace('h1>', f'{title}>')}<div class=sidebar><h3>More</h3><p>{ASIDE}</div>"
    wrapped = f"<{name}{attributes}>" * depth + inner_html + f"</{name}>" * depth
    assert extract_page_text(wrapped, weights) == EXPECTED_TEXT
    assert (
        extract_page_text(
            f"<div><h1>Site</h1></div>{NAV_LINKS_HTML}{wrapped}{NAV_LINKS_HTML}<div>Made by us</div>",
            weights,
        )
        == EXPECTED_TEXT
    )


def test_large_boilerplate_is_not_mistaken_for_content_wrapper(weights):
    comments = f"<div class=comments><h2>Replies</h2><p>{generate_text(5, 900)}</div>"
    cases = {
        f"<div><p>{SECOND}</div>{comments}": SECOND,
        f"<article><p>In brief.</article>{comments}": "In brief.",
    }
    cases[f"<form>{ARTICLE_HTML.replace('h1>', 'h2>')}{comments}</form>"] = (
        EXPECTED_TEXT
    )
    boilerplate_pages = [
        f"<aside>{comments}</aside>",
        f"<div hidden>{comments}</div>",
        "<div class=cookies>We use cookies</div>",
    ]
    cases |= dict.fromkeys(boilerplate_pages, "")
    assert {page: extract_page_text(page, weights) for page in cases} == cases


def test_weights_are_positive_for_words_and_negative_for_tags(weights):
    assert all(
        (weight < 0) == kind.endswith("tag") and weight
        for (_, kind), weight in weights.items()
    )


def test_labels_change_fitted_weights(frame):
    labelled = [
        (
            f"<p>{generate_text(n, 9)}</p><div>{generate_text(n + 99, 30)}</div>",
            generate_text(n, 9),
        )
        for n in range(99)
    ]
    pages_df = frame("html string, gold string", labelled)
    page = f"<p>{SECOND}</p><div>{ASIDE}</div>"
    assert extract_page_text(page, fit_weights(pages_df)) == f"{SECOND} {ASIDE}"
    assert extract_page_text(page, fit_weights(pages_df, content="gold")) == SECOND


def test_edge_case_pages(frame, weights):
    long_text = generate_text(4, 200_000)
    cases = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "a < b": "a < b",
        "<p>cut <a href='": "cut",
    }
    cases["<div>" * 50_000 + long_text] = long_text
    pages_df = frame(
        "html string, text int, page_id long",
        [(page, 1, None) for page in [*cases, *cases]],
    )
    assert (
        values(extract_main_text(pages_df, fit_weights(pages_df)), "text")
        == [*cases.values()] * 2
    )
    assert (
        rows(extract_main_text(pages_df.limit(0), fit_weights(pages_df.limit(0)))) == []
    )


@given(st.lists(st.integers(-5, 5), max_size=20))
def test_best_region_is_maximum_sum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[slice(*find_best_region(scores))]) == max(sums)
