"""Test sum-product against brute-force enumeration, and extraction against known article text."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.extraction.dom import parse_page
from reelmart.llm.extraction.features import Forest
from reelmart.llm.extraction.layouts import generate_labelled_page
from reelmart.llm.extraction.main_text import extract_main_text, train_extractor
from reelmart.llm.extraction.tree_model import sum_product
from tests.llm import corpus
from tests.support import make_df, collect_rows, get_sample_dir

# The pages and reader comments are synthetic.
FIRST_PARAGRAPH = "The ferry left the harbour an hour late, because fog had settled on the estuary overnight."
SECOND_PARAGRAPH = "By noon the sky was clear, and the crew had made up most of the time that they had lost."
READER_COMMENT = "I took that ferry for years and it was never once on time, whatever the weather was like."
ARTICLE_HTML = f"<h1>Fog delays the ferry</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
NAV_HTML = "<a href=/>Home</a> <a href=/news>News</a> <a href=/sport>Sport</a>"
LAYOUTS = [
    f"<header><h1>Harbour Post</h1><nav>{NAV_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section class='comments'>{f'<article><p>{READER_COMMENT}</article>' * 200}</section></main>",
    f"<div id=top>{NAV_HTML}</div><div class='wrap has-sidebar'><div class=entry>{ARTICLE_HTML}"
    f"<div class=shareBar>Tell a friend about this story.</div></div>"
    f"<div id=sidebar><p>{READER_COMMENT}<p>{READER_COMMENT}</div></div><div>© Harbour Post</div>",
    f"<div class=a1>{NAV_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3><h3>2 comments</h3>"
    f"{f'<div><b>Sam wrote:</b><p>{READER_COMMENT}</div>' * 2}</div><div class=d4>We use cookies.</div>",
    f"<table><tr><td>{NAV_HTML}<td>{ARTICLE_HTML}</table><form>Search the archive <input></form>",
    f"<article><header><h1>Fog delays the ferry</h1></header><p>{FIRST_PARAGRAPH}</p>"
    f"<div class=ad><p>{READER_COMMENT}</div><script>write('<p>no</p>')</script><p hidden>{READER_COMMENT}</p>"
    f"<!-- <p>no</p> --><p>{SECOND_PARAGRAPH}</p><aside>{READER_COMMENT}</aside><footer>{NAV_HTML}</footer></article>",
]


def run_extraction(spark, pages, model=None):
    df = corpus.with_conflicting_columns(
        make_df(spark, "page_id bigint, html string", enumerate(pages))
    )
    return [
        text
        for _, text in collect_rows(extract_main_text(df, model), "page_id", "text")
    ]


def test_sum_product_matches_enumeration():
    forest = Forest(["<div><p>a<p>b<ul><li>c<li>d</ul></div>e", "<p>alone"])
    log_odds = np.random.default_rng(0).normal(size=(len(forest.parent), 3)) * 2
    states = np.array(list(product([0, 1], repeat=len(log_odds))))
    parent_states = np.column_stack([states, np.ones(len(states), int)])[
        :, forest.parent
    ]
    priors = np.where(parent_states, log_odds[:, 1], log_odds[:, 0])
    weights = np.exp(
        (states * (priors + log_odds[:, 2]) - np.logaddexp(0, priors)).sum(axis=1)
    )
    marginals, _, log_partition = sum_product(forest, log_odds)
    assert marginals == pytest.approx(weights @ states / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_sample_matches_reference(spark):
    def extract_article(page):
        inner_html = (
            re.search("<article>(.*)</article>", page, re.DOTALL)[1] if page else ""
        )
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    rows = corpus.read_sample_rows("pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in sorted(rows)
    ]
    assert collect_rows(queries.main_texts(spark, get_sample_dir("odd"))) == expected


def test_extracts_article_from_handwritten_layouts(spark):
    assert (
        run_extraction(spark, LAYOUTS)
        == [f"Fog delays the ferry\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"] * 5
    )


def test_trained_model_is_accurate_on_held_out_pages(spark):
    examples = [generate_labelled_page(seed) for seed in range(5000, 5900)]
    train_df = make_df(
        spark, "html string, text string", [*examples[:600], (None, "x"), ("x", None)]
    )
    texts = run_extraction(
        spark, [page for page, _ in examples[600:]], train_extractor(train_df, 500)
    )
    mismatched_chars = expected_chars = 0
    for actual, (_, expected) in zip(texts, examples[600:]):
        mismatched_chars += sum(
            map(len, set(actual.split("\n\n")) ^ set(expected.split("\n\n")))
        )
        expected_chars += len(expected)
    assert mismatched_chars < 0.04 * expected_chars


def test_edge_case_pages(spark):
    paragraphs = [f"Paragraph {index} is here." for index in range(20_000)]
    cases = {
        None: "",
        "": "",
        f"<nav>{NAV_HTML}</nav>": "",
        "<script>never closed <p>text": "",
        f"<nav>{NAV_HTML}</nav><footer>© Harbour Post</footer>": "",
        "<article><p>a &amp;lt; b&#x20AC; &copy\n\t c<br>d <i>e</i>f < g": "a &lt; b€ © c d ef < g",
        f"<article title='a>b'>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}</article>": f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
        "<div>" * 50_000 + f"<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
        f"<article><p>&#{'9' * 5000}; {FIRST_PARAGRAPH}": f"\ufffd {FIRST_PARAGRAPH}",
    }
    assert run_extraction(spark, list(cases)) == list(cases.values())
    assert run_extraction(spark, []) == []


@given(
    st.lists(
        st.sampled_from(re.findall(r"<[^>]*>?|[^<]+", "".join(LAYOUTS[1:]) + "<a x='"))
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    nodes = parse_page("".join(fragments))
    assert [node.parent for node in nodes[-1:]] in ([], [-1])
    for index, node in enumerate(nodes[:-1]):
        assert nodes[node.parent].first <= node.first <= index < node.parent
        assert bool(node.text) == (node.height == 0)
