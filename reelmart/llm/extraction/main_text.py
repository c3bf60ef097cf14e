"""Main text extraction from web pages, removing menus, notices, adverts and comments."""

from collections.abc import Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.core.documents import unwrap_rows, wrap_rows
from reelmart.llm.core.tasks import Columns, make_chunked_udf
from reelmart.llm.extraction.features import Forest, compute_node_features
from reelmart.llm.extraction.layouts import generate_labelled_page
from reelmart.llm.extraction.tree_model import TreeModel

BLOCK_SEPARATOR = "\n\n"
DEFAULT_TRAINING_PAGES = 1000


def extract_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """Add the main ``text`` extracted from each page's full ``html``, and a ``confidence`` score.

    The text contains every block with a marginal probability of at least 0.5, in page order and
    separated by blank lines. Character references are decoded. Whitespace within a block, including
    a single line break, collapses to one space; two line breaks end the block. Null HTML yields
    empty text. ``confidence`` is the expected fraction of visible characters classified correctly.
    """
    extract_fn = partial(_extract, model or get_default_model())
    extract_udf = make_chunked_udf(
        pages.sparkSession, extract_fn, "text string, confidence double"
    )
    extracted_df = wrap_rows(
        pages, extract_udf(F.make_valid_utf8("html")).alias("found")
    )
    return unwrap_rows(
        extracted_df, text=F.col("found.text"), confidence=F.col("found.confidence")
    )


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> TreeModel:
    """Train a model on a hash-based sample of at most ``max_pages`` labelled pages.

    A block of ``html`` is labelled as main text if it matches a block of ``text``. Rows with a null
    in either column are ignored.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample_key = F.xxhash64("html", "text") / 2.0**64 + 0.5
    sampled_df = valid_df.filter(sample_key <= 2 * max_pages / max(valid_df.count(), 1))
    return _fit_model(sampled_df.orderBy(sample_key).limit(max_pages).collect())


@cache
def get_default_model() -> TreeModel:
    """Return a model trained on common synthetic layouts, for corpora without labelled pages."""
    return _fit_model(
        [generate_labelled_page(seed) for seed in range(DEFAULT_TRAINING_PAGES)]
    )


def _fit_model(examples: Sequence[tuple[str, str]]) -> TreeModel:
    if not examples:
        raise ValueError("there is no labelled page to learn from")
    forest = Forest([html for html, _ in examples])
    main_blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples]
    is_main = [
        text in main_blocks[page] for text, page in zip(forest.texts, forest.page)
    ]
    return TreeModel.fitted(
        forest, *compute_node_features(forest), forest.below(is_main) > 0
    )


def _extract(model: TreeModel, pages: pa.Array) -> Columns:
    forest = Forest([html or "" for html in pages.to_pylist()])
    features, text_shares = compute_node_features(forest)
    marginals = model.marginals(forest, features, text_shares)
    blocks: list[list[str]] = [[] for _ in pages]
    for node in np.flatnonzero((marginals >= 0.5) & (forest.height == 0)):
        blocks[forest.page[node]].append(forest.texts[node])
    expected_error = np.bincount(
        forest.page, text_shares * np.minimum(marginals, 1 - marginals), len(pages)
    )
    return {
        "text": list(map(BLOCK_SEPARATOR.join, blocks)),
        "confidence": (1.0 - expected_error).round(6),
    }
