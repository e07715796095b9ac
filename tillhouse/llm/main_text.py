"""Main text extraction for web pages.

Boosted trees predict whether each DOM node contains main text. Independent predictions can be inconsistent, for
example by keeping a paragraph inside a dropped sidebar. Hierarchical decoding instead selects the most likely set of
nodes in which every selected node has a selected parent and every selected element contains some selected text.
"""

from collections.abc import Sequence
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import DomForest
from tillhouse.llm.dom_features import extract_node_features
from tillhouse.llm.frames import apply_text_udf, to_valid_utf8
from tillhouse.llm.layouts import generate_synthetic_page
from tillhouse.llm.sampling import collect_training_sample

NUM_SYNTHETIC_PAGES = 3_000
_PAGE_BATCH_SIZE = 100


def with_main_text(pages_df: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add ``text`` (the article and headline extracted from the full ``html``) and ``n_chars`` (its code point count).

    Removes menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts, styles and hidden elements.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order; ``<br>`` ends a block. Null or empty HTML and pages without an article produce an empty string.
    Malformed markup and any nesting depth are supported. Only the HTML is used, so identical pages give identical
    text. No shuffle is required. ``model`` defaults to :func:`stock_extractor`.
    """
    model = model or stock_extractor()

    def extract_batch(html: pa.Array) -> pa.Array:
        return pa.array(extract_main_texts(html.to_pylist(), model), pa.string())

    texts_df = pages_df.withColumn(
        "text", apply_text_udf(extract_batch, "string", to_valid_utf8("html"))
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_bytes: int = 64 << 20
) -> BoostedTrees:
    """Fit an extractor on ``html`` and its main ``text``, using at most ``max_pages`` rows and ``max_bytes`` in total.

    Rows with a null in either column are dropped, and the rest are deduplicated. A model fitted on no rows extracts
    no text.
    """
    examples_df = labelled_df.select(
        to_valid_utf8("html").alias("html"), to_valid_utf8("text").alias("text")
    ).dropna()
    sample = collect_training_sample(
        examples_df, "octet_length(html) + octet_length(text)", max_pages, max_bytes
    )
    return _fit_on_examples(list(zip(*sample.to_pydict().values(), strict=True)))


@cache
def stock_extractor() -> BoostedTrees:
    """Return the default model, fitted in a few seconds on synthetic pages (:mod:`~tillhouse.llm.layouts`)."""
    return _fit_on_examples(
        [generate_synthetic_page(seed) for seed in range(NUM_SYNTHETIC_PAGES)]
    )


def extract_main_texts(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Return the main text of each page in a small batch."""
    forest = DomForest(pages)
    keep_mask = decode(forest, model.log_odds(extract_node_features(forest)))
    page_offsets = [*np.flatnonzero(forest.depth == 0), len(forest)]
    return [
        "\n".join(filter(None, compress(forest.text[start:end], keep_mask[start:end])))
        for start, end in pairwise(page_offsets)
    ]


def decode(forest: DomForest, log_odds: np.ndarray) -> list[bool]:
    """Return a mask for the hierarchically consistent set of nodes with the highest total log-odds.

    The bottom-up pass computes each node's gain as its own log-odds plus its children's positive gains, or plus its
    best child's gain if none is positive. The top-down pass then selects those children of each selected node.
    """
    parents = forest.parent.tolist()
    gains = log_odds.tolist()
    best_gain = [-np.inf] * len(forest)
    best_child = [-1] * len(forest)
    for node in reversed(range(len(forest))):
        if not forest.text[node] and best_gain[node] < 0:
            gains[node] += best_gain[node]
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] > best_gain[parent]:
                best_gain[parent], best_child[parent] = gains[node], node
    keep_mask = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and (
            keep_mask[node] or best_child[parent] == node
        )
    return keep_mask


def _fit_on_examples(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    features, labels = [], []
    for start in range(0, len(examples), _PAGE_BATCH_SIZE):
        pages, texts = zip(*examples[start : start + _PAGE_BATCH_SIZE], strict=True)
        forest = DomForest(pages)
        target_blocks = [
            {" ".join(block.split()) for block in text.split("\n")} - {""}
            for text in texts
        ]
        page_indices = np.cumsum(forest.depth == 0) - 1
        features.append(extract_node_features(forest))
        is_main = [
            block in target_blocks[index]
            for block, index in zip(forest.text, page_indices, strict=True)
        ]
        labels.append(forest.subtree_sum(is_main) > 0)
    return (
        BoostedTrees.fit(np.hstack(features), np.concatenate(labels))
        if examples
        else BoostedTrees([])
    )
