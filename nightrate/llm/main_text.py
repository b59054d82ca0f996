"""Extract the main content of a web page using minimum-cut labelling.

A linear classifier scores each text block with its log-odds of being content. The scores become the blocks' source
and sink capacities in a graph. Consecutive blocks and DOM siblings are connected by smoothness edges that penalise
differing labels. Maximum flow then finds the minimum-cost split between content and boilerplate, so a short line or a
link in the middle of an article is kept, while a long sentence among navigation menus is dropped.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame

from nightrate.llm.block_classifier import PRIOR_WEIGHTS
from nightrate.llm.block_features import BlockFeatures, PageLayout
from nightrate.llm.html_blocks import parse_page
from nightrate.llm.min_cut import min_cut_labels
from nightrate.llm.rows import make_text_udf, text_of

# Penalties, in log-odds, for labelling a block differently from the previous block and from its previous sibling.
NEIGHBOUR_COST = 0.45
SIBLING_COST = 0.8

# Capacities are scaled to integers to keep the flow computation exact.
_COST_SCALE = 100
_SIBLING_STEPS = 2


def extract_main_text(
    pages: DataFrame, html: str = "html", weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Add or replace the `text` column with all content blocks of the page, in document order, one per line.

    `weights` come from `fit_block_weights` and default to its prior.

    Character references are decoded and whitespace within a block is collapsed to one space. A single `<br>` counts as
    whitespace, and two in a row end the block. Null or empty HTML and boilerplate-only pages produce an empty string.
    Malformed markup is parsed on a best-effort basis. Rows are processed independently, with no shuffle.
    """
    extract_udf = make_text_udf(
        lambda markup: extract_page_text(markup, weights), "string"
    )
    return pages.withColumn("text", extract_udf(text_of(html)))


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Extract the main content of a single page."""
    layout = PageLayout(parse_page(html))
    features = layout.features()
    scores = [
        round(_COST_SCALE * math.sumprod(weights, block_features))
        for block_features in features
    ]
    labels = min_cut_labels(scores, _smoothness_edges(layout, features))
    return "\n".join(
        block.text
        for block, is_content in zip(layout.blocks, labels, strict=True)
        if is_content
    )


def _smoothness_edges(
    layout: PageLayout, features: list[BlockFeatures]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to the previous block (decaying with tree distance) and to its previous sibling.

    No edge crosses into a section marked up as boilerplate, since an ad says nothing about the surrounding paragraphs.
    """
    last_sibling: dict[tuple[int, float], int] = {}
    for i, (block, block_features) in enumerate(
        zip(layout.blocks, features, strict=True)
    ):
        if i and block_features.named_furniture == features[i - 1].named_furniture:
            yield i - 1, i, round(
                _COST_SCALE
                * NEIGHBOUR_COST
                * 0.5 ** max(block.steps - _SIBLING_STEPS, 0)
            )
        sibling_key = layout.holders[block.element], block_features.named_furniture
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], i, round(_COST_SCALE * SIBLING_COST)
        last_sibling[sibling_key] = i
