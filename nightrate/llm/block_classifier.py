"""Weakly supervised logistic regression that classifies HTML blocks as content or boilerplate.

Many pages wrap their content in an `article` or `main` element. Labels are derived from that markup, which is then
stripped before feature extraction so that the classifier generalises to pages without it.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from nightrate.functions.columns import column
from nightrate.llm.block_features import BlockFeatures, PageLayout
from nightrate.llm.boosting import sigmoid
from nightrate.llm.html_blocks import HEADINGS, Page, parse_page
from nightrate.llm.page_parts import CONTENT_TAGS
from nightrate.llm.rows import make_text_udf, text_of
from nightrate.operators.sampling import sample_rows
from nightrate.plans.joins import lookup_join

# Each feature's contribution to the log-odds that a block is content, before training.
PRIOR_WEIGHTS = BlockFeatures(
    constant=-2.0,
    length=1.5,
    link_share=-5.0,
    named_content=0.5,
    named_furniture=-12.0,
    in_body=4.5,
    beside_article=-1.5,
    headline=6.5,
    notice=-4.8,
)
# Labelled pages are a biased sample of a crawl, so the prior's weight against the mean loss is fixed at any sample size.
PRIOR_STRENGTH = 0.1
MAX_PAGES = 2000

_NEWTON_STEPS = 25
_EXAMPLES = "array<struct<features: array<double>, label: boolean, share: double>>"


def fit_block_weights(
    pages: DataFrame,
    max_pages: int = MAX_PAGES,
    prior: BlockFeatures = PRIOR_WEIGHTS,
    prior_strength: float = PRIOR_STRENGTH,
    key: str = "page_id",
    html: str = "html",
) -> BlockFeatures:
    """Fit the weights for `extract_main_text` on a seeded sample of at most `max_pages` page keys.

    Pages are weighted equally regardless of length. Null pages and pages without content tags are skipped, and the
    prior is returned if none remain. Features are rounded and aggregated on the cluster to bound the collected data.
    """
    html_df = pages.select(column(key).alias("id"), text_of(html).alias("html"))
    sampled_df = lookup_join(
        html_df, sample_rows(html_df.select("id"), "id", max_pages).distinct(), ["id"]
    )
    examples = sampled_df.select(
        inline(make_text_udf(_extract_examples, _EXAMPLES)(col("html")))
    )
    aggregated_rows = sorted(
        examples.groupBy("features", "label").sum("share").collect()
    )
    if not aggregated_rows:
        return prior
    features, labels, sample_weights = map(np.array, zip(*aggregated_rows, strict=True))
    weights = np.array(prior)
    sample_weights = sample_weights / sample_weights.sum()
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + prior_strength * np.eye(len(prior))
        weights = weights - np.linalg.solve(hessian, gradient)
    return BlockFeatures(*weights.round(3).tolist())


def _extract_examples(html: str) -> list[tuple[list[float], bool, float]]:
    page = parse_page(html)
    if not any(element.tag in CONTENT_TAGS for element in page.elements):
        return []
    labels = [
        bool(features.named_content and not features.named_furniture)
        for features in PageLayout(page).features()
    ]
    return [
        ([round(float(value), 1) for value in features], label, 1 / len(labels))
        for features, label in zip(
            PageLayout(_strip_label_markup(page)).features(), labels, strict=True
        )
    ]


def _strip_label_markup(page: Page) -> Page:
    elements = [
        replace(
            element,
            tag=element.tag if element.tag in HEADINGS else "div",
            names=frozenset(),
        )
        for element in page.elements
    ]
    return Page(
        elements,
        [replace(block, names=frozenset()) for block in page.blocks],
        page.title,
    )
