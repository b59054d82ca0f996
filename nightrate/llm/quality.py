"""Score document quality with gradient-boosted trees trained on text statistics.

Features and scores are computed on the executors without shuffling text. Only training runs on the driver, using
features collected from a bounded number of labelled documents.
"""

from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col

from nightrate.functions.columns import column
from nightrate.llm.boosting import BoostedClassifier, fit_boosted_classifier
from nightrate.llm.rows import make_text_udf, deduplicate_by_id, text_of
from nightrate.llm.text_statistics import STATISTICS, text_statistics
from nightrate.operators.sampling import sample_rows
from nightrate.plans.joins import lookup_join
from nightrate.sources import files

MAX_EXAMPLES = 50_000
MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> BoostedClassifier:
    """Train a model to predict `label` from text alone, on a seeded sample of up to `max_examples` labelled documents.

    Labels other than 0 and 1, null keys and labels without a matching document are ignored. Multiple labels for a
    document are averaged, and documents are deduplicated by key. With no examples, every text with words scores 0.5.
    """
    texts = deduplicate_by_id(
        documents.select(column(key).alias("id"), text_of(text).alias("text")), "id"
    )
    labels_by_id = labels.filter(column(label).isin(0, 1)).groupBy(
        column(key).alias("id")
    )
    targets = labels_by_id.agg(avg(column(label)).alias("label")).join(
        texts.select("id"), "id", "semi"
    )
    features = make_text_udf(text_statistics, "array<double>")(col("text")).alias(
        "statistics"
    )
    sampled = lookup_join(texts, sample_rows(targets, "id", max_examples), ["id"])
    examples = sampled.select("id", "label", features).toArrow().sort_by("id")
    feature_matrix = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_classifier(feature_matrix, examples["label"].to_numpy())


def score_quality(
    documents: DataFrame, model: BoostedClassifier, text: str = "text"
) -> DataFrame:
    """Add or replace `score`, the predicted probability that the full text has label 1.

    Null, empty and blank texts score 0. Rows are scored independently, so duplicates get identical scores.
    """
    return documents.withColumn("score", _score(model, text))


def filter_by_quality(
    documents: DataFrame,
    model: BoostedClassifier,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return documents.filter(_score(model, text) >= min_score)


def save_quality_model(
    spark: SparkSession, model: BoostedClassifier, path: str
) -> None:
    """Save a model to a new JSON file."""
    files.write_json(
        spark,
        path,
        {name: np.asarray(value).tolist() for name, value in asdict(model).items()},
    )


def load_quality_model(spark: SparkSession, path: str) -> BoostedClassifier:
    """Load a model saved by `save_quality_model`."""
    model_params = files.read_json(spark, path)
    return BoostedClassifier(
        model_params.pop("prior"),
        **{name: np.array(value) for name, value in model_params.items()},
    )


def _score(model: BoostedClassifier, text: str) -> Column:
    def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            features = np.array([text_statistics(value.as_py()) for value in texts])
            yield pa.array(
                np.where(features.any(axis=1), model.probabilities(features), 0.0)
            )

    return arrow_udf(quality_score, "double")(text_of(text))
