"""Scoring queries for the model saved in a data directory as the `model_trees` and `model_inputs` tables."""

from pyspark.sql import DataFrame, SparkSession

from nightrate.models.importance import feature_importance
from nightrate.models.store import load_model
from nightrate.plans.staging import checkpoint, new_scratch_path
from nightrate.preparation.cleaning import filter_valid_prices
from nightrate.scoring import diagnostics, explanations, jobs, pricing
from nightrate.sources.data_folder import DataFolder


def _predict_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.predict_held_out(
        DataFolder(spark, data_dir).listings(), load_model(spark, data_dir)
    )


def _load_test_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.held_out(
        filter_valid_prices(DataFolder(spark, data_dir).listings())
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's test metrics and write its explanations and diagnostics to a scratch directory."""
    listings_path = DataFolder(spark, data_dir).listings_path
    return jobs.evaluate(
        spark, data_dir, listings_path, new_scratch_path(spark, "evaluation")
    )


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's predicted price and, where available, its asking price."""
    listings_path = DataFolder(spark, data_dir).listings_path
    return jobs.score_file(
        spark, data_dir, listings_path, new_scratch_path(spark, "scores")
    ).drop("n_set")


def predict_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and score every prediction form request."""
    requests_path = DataFolder(spark, data_dir).requests_path
    return jobs.answer_requests(
        spark, data_dir, requests_path, new_scratch_path(spark, "answers")
    )


def typical_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request using its room type and typical citywide values for inputs not covered by the form."""
    requests_path = DataFolder(spark, data_dir).requests_path
    return jobs.answer_requests(
        spark, data_dir, requests_path, new_scratch_path(spark, "answers"), typical=True
    )


def what_if_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price lookup table for the prediction form by scoring hypothetical listings in every borough."""
    return pricing.predict_price_grid(
        DataFolder(spark, data_dir).listings(), load_model(spark, data_dir)
    )


def what_if_extra_guest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each listing's predicted price if it accommodated one more guest."""
    return pricing.extra_guest_uplift(
        DataFolder(spark, data_dir).listings(), load_model(spark, data_dir)
    )


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of the model's residuals on the test set."""
    return diagnostics.residual_curve(_predict_test_set(spark, data_dir))


def errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's test metrics per borough and room type."""
    return diagnostics.segment_errors(_predict_test_set(spark, data_dir))


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top 15 features by gain, with their split counts."""
    data = DataFolder(spark, data_dir)
    return feature_importance(data.model_trees(), data.model_inputs())


def tree_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test listing's prediction into a base price and per-feature contributions."""
    model = load_model(spark, data_dir)
    return explanations.contribution_rows(
        explanations.explain(_load_test_listings(spark, data_dir), model), model
    )


def mean_abs_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute contribution over the full test set."""
    model = load_model(spark, data_dir)
    return explanations.feature_effects(
        explanations.explain(_load_test_listings(spark, data_dir), model), model
    )


def contribution_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direction and magnitude of each feature's effect on the test set predictions."""
    model = load_model(spark, data_dir)
    return explanations.feature_directions(
        explanations.explain(_load_test_listings(spark, data_dir), model), model
    )


def contribution_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions for the swarm plot from a random sample of at most 3,000 test listings."""
    model = load_model(spark, data_dir)
    explained = explanations.explain_sample(_load_test_listings(spark, data_dir), model)
    return explanations.contribution_rows(explained, model).drop("base_value")


def location_effect_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean contribution of the location features to the predicted price in each borough."""
    return explanations.location_effects(
        DataFolder(spark, data_dir).listings(), load_model(spark, data_dir)
    )
