"""Tests comparing the saved model's feature contributions with exact Shapley values over all feature subsets."""

import random

import numpy as np
import pandas as pd
import pytest

from nightrate.models.store import load_model
from nightrate.models.tree_math import path_table, shapley_values
from nightrate.models.trees import PRICE_SCALE
from nightrate.scoring import explanations, queries
from nightrate.scoring.sql import PARITY_POINTS_SQL
from nightrate.sources.data_folder import DataFolder
from tests import brute_force, made_up
from tests.helpers import assert_same_rows, physical_plan, sql_to_pandas


@pytest.fixture(scope="module")
def exact(dirty_dir):
    """Return exact Shapley values, one row per (listing, feature) pair, including unpriced listings."""
    fill_values = brute_force.fill_values(dirty_dir)
    listings = brute_force.listings_with_features(dirty_dir, "listings")
    inputs = listings[list(fill_values)].fillna(fill_values)
    trees = [row["nodes"] for row in made_up.read_rows(dirty_dir, "model_trees")]
    contributions, base_value = brute_force.exact_shapley_values(trees, inputs)
    listings = listings.assign(
        base_value=base_value, predicted=base_value + contributions.sum(axis=1)
    )
    return pd.concat(
        listings.assign(
            feature=name, input_value=inputs[name], contribution=contributions[name]
        )
        for name in fill_values
    )


@pytest.fixture(scope="module")
def tested(exact):
    return exact[(exact["price"] > 0) & (exact["fold"] == 0)]


def to_row_tuples(pdf, *columns):
    return pdf[list(columns)].itertuples(index=False)


def test_contributions_match_exact_shapley_values(spark, dirty_dir, tested):
    result = queries.tree_contributions(spark, dirty_dir)
    assert_same_rows(
        result,
        to_row_tuples(
            tested, "id", "feature", "input_value", "contribution", "base_value"
        ),
    )


def test_sample_includes_all_rows_of_small_test_set(spark, dirty_dir, tested):
    result = queries.contribution_sample(spark, dirty_dir)
    assert_same_rows(
        result, to_row_tuples(tested, "id", "feature", "input_value", "contribution")
    )


def test_explains_only_sampled_listings(spark, dirty_dir, exact):
    model = load_model(spark, dirty_dir)
    explained = explanations.explain_sample(
        DataFolder(spark, dirty_dir).listings(), model, 25
    )
    result = explanations.contribution_rows(explained, model).select(
        "id", "feature", "contribution"
    )
    assert "Sort" not in physical_plan(result)
    ids = {row.id for row in result.collect()}
    assert len(ids) == 25
    assert_same_rows(
        result,
        to_row_tuples(exact[exact["id"].isin(ids)], "id", "feature", "contribution"),
    )


def test_mean_absolute_contributions(spark, dirty_dir, tested):
    means = [
        (feature, float(contributions.abs().mean()), float(contributions.mean()))
        for feature, contributions in tested.groupby("feature", sort=False)[
            "contribution"
        ]
    ]
    expected = [
        (*row, rank_no)
        for rank_no, row in enumerate(sorted(means, key=lambda row: -row[1]), start=1)
    ]
    assert_same_rows(queries.mean_abs_contributions(spark, dirty_dir), expected)
    assert expected[-1][:2] == (made_up.UNUSED_FEATURE, 0)


def test_contribution_directions(spark, dirty_dir, tested):
    def compute_regression_stats(group):
        x = group["input_value"].to_numpy()
        y = group["contribution"].to_numpy()
        return (
            len(group),
            float(np.polyfit(x, y, 1)[0]),
            float(np.corrcoef(x, y)[0, 1]) if y.any() else None,
        )

    expected = [
        (feature, *compute_regression_stats(group))
        for feature, group in tested.groupby("feature")
    ]
    assert_same_rows(queries.contribution_directions(spark, dirty_dir), expected)


def test_location_effects(spark, dirty_dir, exact):
    with_location = exact.dropna(subset=["borough", "latitude", "longitude"])
    expected = [
        (
            borough,
            len(group) // 2,
            float(2 * group["contribution"].mean()),
            float(group["predicted"].mean()),
        )
        for borough, group in with_location[
            with_location["feature"].isin(["latitude", "longitude"])
        ].groupby("borough")
    ]
    assert_same_rows(queries.location_effect_by_borough(spark, dirty_dir), expected)


def test_sample_model_contributions_sum_to_predictions(spark, sample_dir):
    by_listing = queries.tree_contributions(spark, sample_dir).toPandas().groupby("id")
    totals = by_listing["contribution"].sum() + by_listing["base_value"].first()
    assert_same_rows(
        totals.items(),
        to_row_tuples(sql_to_pandas(sample_dir, PARITY_POINTS_SQL), "id", "predicted"),
    )


def test_large_tree_with_many_features_per_path(spark, tmp_path):
    rng = random.Random(4)
    thresholds = {f"x{i}": [0.2, 0.5, 0.8] for i in range(13)}
    nodes = made_up.random_tree(rng, thresholds, 400)
    inputs = [
        {"feature": name, "input_no": i, "fill_value": 0.0}
        for i, name in enumerate(thresholds)
    ]
    model_dir = made_up.write_folder(
        tmp_path, model_inputs=inputs, model_trees=[{"tree_id": 0, "nodes": nodes}]
    )
    listings = pd.DataFrame(
        np.random.default_rng(4).random((6, 13)), columns=list(thresholds)
    )
    contributions, base_value = brute_force.exact_shapley_values([nodes], listings)

    model = load_model(spark, model_dir)
    scored = model.predict(spark.createDataFrame(listings.reset_index(names="id")))
    result = explanations.with_contributions(scored, model).orderBy("id").toPandas()
    np.testing.assert_allclose(
        np.stack(result["contributions"]), contributions, atol=1e-8
    )
    np.testing.assert_allclose(
        result["predicted"], base_value + contributions.sum(axis=1)
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.tree_contributions,
        queries.mean_abs_contributions,
        queries.contribution_directions,
        queries.contribution_sample,
        queries.location_effect_by_borough,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_deduplicates_lookups_for_identical_decision_patterns(spark, tmp_path):
    thresholds = {f"x{i}": [0.2, 0.5, 0.8] for i in range(4)}
    nodes = made_up.random_tree(random.Random(5), thresholds, 40)
    inputs = [
        {"feature": name, "input_no": i, "fill_value": 0.0}
        for i, name in enumerate(thresholds)
    ]
    model_dir = made_up.write_folder(
        tmp_path, model_inputs=inputs, model_trees=[{"tree_id": 0, "nodes": nodes}]
    )
    listings = pd.DataFrame(
        np.random.default_rng(5).random((2000, 4)), columns=list(thresholds)
    )
    lookup_sizes = []

    class CountingTable(np.ndarray):
        def take(self, patterns, **kwargs):
            lookup_sizes.append(len(patterns))
            return np.asarray(self).take(patterns, **kwargs)

    trees = load_model(spark, model_dir).trees
    batch = listings.to_numpy().T.copy()
    values = shapley_values(
        trees,
        batch,
        range(4),
        lambda cover_fractions: path_table(cover_fractions).view(CountingTable),
    )
    np.testing.assert_allclose(
        PRICE_SCALE * values.T[::20],
        brute_force.exact_shapley_values([nodes], listings[::20])[0],
        atol=1e-8,
    )
    assert max(lookup_sizes) <= 4**4
