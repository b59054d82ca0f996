"""Tests comparing kernel density estimates with an exact KDE over all rows."""

import numpy as np
import pandas as pd
import pytest

from nightrate.analytics import queries as analytics
from nightrate.dashboard.queries import dashboard_price_density
from nightrate.dashboard.sql import FILTERED_LISTINGS_SQL
from nightrate.operators.density import density_curve, density_surface
from nightrate.operators.distribution import Distribution
from nightrate.preparation.sql import CLIPPED_CTE, PRICED_CTE
from nightrate.scoring.queries import residual_density
from nightrate.scoring.sql import PARITY_POINTS_SQL
from tests import brute_force
from tests.helpers import sql_to_pandas


@pytest.fixture(params=["sample_dir", "dirty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_curve(curve, value_col, values, margin=0):
    curve = curve.sort_values("point_no")
    values = np.asarray(values)
    padding = margin * brute_force.bandwidth(values)
    grid = np.linspace(values.min() - padding, values.max() + padding, 200)
    expected = brute_force.kde_1d(values, grid)
    assert curve["point_no"].tolist() == list(range(200))
    np.testing.assert_allclose(curve[value_col], grid, atol=1e-6)
    np.testing.assert_allclose(curve["density"], expected, atol=0.001 * expected.max())


def assert_surface(surface, coordinates):
    longitudes, latitudes, expected = brute_force.kde_2d(coordinates)
    surface = surface.toPandas().sort_values(["gx", "gy"])
    np.testing.assert_allclose(
        surface["longitude"], np.repeat(longitudes, 200), atol=1e-9
    )
    np.testing.assert_allclose(surface["latitude"], np.tile(latitudes, 200), atol=1e-9)
    np.testing.assert_allclose(
        surface["density"], expected.ravel(), atol=0.01 * expected.max()
    )
    return expected


def test_price_density(spark, data_dir):
    prices = sql_to_pandas(data_dir, f"WITH {CLIPPED_CTE} SELECT price FROM clipped")[
        "price"
    ].to_numpy()
    curve = analytics.price_density(spark, data_dir).toPandas()
    assert_curve(curve, "price", prices)
    np.testing.assert_allclose(curve["bandwidth"], brute_force.bandwidth(prices))


def test_price_density_per_saved_filter(spark, data_dir):
    prices_by_filter = (
        sql_to_pandas(data_dir, FILTERED_LISTINGS_SQL)
        .dropna()
        .groupby("filter_id")["price"]
    )
    expected = {
        filter_id: prices
        for filter_id, prices in prices_by_filter
        if prices.nunique() > 1
    }
    curves = dict(
        list(dashboard_price_density(spark, data_dir).toPandas().groupby("filter_id"))
    )
    assert curves.keys() == expected.keys()
    for filter_id, prices in expected.items():
        assert_curve(curves[filter_id], "price", prices)


def test_residual_density(spark, data_dir):
    residuals = sql_to_pandas(data_dir, PARITY_POINTS_SQL)["residual"]
    assert_curve(
        residual_density(spark, data_dir).toPandas(), "residual", residuals, margin=3
    )


def test_curve_with_grid_spacing_much_larger_than_bandwidth(spark):
    values = np.append(np.random.default_rng(1).normal(100, 5, 20_000), [-3e5, 1e7])
    distribution = Distribution.of(
        spark.createDataFrame(pd.DataFrame({"v": values})), "v"
    )
    assert_curve(density_curve(distribution, "v").toPandas(), "v", values)


def test_listing_density_surface_and_contour_levels(spark, data_dir):
    bbox_filter = (
        "longitude BETWEEN -0.55 AND 0.30 AND latitude BETWEEN 51.25 AND 51.70"
    )
    coordinates = sql_to_pandas(
        data_dir,
        f"WITH {PRICED_CTE} SELECT longitude, latitude FROM priced WHERE {bbox_filter}",
    ).to_numpy()
    densities_desc = np.sort(
        assert_surface(analytics.listing_density_surface(spark, data_dir), coordinates),
        axis=None,
    )[::-1]

    levels = (
        analytics.density_contour_levels(spark, data_dir)
        .toPandas()
        .sort_values("level_no")
    )
    mass_outside = np.linspace(0.05, 1, 60)
    expected = densities_desc[
        np.searchsorted(
            densities_desc.cumsum(), (1 - mass_outside) * densities_desc.sum()
        )
    ]
    np.testing.assert_allclose(levels["mass_outside"], mass_outside)
    np.testing.assert_allclose(levels["threshold"], expected, rtol=0.05)
    assert levels["threshold"].is_monotonic_increasing


@pytest.mark.parametrize("shape", ["narrow ridge", "tight cluster with strays"])
def test_surface_with_correlated_coordinates_or_outliers(spark, shape):
    x, y = np.random.default_rng(2).normal(size=(2, 1500))
    if shape == "narrow ridge":
        coordinates = np.column_stack([x, -x + 0.05 * y])
    else:
        coordinates = np.vstack(
            [np.column_stack([x, y]) * 0.01, [[-1, 0.5], [1, 1], [0.2, -1]]]
        )
    df = spark.createDataFrame(
        pd.DataFrame(coordinates, columns=["longitude", "latitude"])
    )
    assert_surface(
        density_surface(df, "longitude", "latitude", bandwidth_factor=0.4), coordinates
    )


def test_surface_is_empty_for_collinear_points(spark):
    df = spark.range(50).selectExpr("id * 0.01D AS x", "51.3D + id * 0.003D AS y")
    assert density_surface(df, "x", "y").isEmpty()


@pytest.mark.parametrize("folder", ["uniform_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query",
    [
        analytics.price_density,
        analytics.listing_density_surface,
        analytics.density_contour_levels,
        dashboard_price_density,
        residual_density,
    ],
)
def test_density_is_empty_for_constant_or_empty_input(spark, request, folder, query):
    assert query(spark, request.getfixturevalue(folder)).collect() == []
