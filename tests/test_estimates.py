"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pytest

from nightrate.analytics import estimates, queries
from nightrate.preparation.sql import PRICED_CTE
from tests.helpers import sql_to_pandas


@pytest.fixture(params=["sample_dir", "dirty_dir", "uniform_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank(estimate, values, quantile, relative_error):
    values = values.dropna().to_numpy(float)
    if not len(values):
        assert estimate is None
        return
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (quantile + relative_error) * len(values) + 1
    assert np.sum(values <= estimate) >= (quantile - relative_error) * len(values) - 1


def test_approx_clip_bounds(spark, data_dir):
    listings = sql_to_pandas(data_dir, f"WITH {PRICED_CTE} FROM priced")
    rows = queries.approx_clip_bounds(spark, data_dir).collect()
    assert len({(row.column_name, row.percent) for row in rows}) == len(rows) == 12
    for row in rows:
        assert row.n_values == listings[row.column_name].count()
        assert_rank(row.estimate, listings[row.column_name], row.percent / 100, 0.001)


def test_approx_borough_kpis(spark, data_dir):
    listings = sql_to_pandas(
        data_dir, f"WITH {PRICED_CTE} SELECT borough, price, host_id FROM listings"
    )
    groups = {(True, None): listings}
    for borough, group in listings.groupby("borough", dropna=False):
        groups[False, borough if isinstance(borough, str) else None] = group
    kpis = {
        (row.is_total, row.borough): row
        for row in queries.approx_borough_kpis(spark, data_dir).collect()
    }
    assert kpis.keys() == groups.keys()
    for key, group in groups.items():
        assert (kpis[key].n_listings, kpis[key].n_prices) == (
            len(group),
            group["price"].count(),
        )
        assert kpis[key].n_hosts == pytest.approx(
            group["host_id"].nunique(), rel=0.05, abs=2
        )
        assert_rank(kpis[key].median_price, group["price"], 0.5, 0.01)


def test_approx_top_hosts(spark, data_dir):
    host_counts = sql_to_pandas(
        data_dir, f"WITH {PRICED_CTE} SELECT host_id FROM priced"
    )["host_id"].value_counts()
    expected = {
        (host_id, host_counts.sum(), n)
        for host_id, n in host_counts.items()
        if n >= 0.002 * host_counts.sum()
    }
    assert {
        row[:3] for row in queries.approx_top_hosts(spark, data_dir).collect()
    } == expected


@pytest.mark.parametrize("is_notable", ["id < 200", "id >= 99800", "id % 500 = 0"])
def test_finds_host_at_frequency_threshold_regardless_of_partitioning(
    spark, is_notable
):
    listings = spark.range(100_000, numPartitions=7).selectExpr(
        f"if({is_notable}, -1, id) AS host_id"
    )
    assert [row[:3] for row in estimates.find_frequent_hosts(listings).collect()] == [
        (-1, 100_000, 200)
    ]
