"""Tests that Spark query results match their reference SQL run in DuckDB."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from nightrate.analytics import sql as analytics
from nightrate.catalog import get_all_queries
from nightrate.dashboard import sql as dashboard
from nightrate.preparation import sql as preparation
from nightrate.scoring import sql as scoring
from nightrate.sources.schemas import LISTINGS_SCHEMA
from nightrate.streaming import sql as streaming
from tests import made_up
from tests.helpers import assert_matches_sql

QUERIES = get_all_queries()
STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (preparation, analytics, dashboard, scoring, streaming)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(
    scope="module", params=["sample_dir", "dirty_dir", "uniform_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Build the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(QUERIES[name], spark, data_dir)
            for name in sorted(query_names)
        }


@pytest.mark.parametrize(
    "name",
    [
        "clip_bounds",
        "one_hot_encode",
        "property_type_buckets",
        "host_concentration_curve",
        "borough_price_premium",
        "dashboard_room_type_boxes",
        "kpi_cube",
        "stream_top_hosts",
    ],
)
def test_large_input_strategies_match_reference_sql(
    spark, dirty_dir, tight_limits, name
):
    assert_matches_sql(QUERIES[name](spark, dirty_dir), dirty_dir, STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "preprocess_listings",
        "hexbin_mean_price",
        "score_listings",
        "what_if_price_grid",
    ],
)
def test_nan_is_treated_as_null(spark, dirty_dir, tmp_path, name):
    listings = [
        {
            column: (
                math.nan
                if value is None and LISTINGS_SCHEMA[column] == "double"
                else value
            )
            for column, value in row.items()
        }
        for row in made_up.read_rows(dirty_dir, "raw_listings")
    ]
    result_df = QUERIES[name](
        spark, made_up.write_folder(tmp_path, raw_listings=listings)
    )
    assert_matches_sql(result_df, dirty_dir, STATEMENTS[name])
