"""Tests for the physical plan properties that let queries scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import col

from nightrate.catalog import get_all_queries
from nightrate.functions.geo import CITY_BBOX
from nightrate.preparation.cleaning import clean
from nightrate.session import METHOD_LIMIT_SETTING, wide_projections
from nightrate.sources.data_folder import DataFolder
from tests.helpers import physical_plan, session_settings


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: physical_plan(get_all_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_host_share", {"host_id", "price"}),
        ("amenity_word_weights", {"amenities", "price"}),
        ("review_heatmap", {"last_review", "price"}),
        ("hexbin_mean_price", {"latitude", "longitude", "price"}),
        (
            "filtered_listings",
            {"id", "price", "last_scraped", "neighbourhood_cleansed", "room_type"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(name))
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    in_bbox = CITY_BBOX.contains(col("longitude"), col("latitude"))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            clean(DataFolder(spark, small_dir).listings()).filter(in_bbox)
        )
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert {"IsNotNull(price)", "LessThanOrEqual(latitude,51.7)"} <= set(
        pushed_filters.split(", ")
    )


@pytest.mark.parametrize(
    "name", ["project_listings", "what_if_extra_guest", "rebuild_room_type"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


@pytest.mark.parametrize("name", ["top_host_share", "amenity_word_weights"])
def test_top_n_queries_avoid_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "filtered_listings",
        "dashboard_price_density",
        "listing_density_surface",
        "what_if_price_grid",
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_row_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_wide_projections_sets_default_method_limit_and_restores_config(spark):
    with session_settings(spark, {METHOD_LIMIT_SETTING: "20000"}):
        with wide_projections(spark):
            assert spark.conf.get(METHOD_LIMIT_SETTING) == "20000"
        spark.conf.unset(METHOD_LIMIT_SETTING)
        with wide_projections(spark):
            assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
        assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
