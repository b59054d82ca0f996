"""Tests that samples and splits have exact sizes, are unbiased, and are independent of partitioning and row order."""

import math

import pytest
from pyspark.sql.functions import col, desc

from nightrate.dashboard.queries import dashboard_scatter_sample
from nightrate.dashboard.sql import FILTERED_LISTINGS_SQL
from nightrate.operators.sampling import (
    MAGNITUDE,
    sample_per_group,
    sample_rows,
    with_magnitude,
)
from nightrate.preparation.queries import exact_holdout_split
from nightrate.preparation.splitting import with_exact_holdout
from nightrate.preparation.sql import PRICED_CTE
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    session_settings,
    sql_to_pandas,
)


@pytest.fixture(params=["sample_dir", "dirty_dir", "uniform_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_holdout_has_exact_sizes(spark, data_dir):
    result_df = exact_holdout_split(spark, data_dir)
    assert_matches_sql(
        result_df.select("id", "price"),
        data_dir,
        f"WITH {PRICED_CTE} SELECT id, price FROM priced",
    )
    assignments = [(row.split, row.fold) for row in result_df.collect()]
    fold_sizes = [assignments.count(("train", fold)) for fold in range(1, 6)]
    assert (
        assignments.count(("test", None))
        == math.ceil(len(assignments) / 5)
        == len(assignments) - sum(fold_sizes)
    )
    assert max(fold_sizes) - min(fold_sizes) <= 1


def test_holdout_is_not_biased_by_id_or_price(spark, sample_dir):
    listings = exact_holdout_split(spark, sample_dir).toPandas()
    for sort_cols in (["id"], ["price", "id"]):
        shares = (
            listings.sort_values(sort_cols)["fold"]
            .head(len(listings) // 2)
            .fillna(0)
            .value_counts(normalize=True)
        )
        assert shares.sort_index().tolist() == pytest.approx(
            [0.2] + [0.16] * 5, abs=0.03
        )


def test_holdout_is_independent_of_partitioning(spark):
    df = spark.range(1003)
    expected = with_exact_holdout(df, "id").collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            with_exact_holdout(df.orderBy(desc("id")).repartition(5), "id"), expected
        )
    assert set(with_exact_holdout(df, "id", seed=7).collect()) != set(expected)


def test_scatter_sample(spark, data_dir):
    sample = dashboard_scatter_sample(spark, data_dir).collect()
    statement = f"""SELECT filter_id, id, accommodates, shown.price, room_type
        FROM ({FILTERED_LISTINGS_SQL}) shown JOIN raw_listings USING (id)"""
    with connect_duckdb(data_dir) as connection:
        assert len(set(sample) & set(connection.sql(statement).fetchall())) == len(
            sample
        )
    for filter_id, ids in sql_to_pandas(data_dir, FILTERED_LISTINGS_SQL).groupby(
        "filter_id"
    )["id"]:
        sampled_ids, median_id = [
            row.id for row in sample if row.filter_id == filter_id
        ], ids.median()
        assert len(sampled_ids) == min(2000, len(ids))
        if len(ids) > 2000:
            assert (
                900 <= sum(listing_id < median_id for listing_id in sampled_ids) <= 1100
            )


def test_sample_per_group_matches_sampling_each_group_separately(spark, either_method):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 'few' WHEN id % 3 = 0 THEN 'hot' END AS kind"
    )
    sample_dfs = [
        sample_rows(df.where(col("kind").eqNullSafe(kind)), "id", 50)
        for kind in ("few", "hot", None)
    ]
    expected = [row for sample_df in sample_dfs for row in sample_df.collect()]
    assert_same_rows(sample_per_group(df.repartition(3), ["kind"], "id", 50), expected)
    partial_counts_df = (
        with_magnitude(df, "id").groupBy("kind", MAGNITUDE, col("id") % 7).count()
    )
    assert_same_rows(
        sample_per_group(df, ["kind"], "id", 50, counts=partial_counts_df), expected
    )
