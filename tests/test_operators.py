"""Tests for the generic operators on skewed synthetic data, covering the small- and large-input strategies."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, floor, spark_partition_id

from nightrate.errors import TooLargeError
from nightrate.operators.distribution import Distribution
from nightrate.operators.ranking import with_rank, with_running_totals
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import collect_at_most
from nightrate.plans.staging import checkpoint_and_measure, new_scratch_path
from tests.helpers import assert_same_rows, physical_plan, session_settings


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(5)
    return {
        "spread": rng.lognormal(4, 2, 3000),
        "one heavy value": np.append(rng.normal(size=900), np.zeros(2000)),
        None: np.array([-1.0, 3.0]),
        "single": np.array([7.0]),
    }


@pytest.fixture
def values(spark, groups):
    rows = [
        (key, value)
        for key, amounts in groups.items()
        for value in [*amounts.tolist(), None]
    ]
    return spark.createDataFrame(
        [*rows, ("only nulls", None)], "key string, amount double"
    )


def test_quantiles_are_exact(values, groups, either_method):
    summary_df = Distribution.of(values, "amount", ["key"]).summary(
        least=0, lo=0.01, median=0.5, most=1
    )
    expected = [
        (
            key,
            len(v) + 1,
            len(v),
            *map(
                float, [v.mean(), v.min(), v.max(), *np.quantile(v, [0, 0.01, 0.5, 1])]
            ),
        )
        for key, v in groups.items()
    ]
    assert_same_rows(summary_df, [*expected, ("only nulls", 1, 0, *[None] * 7)])


def test_regrouped_quantiles_handle_value_repeated_across_subgroups(
    spark, tight_limits
):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, id, 450) AS amount")
    summary_df = Distribution.of(df, "amount", ["id"]).regroup([]).summary(median=0.5)
    assert summary_df.select("n_values", "median", "max").collect() == [(900, 450, 897)]


def test_quantile_at_integer_index_is_not_interpolated(spark):
    df = spark.range(101).selectExpr("if(id <= 7, 1, 1e9) AS amount")
    assert Distribution.of(df, "amount").summary(low=0.07).first().low == 1


def test_lower_median(values, groups):
    summary_df = Distribution.of(values, "amount", ["key"]).summary(
        interpolate=False, median=0.5
    )
    expected = [
        (key, float(np.quantile(v, 0.5, method="lower"))) for key, v in groups.items()
    ]
    assert_same_rows(
        summary_df.select("key", "median").dropna(subset="median"), expected
    )


def test_cut_points_are_midpoints_between_quantile_and_next_value(
    values, groups, either_method
):
    cut_points = dict(
        Distribution.of(values, "amount", ["key"]).cut_points(8).collect()
    )
    assert cut_points.pop(None) == [1.0]
    assert cut_points.keys() == {"spread", "one heavy value"}
    for key, points in cut_points.items():
        distinct = np.unique(groups[key])
        positions = np.unique(
            np.searchsorted(
                distinct, np.quantile(groups[key], np.arange(1, 8) / 8, method="lower")
            )
        )
        np.testing.assert_allclose(
            points, (distinct[positions] + distinct[positions + 1]) / 2
        )


def test_running_totals(spark, either_method):
    pdf = pd.DataFrame(
        {
            "id": range(300),
            "kind": ["hot", "hot", "rare"] * 100,
            "n": np.arange(300) % 7,
        }
    )
    result_df = with_running_totals(
        spark.createDataFrame(pdf), {"total": col("n")}, [desc("n"), "id"], ["kind"]
    )
    pdf["total"] = (
        pdf.sort_values(["n", "id"], ascending=[False, True])
        .groupby("kind")["n"]
        .cumsum()
    )
    assert_same_rows(result_df, pdf.itertuples(index=False))


def test_tied_scores_have_same_rank(spark, either_method):
    ranked_df = with_rank(spark.range(60), "rank_no", floor(col("id") / 2))
    assert_same_rows(ranked_df, [(i, 59 - i // 2 * 2) for i in range(60)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_null_keys(spark, either_method, how):
    df = spark.range(90).selectExpr("id", "nullif(id % 3, 0) AS key")
    lookup_df = spark.createDataFrame(
        [(None, "none"), (1, "one"), (9, "unused")], "key int, label string"
    )
    expected = [
        (i, i % 3 or None, ["none", "one", None][i % 3])
        for i in range(90)
        if i % 3 < 2 or how == "left"
    ]
    assert_same_rows(lookup_join(df, lookup_df, ["key"], how), expected)


def test_lookup_join_broadcasts_small_table(spark):
    assert "BroadcastHashJoin" in physical_plan(
        lookup_join(spark.range(100), spark.range(5), ["id"])
    )


def test_lookup_join_distributes_hot_key_for_large_table(spark, tight_limits):
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(df, spark.range(30_000).toDF("key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert "Broadcast" not in physical_plan(joined_df)
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000


def test_lookup_join_distributes_identical_rows_across_partitions(spark, tight_limits):
    df = spark.range(0, 32_000, 1, 64).selectExpr(
        "'hot' AS key", "map('a', 1) AS facts"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(df, spark.sql("SELECT 'hot' AS key"), ["key"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 32_000
    assert max(partition_sizes) < 32_000 / 3


def test_measured_size_accounts_for_long_strings(spark):
    measured = checkpoint_and_measure(
        spark.range(10).selectExpr("repeat('é', 1000) AS text")
    )
    assert measured.n_rows == 10
    assert measured.n_bytes > 20_000
    assert checkpoint_and_measure(spark.range(10).where("id < 0"))[1:] == (0, 0)


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(TooLargeError):
        collect_at_most(spark.range(11), 10, "rows")


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "probe")
