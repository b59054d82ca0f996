"""Audit tables that show how cleaning and feature engineering affect the data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from nightrate.functions.hashing import is_test_row
from nightrate.functions.numeric import clip
from nightrate.operators.distribution import Distribution
from nightrate.operators.ranking import with_row_number
from nightrate.plans.joins import lookup_join
from nightrate.preparation import features
from nightrate.preparation.cleaning import filter_valid_prices, with_numeric_price
from nightrate.preparation.features import (
    CLIPPED_COLUMNS,
    MAJOR_PROPERTY_TYPES,
    OTHER,
    FeatureStatistics,
)


def audit_stage_counts(listings: DataFrame) -> DataFrame:
    """Return the row count and price range after each stage, from loading to the train/test split."""
    statistics = FeatureStatistics.fit(filter_valid_prices(listings).select("price"))
    prices_df = with_numeric_price(listings).select(
        "price",
        statistics.clipped("price").alias("clipped"),
        is_test_row(col("id")).alias("is_test"),
    )
    price = col("price")
    clipped_price = col("clipped")
    is_test = col("is_test")
    stages = {
        "raw": (lit(True), price),
        "with_price": (price.isNotNull(), price),
        "positive": (price > 0, price),
        "clipped": (price > 0, clipped_price),
        "train": ((price > 0) & ~is_test, clipped_price),
        "test": ((price > 0) & is_test, clipped_price),
    }
    stage_metrics = [
        struct(
            lit(stage).alias("stage"),
            lit(stage_no).alias("stage_no"),
            count_if(condition).alias("n_rows"),
            F.min(when(condition, value)).alias("min_price"),
            F.max(when(condition, value)).alias("max_price"),
        )
        for stage_no, (stage, (condition, value)) in enumerate(stages.items(), start=1)
    ]
    return prices_df.agg(array(stage_metrics).alias("stages")).select(inline("stages"))


def audit_review_score_imputation(cleaned_df: DataFrame) -> DataFrame:
    """Return each listing's median-imputed review scores, with the number of imputed values in `n_filled`."""
    score_cols = features.review_score_columns(cleaned_df)
    medians = (
        features.column_medians(
            Distribution.of_columns(cleaned_df, score_cols), score_cols
        )
        if score_cols
        else {}
    )
    n_filled = sum((col(name).isNull().cast("int") for name in medians), lit(0))
    return features.fill_nulls(
        cleaned_df.select("id", *score_cols, n_filled.alias("n_filled")), medians
    )


def audit_clipping(cleaned_df: DataFrame) -> DataFrame:
    """Return each clipped column's bounds, out-of-bounds counts and mean before and after. Scans the input once."""
    distribution = Distribution.of_columns(cleaned_df, CLIPPED_COLUMNS)
    medians = features.column_medians(
        distribution, features.review_score_columns(cleaned_df)
    )
    imputed = features.imputed_distribution(distribution, medians)
    bounds = features.column_bounds(imputed)

    def build_clipping_metrics(name: str) -> Column:
        lo, hi = (lit(bound).cast("double") for bound in bounds.get(name, (None, None)))
        value = when(col("column_name") == name, col("value"))
        weight = col("weight")

        def weighted_count(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, weight)), lit(0))

        n_values = weighted_count(value.isNotNull())
        return struct(
            lit(name).alias("column_name"),
            n_values.alias("n_values"),
            lo.alias("lo"),
            hi.alias("hi"),
            weighted_count(value < lo).alias("n_below"),
            weighted_count(value > hi).alias("n_above"),
            try_divide(F.sum(value * weight), n_values).alias("mean_before"),
            try_divide(F.sum(clip(value, lo, hi) * weight), n_values).alias(
                "mean_after"
            ),
        )

    clipping_metrics = array([build_clipping_metrics(name) for name in CLIPPED_COLUMNS])
    return imputed.counts.frame.agg(clipping_metrics.alias("effects")).select(
        inline("effects")
    )


def audit_property_buckets(cleaned_df: DataFrame) -> DataFrame:
    """Return each property type with its listing count, rank, assigned bucket and bucket size."""
    property_type = col("property_type")
    counts = cleaned_df.groupBy(property_type).agg(count("*").alias("n_listings"))
    ranked_df = (
        with_row_number(
            counts,
            "rank_no",
            [property_type.isNull(), desc("n_listings"), property_type],
        )
        .withColumn("rank_no", when(property_type.isNotNull(), col("rank_no")))
        .withColumn(
            "property_major",
            when(col("rank_no") <= MAJOR_PROPERTY_TYPES, property_type).otherwise(
                OTHER
            ),
        )
    )
    is_other = col("property_major") == OTHER
    other_total_df = ranked_df.filter(is_other).agg(
        F.sum("n_listings").alias("n_other")
    )
    n_in_bucket = when(is_other, col("n_other")).otherwise(col("n_listings"))
    return (
        lookup_join(ranked_df, other_total_df, keys=())
        .withColumn("n_in_bucket", n_in_bucket)
        .drop("n_other")
    )
