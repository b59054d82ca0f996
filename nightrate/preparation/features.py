"""Feature engineering from fitted statistics: review score imputation, outlier clipping and property type bucketing.

Fit and transform are separate steps, so statistics can be fitted on training rows only and reused on new data.
Only columns present in the DataFrame are fitted; select a subset of columns to limit the fit.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when
from pyspark.sql.types import NumericType

from nightrate.functions.columns import get_present_columns
from nightrate.functions.dates import DEFAULT_AS_OF
from nightrate.functions.numeric import clip, per_person
from nightrate.operators.distribution import Distribution
from nightrate.plans.parallel import run_concurrently
from nightrate.preparation.cleaning import (
    clean,
    filter_valid_prices,
    with_review_recency,
)
from nightrate.sources import files
from nightrate.sources.tables import is_engineered

# Columns subject to outlier clipping, and the quantiles used as bounds.
CLIPPED_COLUMNS = ("price", "accommodates", "review_scores_rating", "bathrooms")
CLIP_QUANTILES = {"lo": 0.01, "hi": 0.99}

MAJOR_PROPERTY_TYPES = 10
OTHER = "Other"

STATISTICS_FILE = "statistics.json"


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted feature engineering statistics and the reference date for review recency.

    An all-null column has no entry and is left unchanged.
    """

    medians: dict[str, float]
    bounds: dict[str, list[float]]
    major_property_types: list[str]
    as_of: date

    @classmethod
    def fit(
        cls, cleaned: DataFrame, as_of: date = DEFAULT_AS_OF
    ) -> "FeatureStatistics":
        """Compute exact statistics in one pass over the numeric columns and one over the property types."""
        (medians, bounds), major_types = run_concurrently(
            cleaned.sparkSession,
            [
                lambda: _fit_numeric_statistics(cleaned),
                lambda: _fit_property_types(cleaned),
            ],
        )
        return cls(medians, bounds, major_types, as_of)

    def transform(self, cleaned: DataFrame) -> DataFrame:
        """Impute, clip and derive features. Statistics are literals, so this is a streaming-safe projection."""
        df = with_review_recency(cleaned.withColumns(self.numbers(cleaned)), self.as_of)
        if {"price", "accommodates"} <= set(df.columns):
            df = df.withColumn(
                "price_per_person", per_person(col("price"), col("accommodates"))
            )
        return self.with_property_major(df)

    def with_property_major(self, df: DataFrame) -> DataFrame:
        """Add the bucketed property type as `property_major`, if `property_type` is present."""
        if "property_type" not in df.columns:
            return df
        return df.withColumn(
            "property_major",
            property_bucket(col("property_type"), self.major_property_types),
        )

    def numbers(self, df: DataFrame) -> dict[str, Column]:
        """Return the imputation and clipping expression for each applicable column of `df`, keyed by name."""
        return {
            name: self.clipped(name)
            for name in get_present_columns(df, [*self.medians, *CLIPPED_COLUMNS])
        }

    def clipped(self, name: str) -> Column:
        """Return the column imputed with its median and clipped to its bounds, where those were fitted."""
        value = col(name).cast("double")
        value = (
            coalesce(value, lit(self.medians[name])) if name in self.medians else value
        )
        return clip(value, *self.bounds[name]) if name in self.bounds else value

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(
            spark,
            f"{folder}/{STATISTICS_FILE}",
            asdict(self) | {"as_of": self.as_of.isoformat()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureStatistics | None":
        """Load the statistics saved in `folder`, or return None if there are none."""
        if not files.exists(spark, f"{folder}/{STATISTICS_FILE}"):
            return None
        saved = files.read_json(spark, f"{folder}/{STATISTICS_FILE}")
        return cls(**saved | {"as_of": date.fromisoformat(saved["as_of"])})


def engineer_features(listings: DataFrame, *columns: str) -> DataFrame:
    """Clean raw listings, then fit and apply feature statistics on the same data.

    If `columns` are given, only those cleaned columns are selected and fitted. An engineered table is not refitted.
    """
    cleaned = clean(listings)
    cleaned = cleaned.select(*columns) if columns else cleaned
    return (
        cleaned
        if is_engineered(listings)
        else FeatureStatistics.fit(cleaned).transform(cleaned)
    )


def with_clipped_price(listings: DataFrame) -> DataFrame:
    """Filter to listings with a valid price and clip it as for model training. Other columns are unchanged."""
    priced = filter_valid_prices(listings)
    if is_engineered(listings):
        return priced
    return priced.withColumn(
        "price", FeatureStatistics.fit(priced.select("price")).clipped("price")
    )


def clipped_price_distribution(listings: DataFrame, *keys: str) -> Distribution:
    """Return the price distribution of `with_clipped_price` in one pass, deriving the bounds from the distribution."""
    prices = Distribution.of(filter_valid_prices(listings), "price", keys)
    if is_engineered(listings) or not prices.counts.n_rows:
        return prices
    bounds = prices.regroup([]).summary(**CLIP_QUANTILES).first()
    return prices.map_values(lambda price: clip(price, bounds.lo, bounds.hi))


def most_frequent_types(counts: DataFrame) -> list[str]:
    """Return the most frequent non-null property types, given a `count` per `property_type`."""
    ranked = counts.filter(col("property_type").isNotNull()).orderBy(
        desc("count"), "property_type"
    )
    return [row.property_type for row in ranked.take(MAJOR_PROPERTY_TYPES)]


def property_bucket(property_type: Column, major_types: list[str]) -> Column:
    """Map nulls and property types outside `major_types` to `Other`."""
    return when(property_type.isin(major_types), property_type).otherwise(OTHER)


def review_score_columns(df: DataFrame) -> list[str]:
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_cols if "review_scores" in name]


def fill_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    return df.withColumns(
        {
            name: coalesce(name, lit(fill_values[name]))
            for name in get_present_columns(df, fill_values)
        }
    )


def column_medians(distribution: Distribution, names: list[str]) -> dict[str, float]:
    """Return the median of each named column, skipping all-null columns."""
    summary_rows = distribution.summary(median=0.5).collect() if names else []
    medians = {row.column_name: row.median for row in summary_rows if row.n_values}
    return {name: medians[name] for name in names if name in medians}


def imputed_distribution(
    distribution: Distribution, fill_values: Mapping[str, float]
) -> Distribution:
    """Return the per-column distribution that applying `fill_nulls` would produce."""
    fill_exprs = [
        when(col("column_name") == name, fill_value)
        for name, fill_value in fill_values.items()
    ]
    return distribution.map_values(lambda value: coalesce(value, *fill_exprs))


def column_bounds(distribution: Distribution) -> dict[str, list[float]]:
    """Return the clip bounds for `CLIPPED_COLUMNS`, skipping missing and all-null columns."""
    bounds = {
        row.column_name: [row.lo, row.hi]
        for row in distribution.summary(**CLIP_QUANTILES).collect()
        if row.n_values
    }
    return {name: bounds[name] for name in CLIPPED_COLUMNS if name in bounds}


def _fit_numeric_statistics(
    cleaned: DataFrame,
) -> tuple[dict[str, float], dict[str, list[float]]]:
    score_cols = review_score_columns(cleaned)
    names = list(
        dict.fromkeys([*score_cols, *get_present_columns(cleaned, CLIPPED_COLUMNS)])
    )
    if not names:
        return {}, {}
    distribution = Distribution.of_columns(cleaned, names)
    medians = column_medians(distribution, score_cols)
    return medians, column_bounds(imputed_distribution(distribution, medians))


def _fit_property_types(cleaned: DataFrame) -> list[str]:
    return (
        most_frequent_types(cleaned.groupBy("property_type").count())
        if "property_type" in cleaned.columns
        else []
    )
