"""Price predictions for listings, prediction form requests and what-if scenarios."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    size,
    when,
)

from nightrate.models.base import PriceModel
from nightrate.operators.distribution import Distribution
from nightrate.preparation.cleaning import BOROUGH, parse_price_column


class FormField(NamedTuple):
    lowest: float
    highest: float
    default: float


# Prediction form settings: each field's valid range and default, the supported room types (default first),
# and fixed values for the review features, which the form does not collect.
FORM_FIELDS = {
    "accommodates": FormField(1, 16, 2),
    "bedrooms": FormField(0, 10, 1),
    "bathrooms": FormField(0.5, 5, 1),
    "minimum_nights": FormField(1, 30, 1),
    "availability_365": FormField(0, 365, 180),
}
FORM_ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
FORM_CONSTANTS = {
    "days_since_review": 100,
    "no_review_flag": 0,
    "review_scores_rating": 4.7,
    "number_of_reviews": 10,
    "reviews_per_month": 1,
}


def predict_listing_prices(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Score each listing, with counts of imputed inputs and active indicators, and `gap` (asking minus predicted)."""
    parsed_price = (
        parse_price_column(listings_df)
        if "price" in listings_df.columns
        else lit(None).cast("double")
    )
    return (
        model.predict(listings_df)
        .select(
            "id",
            "predicted",
            (size("inputs") - size(array_compact("inputs"))).alias("n_filled"),
            model.inputs.n_set().alias("n_set"),
            when(parsed_price > 0, parsed_price).alias("asking_price"),
        )
        .withColumn("gap", col("asking_price") - col("predicted"))
    )


def with_request_predictions(
    requests_df: DataFrame, model: PriceModel, typical: bool = False
) -> DataFrame:
    """Add `accepted` (true if all fields are within the form's ranges) and, for accepted requests, `predicted_price`.

    Null fields use the form's defaults and review features use `FORM_CONSTANTS`. All other inputs are 0, including
    coordinates and room type. With `typical`, the requested room type is used and the remaining inputs take the model's
    imputation values to represent a typical listing. In that mode, unsupported room types are rejected.
    """
    field_exprs = {
        name: coalesce(name, lit(field.default)) for name, field in FORM_FIELDS.items()
    }
    is_valid = lit(True)
    for name, field in FORM_FIELDS.items():
        is_valid &= col(name).between(field.lowest, field.highest)
    if typical:
        field_exprs["room_type"] = coalesce("room_type", lit(FORM_ROOM_TYPES[0]))
        is_valid &= col("room_type").isin(*FORM_ROOM_TYPES)
    defaults = (
        model.inputs.typical if typical else dict.fromkeys(model.inputs.names, 0.0)
    )
    requests_df = requests_df if typical else requests_df.drop("room_type")
    return (
        model.predict(requests_df.withColumns(field_exprs), defaults | FORM_CONSTANTS)
        .withColumns(
            {"accepted": is_valid, "predicted_price": when(is_valid, col("predicted"))}
        )
        .drop("inputs", "predicted")
    )


def borough_centres(listings_df: DataFrame) -> DataFrame:
    """Return each borough's median latitude and longitude, using the lower median for even counts."""
    axes = ["latitude", "longitude"]
    coordinates_df = (
        listings_df.select(BOROUGH, *axes)
        .dropna()
        .unpivot(BOROUGH, axes, "axis", "degrees")
    )
    medians_df = Distribution.of(coordinates_df, "degrees", [BOROUGH, "axis"]).summary(
        interpolate=False, median=0.5
    )
    return medians_df.groupBy(BOROUGH).pivot("axis", axes).max("median")


def predict_price_grid(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Predict the price at each borough centre for every capacity, bedroom count and room type the form allows."""
    scenarios_df = borough_centres(listings_df)
    for name in ("accommodates", "bedrooms"):
        field = FORM_FIELDS[name]
        scenarios_df = scenarios_df.withColumn(
            name, explode(sequence(lit(field.lowest), lit(field.highest)))
        )
    scenarios_df = scenarios_df.withColumn(
        "room_type", explode(lit(list(FORM_ROOM_TYPES)))
    )
    defaults = (
        model.inputs.typical
        | {name: field.default for name, field in FORM_FIELDS.items()}
        | FORM_CONSTANTS
    )
    return model.predict(scenarios_df, defaults).select(
        col(BOROUGH).alias("borough"),
        "accommodates",
        "bedrooms",
        "room_type",
        col("predicted").alias("predicted_price"),
    )


def extra_guest_uplift(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Compute each listing's predicted uplift from one extra guest, if both capacities are within the form's range."""
    capacity = FORM_FIELDS["accommodates"]
    baseline_df = model.inputs.add_to(
        listings_df.filter(
            col("accommodates").between(capacity.lowest, capacity.highest - 1)
        )
    )
    baseline_df = baseline_df.withColumnRenamed("inputs", "inputs_now")
    comparison_df = model.inputs.add_to(
        baseline_df.withColumn("accommodates", col("accommodates") + 1)
    )
    return comparison_df.select(
        "id",
        model.price(model.inputs.filled("inputs_now")).alias("predicted_now"),
        model.price(model.inputs.filled("inputs")).alias("predicted_more"),
    ).withColumn("uplift", col("predicted_more") - col("predicted_now"))
