"""Feature attribution: decompose predictions into a base price and per-feature contributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    get,
    inline,
    lit,
    posexplode_outer,
)

from nightrate.models.base import PriceModel
from nightrate.operators.correlation import pearson, slope
from nightrate.operators.ranking import top_rows
from nightrate.operators.sampling import sample_rows
from nightrate.plans.parallel import ensure_parallelism
from nightrate.plans.staging import checkpoint
from nightrate.preparation.cleaning import BOROUGH

SWARM_SAMPLE_SIZE = 3000
LOCATION_FEATURES = ("latitude", "longitude")

CONTRIBUTIONS_SCHEMA = "id bigint, feature string, input_value double, contribution double, base_value double"


def with_contributions(df: DataFrame, model: PriceModel) -> DataFrame:
    """Impute missing values in `inputs` and add a `contributions` array in the same feature order."""
    imputed_df = df.withColumn("inputs", model.inputs.filled())
    return imputed_df.withColumn(
        "contributions", model.contributions(col("inputs"), model.inputs.names)
    )


def explain(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Return the `id`, imputed `inputs` and `contributions` for each listing."""
    return with_contributions(
        ensure_parallelism(
            model.inputs.add_to(listings_df).select("id", "inputs"), "id"
        ),
        model,
    )


def explain_sample(
    listings_df: DataFrame, model: PriceModel, n: int = SWARM_SAMPLE_SIZE
) -> DataFrame:
    """Like `explain`, but compute contributions only for a seeded sample of at most `n` listings."""
    sample_df = sample_rows(
        model.inputs.add_to(listings_df).select("id", "inputs"), "id", n
    )
    # Without the checkpoint, the optimizer would sort all listings and compute contributions for the first `n` rows
    # of every partition.
    return with_contributions(checkpoint(sample_df), model)


def contribution_rows(explained: DataFrame, model: PriceModel) -> DataFrame:
    """Explode the input and contribution arrays into one row per listing and feature."""
    features = arrays_zip(lit(list(model.inputs.names)), "inputs", "contributions")
    return explained.select(
        "id",
        inline(features).alias("feature", "input_value", "contribution"),
        lit(model.base_price).alias("base_value"),
    )


def feature_effects(explained: DataFrame, model: PriceModel) -> DataFrame:
    """Rank features by mean absolute contribution and include their mean signed contribution."""
    feature_names = list(model.inputs.names)
    effects_df = (
        explained.select(
            posexplode_outer("contributions").alias("input_no", "contribution")
        )
        .groupBy("input_no")
        .agg(
            avg(F.abs("contribution")).alias("mean_abs_contribution"),
            avg("contribution").alias("mean_contribution"),
        )
    )
    return top_rows(
        effects_df, len(feature_names), [desc("mean_abs_contribution"), "input_no"]
    ).select(
        get(lit(feature_names), "input_no").alias("feature"),
        "mean_abs_contribution",
        "mean_contribution",
        "rank_no",
    )


def feature_directions(explained: DataFrame, model: PriceModel) -> DataFrame:
    """Quantify the direction of each feature's effect over all listings, which the swarm plot shows by colour.

    `per_unit` is the regression slope of the contribution on the input value, and `r` is their Pearson correlation.
    """
    return (
        contribution_rows(explained, model)
        .groupBy("feature")
        .agg(
            count("*").alias("n_listings"),
            slope("input_value", "contribution").alias("per_unit"),
            pearson("input_value", "contribution").alias("r"),
        )
    )


def location_effects(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Compute the mean combined latitude and longitude contribution and the mean prediction per borough."""
    geolocated_df = model.inputs.add_to(
        listings_df.dropna(subset=[BOROUGH, *LOCATION_FEATURES])
    )
    imputed_df = ensure_parallelism(
        geolocated_df.select("id", BOROUGH, model.inputs.filled().alias("inputs")), "id"
    )
    contributions = model.contributions(
        col("inputs"),
        [name for name in LOCATION_FEATURES if name in model.inputs.names],
    )
    return (
        imputed_df.select(
            BOROUGH,
            contributions.alias("parts"),
            model.price(col("inputs")).alias("predicted"),
        )
        .groupBy(col(BOROUGH).alias("borough"))
        .agg(
            count("*").alias("n_listings"),
            avg(aggregate("parts", lit(0.0), lambda acc, x: acc + x)).alias(
                "mean_effect"
            ),
            avg("predicted").alias("mean_predicted"),
        )
    )
