"""Jobs that apply a saved model. `model_path` is a directory of model tables or the train job's output directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nightrate.models.base import PriceModel
from nightrate.models.importance import TOP_FEATURES, feature_importance
from nightrate.models.store import load_model
from nightrate.models.trees import TreeEnsemble
from nightrate.operators.metrics import parity_table
from nightrate.operators.sampling import sample_rows
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.parallel import ensure_parallelism
from nightrate.plans.staging import stage_table
from nightrate.preparation.cleaning import with_id
from nightrate.preparation.features import with_clipped_price
from nightrate.preparation.jobs import load_listings
from nightrate.scoring.diagnostics import held_out, overall_errors, residual_curve
from nightrate.scoring.explanations import (
    SWARM_SAMPLE_SIZE,
    contribution_rows,
    feature_effects,
    with_contributions,
)
from nightrate.scoring.pricing import (
    FORM_FIELDS,
    predict_listing_prices,
    with_request_predictions,
)
from nightrate.session import wide_projections
from nightrate.sources import schemas
from nightrate.sources.publishing import publish
from nightrate.sources.tables import (
    read_with_schema,
    read_listings,
    write_table,
    write_tables,
)


def evaluate(
    spark: SparkSession, model_path: str, data_path: str, output_dir: str
) -> DataFrame:
    """Evaluate a saved model on raw or engineered listings and compute feature contributions for every test row.

    Publishes `metrics` (which is returned), `contributions`, `contribution_sample` (for the swarm plot),
    `mean_abs_contributions`, `residual_density`, `parity` and `importance`.
    Fails without publishing anything if the table is missing a model input.
    """
    model = load_model(spark, model_path)
    listings_df = load_listings(spark, data_path)
    test_df = model.inputs.add_to(held_out(with_clipped_price(listings_df)))
    test_df = ensure_parallelism(
        test_df.select("id", col("price").alias("actual"), "inputs"), "id"
    )
    explained = with_contributions(test_df, model).withColumn(
        "predicted", model.price(col("inputs"))
    )
    explained = stage_table(explained, "explained")
    table_builders = {
        "metrics": partial(overall_errors, explained),
        "contributions": partial(contribution_rows, explained, model),
        "contribution_sample": partial(
            contribution_rows, sample_rows(explained, "id", SWARM_SAMPLE_SIZE), model
        ),
        "mean_abs_contributions": partial(feature_effects, explained, model),
        "residual_density": partial(residual_curve, explained),
        "parity": partial(parity_table, explained.select("id", "actual", "predicted")),
        "importance": partial(_compute_importance, explained, model),
    }
    with publish(spark, output_dir) as version_dir:
        return write_tables(spark, version_dir, table_builders)["metrics"]


def score_file(
    spark: SparkSession, model_path: str, data_path: str, output_dir: str
) -> DataFrame:
    """Score every listing, including those without a price, and publish the result as `scores`."""
    scores_df = predict_listing_prices(
        with_id(read_listings(spark, data_path)), load_model(spark, model_path)
    )
    with wide_projections(spark), publish(spark, output_dir) as version_dir:
        return write_table(scores_df, f"{version_dir}/scores")


def answer_requests(
    spark: SparkSession,
    model_path: str,
    requests_path: str,
    output_dir: str,
    typical: bool = False,
) -> DataFrame:
    """Deduplicate and score prediction form requests, and publish the result as `answers`.

    Invalid requests get `accepted` set to false and do not fail the job.
    """
    model = load_model(spark, model_path)
    requests_df = (
        read_with_schema(spark, requests_path, schemas.PRICE_REQUESTS_SCHEMA)
        .drop("requested_at")
        .distinct()
    )
    responses_df = with_request_predictions(requests_df, model, typical).select(
        "request_id", "accepted", "predicted_price"
    )
    with publish(spark, output_dir) as version_dir:
        return write_table(responses_df, f"{version_dir}/answers")


def quote(
    spark: SparkSession, model_path: str, typical: bool = False, **fields: float | str
) -> DataFrame:
    """Score a single prediction form request. Omitted fields use the form's defaults."""
    schema = {
        name: schemas.PRICE_REQUESTS_SCHEMA[name]
        for name in (*FORM_FIELDS, "room_type", *fields)
    }
    request_df = create_small_dataframe(
        spark, [[fields.get(name) for name in schema]], schemas.to_ddl(schema)
    )
    return with_request_predictions(request_df, load_model(spark, model_path), typical)


def _compute_importance(explained: DataFrame, model: PriceModel) -> DataFrame:
    """Return the top features by gain for tree ensembles, or by mean absolute contribution for other models."""
    if isinstance(model, TreeEnsemble):
        return feature_importance(
            model.table(explained.sparkSession),
            model.inputs.table(explained.sparkSession),
        )
    return feature_effects(explained, model).filter(col("rank_no") <= TOP_FEATURES)
