"""Evaluation metrics and residual diagnostics for a saved model on the test set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nightrate.functions.hashing import is_test_row
from nightrate.models.base import PriceModel
from nightrate.models.trees import PRICE_SCALE
from nightrate.operators.density import density_curve
from nightrate.operators.distribution import Distribution
from nightrate.operators.metrics import regression_metrics, residual
from nightrate.preparation.cleaning import BOROUGH
from nightrate.preparation.features import with_clipped_price

RESIDUAL_MARGIN_BANDWIDTHS = 3


def held_out(listings_df: DataFrame) -> DataFrame:
    """Return the test rows. The split depends only on `id`, so these match the rows excluded from training."""
    return listings_df.filter(is_test_row(col("id")))


def predict_held_out(listings_df: DataFrame, model: PriceModel) -> DataFrame:
    """Score the test listings that have a valid price, returning `actual` (the clipped price) and `predicted`."""
    return model.predict(held_out(with_clipped_price(listings_df))).withColumnRenamed(
        "price", "actual"
    )


def overall_errors(predictions: DataFrame, scale: float = PRICE_SCALE) -> DataFrame:
    """Return one row of test metrics, including MAE and RMSE divided by `scale`."""
    return regression_metrics(predictions).select(
        col("n_rows").alias("n_test"),
        "mae",
        "rmse",
        "r2",
        (col("mae") / scale).alias("mae_scaled"),
        (col("rmse") / scale).alias("rmse_scaled"),
    )


def segment_errors(predictions: DataFrame) -> DataFrame:
    """Compute test metrics per borough and room type."""
    metrics_df = regression_metrics(predictions, [BOROUGH, "room_type"])
    return metrics_df.withColumnsRenamed({BOROUGH: "borough", "n_rows": "n_test"})


def residual_curve(predictions: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of the residuals."""
    residuals = Distribution.of_distinct(predictions, residual())
    return density_curve(residuals, "residual", margin=RESIDUAL_MARGIN_BANDWIDTHS).drop(
        "bandwidth"
    )
