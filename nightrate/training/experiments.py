"""Single-learner experiments: holdout predictions, cross-validation, training curves and model interpretation.

Results are empty when there is no training data.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, stddev_pop, try_divide

from nightrate.models.importance import feature_importance
from nightrate.models.linear import TERMS_SCHEMA
from nightrate.models.tree_math import coalesce_batches, squared_errors, to_matrix
from nightrate.operators.metrics import regression_metrics
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.parallel import run_concurrently
from nightrate.plans.staging import checkpoint
from nightrate.scoring.explanations import (
    CONTRIBUTIONS_SCHEMA,
    contribution_rows,
    with_contributions,
)
from nightrate.session import wide_projections
from nightrate.training.ensembles import BoostedTrees, Forest
from nightrate.training.examples import TEST_FOLD, Examples
from nightrate.training.learners import LINEAR, Learner

# Batch size for the training curve, large enough to amortise the per-node overhead over many rows.
CURVE_BATCH_BYTES = 48 * 2**20

_PREDICTION_SCHEMA = "id bigint, fold int, actual double, predicted double"
_CURVE_SCHEMA = (
    "round_no int, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
)
_IMPORTANCE_SCHEMA = "rank_no int, feature string, gain_share double, n_splits bigint"


def holdout_predictions(examples: Examples, learner: Learner) -> DataFrame:
    """Return the `actual` and `predicted` price for every test row."""
    training_set = examples.training_set()
    predictions_df = (
        examples.predictions(learner.fit(training_set))
        if training_set
        else _empty_result(examples, _PREDICTION_SCHEMA)
    )
    return predictions_df.drop("fold")


def out_of_fold_predictions(examples: Examples, learner: Learner) -> DataFrame:
    """Predict each training row using a model and imputation medians fitted on the other folds."""
    training_sets = examples.training_sets(examples.folds)
    models = run_concurrently(
        examples.rows.sparkSession,
        [partial(learner.fit, training_set) for training_set in training_sets.values()],
    )
    prediction_dfs = map(examples.predictions, models, training_sets)
    return reduce(
        DataFrame.unionByName,
        prediction_dfs,
        _empty_result(examples, _PREDICTION_SCHEMA),
    )


def with_fold_r2(predictions_df: DataFrame) -> DataFrame:
    """Add each fold's R-squared to its out-of-fold predictions."""
    with wide_projections(predictions_df.sparkSession):
        predictions_df = checkpoint(predictions_df)
    scores_df = regression_metrics(predictions_df, ["fold"]).select(
        "fold", col("r2").alias("fold_r2")
    )
    return lookup_join(predictions_df, scores_df, ["fold"])


def fold_scores(examples: Examples, learner: Learner) -> DataFrame:
    """Return each fold's row count and R-squared, with the mean and population standard deviation across folds."""
    fold_sizes = [(fold, examples.by_fold[fold].n_rows) for fold in examples.folds]
    scores_df = regression_metrics(
        out_of_fold_predictions(examples, learner), ["fold"]
    ).select("fold", "r2")
    global_window = Window.partitionBy()
    return (
        create_small_dataframe(
            examples.rows.sparkSession, fold_sizes, "fold int, n_rows bigint"
        )
        .join(scores_df, "fold", "left")
        .withColumns(
            {
                "cv_r2_mean": avg("r2").over(global_window),
                "cv_r2_std": stddev_pop("r2").over(global_window),
            }
        )
    )


def training_curve(examples: Examples, learner: BoostedTrees) -> DataFrame:
    """Fit a boosted model and compute its train and test RMSE after each round in one additional pass."""
    training_set = examples.training_set()
    if training_set is None:
        return _empty_result(examples, _CURVE_SCHEMA)
    model = learner.fit(training_set)
    broadcast_trees = model.broadcast
    n_inputs = len(model.inputs.names)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(broadcast_trees.value)))
        for batch in coalesce_batches(
            (batch.to_struct_array() for batch in batches), CURVE_BATCH_BYTES
        ):
            for is_test, errors in enumerate(totals):
                inputs, residual, _ = batch.filter(
                    batch.field("is_test").to_numpy() == is_test
                ).flatten()
                errors += squared_errors(
                    broadcast_trees.value,
                    to_matrix(inputs, n_inputs),
                    residual.to_numpy(),
                )
        yield pa.record_batch(
            {
                "n_trees": np.arange(len(broadcast_trees.value)) + 1,
                "train": totals[0],
                "test": totals[1],
            }
        )

    residuals_df = examples.rows.select(
        model.inputs.filled().alias("inputs"),
        (col("actual") - model.offset).alias("residual"),
        (col("fold") == TEST_FOLD).cast("bigint").alias("is_test"),
    )
    split_sizes = {
        "train": lit(examples.n_train).cast("bigint"),
        "test": lit(examples.n_test).cast("bigint"),
    }
    return (
        residuals_df.mapInArrow(
            sum_squared_errors, "n_trees bigint, train double, test double"
        )
        .groupBy(col("n_trees").cast("int").alias("round_no"))
        .agg(
            *[size.alias(f"n_{split}") for split, size in split_sizes.items()],
            *[
                sqrt(try_divide(F.sum(split), size)).alias(f"{split}_rmse")
                for split, size in split_sizes.items()
            ],
        )
    )


def fit_feature_importance(
    examples: Examples, learner: Forest | BoostedTrees
) -> DataFrame:
    """Fit a tree model and return its most important features."""
    spark = examples.rows.sparkSession
    training_set = examples.training_set()
    if training_set is None:
        return _empty_result(examples, _IMPORTANCE_SCHEMA)
    importance_df = feature_importance(
        learner.fit(training_set).table(spark),
        training_set.inputs.table(spark),
        ties="feature",
    )
    return importance_df.drop("total_gain", "split_rank_no")


def linear_terms(examples: Examples) -> DataFrame:
    """Fit the linear baseline and return its coefficients."""
    training_set = examples.training_set()
    if training_set is None:
        return _empty_result(examples, TERMS_SCHEMA)
    return LINEAR.fit(training_set).terms(examples.rows.sparkSession)


def linear_explanations(examples: Examples) -> DataFrame:
    """Decompose each test prediction of the linear baseline into a base price and per-feature contributions."""
    training_set = examples.training_set()
    if training_set is None:
        return _empty_result(examples, CONTRIBUTIONS_SCHEMA)
    model = LINEAR.fit(training_set)
    return contribution_rows(with_contributions(examples.fold(TEST_FOLD), model), model)


def _empty_result(examples: Examples, schema: str) -> DataFrame:
    return create_small_dataframe(examples.rows.sparkSession, [], schema)
