"""Linear price model, implemented with native Spark column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array, lit, zip_with

from nightrate.models.base import SETTINGS_FILE, PriceModel
from nightrate.models.inputs import ModelInputs
from nightrate.plans.limits import create_small_dataframe
from nightrate.sources import files

TERMS_SCHEMA = "term string, coefficient double, train_median double"


@dataclass(frozen=True)
class LinearModel(PriceModel):
    """A fitted linear model. `means` holds the training means of the imputed inputs, the baseline for contributions."""

    inputs: ModelInputs
    intercept: float
    coefficients: Sequence[float]
    means: Sequence[float]

    def price(self, imputed_inputs: Column) -> Column:
        coefficients = lit(np.array(self.coefficients, float))
        terms = zip_with(
            imputed_inputs, coefficients, lambda value, coefficient: value * coefficient
        )
        return aggregate(
            terms, lit(float(self.intercept)), lambda acc, term: acc + term
        )

    def contributions(self, imputed_inputs: Column, features: Sequence[str]) -> Column:
        feature_indices = map(self.inputs.names.index, features)
        return array(
            [
                self.coefficients[i] * (imputed_inputs[i] - self.means[i])
                for i in feature_indices
            ]
        )

    @property
    def base_price(self) -> float:
        return self.intercept + math.fsum(
            coef * mean
            for coef, mean in zip(self.coefficients, self.means, strict=True)
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient and fill value, plus a row for the intercept."""
        feature_rows = zip(
            self.inputs.names, self.coefficients, self.inputs.fill_values, strict=True
        )
        return create_small_dataframe(
            spark, [*feature_rows, ("intercept", self.intercept, None)], TERMS_SCHEMA
        )

    def write(self, spark: SparkSession, model_dir: str) -> None:
        self.inputs.save(spark, model_dir)
        settings = {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "means": self.means,
        }
        files.write_json(
            spark, f"{model_dir}/{SETTINGS_FILE}", {"kind": "linear", **settings}
        )
