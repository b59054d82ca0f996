"""Base interface for price models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from nightrate.models.inputs import ModelInputs

SETTINGS_FILE = "model.json"


class PriceModel(ABC):
    """A fitted model. Its column expressions take an array of imputed feature values, ordered as in `inputs`."""

    inputs: ModelInputs

    @abstractmethod
    def price(self, imputed_inputs: Column) -> Column:
        """Return the predicted price as a column expression."""

    @abstractmethod
    def contributions(self, imputed_inputs: Column, features: Sequence[str]) -> Column:
        """Return an array of exact Shapley values, in price units, with one entry for each of `features`."""

    @property
    @abstractmethod
    def base_price(self) -> float:
        """The baseline price with no features known. Adding all feature contributions gives the prediction."""

    @abstractmethod
    def write(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model, including its fill values and feature order, to a new directory."""

    def predict(
        self, df: DataFrame, defaults: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Add the `inputs` (before imputation) and `predicted` columns, using `defaults` for absent features."""
        return self.inputs.add_to(df, defaults).withColumn(
            "predicted", self.price(self.inputs.filled())
        )
