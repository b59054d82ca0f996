"""Assemble a model's feature vector from DataFrame columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, expr, lit, size

from nightrate.errors import MissingColumnsError, ModelNotFoundError
from nightrate.functions.columns import column, quote_identifier
from nightrate.functions.numeric import to_double, indicator
from nightrate.plans.limits import MAX_COLUMNS, collect_at_most, create_small_dataframe
from nightrate.preparation.cleaning import with_bathrooms, with_review_recency
from nightrate.preparation.encoding import (
    CATEGORICAL_COLUMNS,
    Indicator,
    get_indicators,
)
from nightrate.preparation.features import FeatureStatistics
from nightrate.sources import files, schemas
from nightrate.sources.tables import is_engineered, read_with_schema

INPUTS_TABLE = "model_inputs.parquet"
INDICATORS_FILE = "indicators.json"


def with_inputs(
    df: DataFrame,
    names: Sequence[str],
    defaults: Mapping[str, float] | None = None,
    statistics: FeatureStatistics | None = None,
    indicators: Mapping[str, Indicator] | None = None,
) -> DataFrame:
    """Add an `inputs` column holding the named features as an array of doubles, preserving nulls.

    Each feature is read from the column of the same name. If there is none, it is derived from raw columns (bathrooms,
    review recency, one of the `indicators`) or taken from `defaults`. Unresolved features raise `MissingColumnsError`.
    If `statistics` is given, features of raw data are also imputed, clipped and bucketed, without changing the
    original columns.
    """
    df, feature_exprs = with_bathrooms(df), {}
    original_columns = set(df.columns)
    if statistics and not is_engineered(df):
        df = with_review_recency(statistics.with_property_major(df), statistics.as_of)
        feature_exprs = statistics.numbers(df)
    elif "days_since_review" not in df.columns:
        df = with_review_recency(df)
    dtypes = dict(df.dtypes)
    existing_indicators = get_indicators(df)
    for name, spec in (indicators or {}).items():
        # If the table was encoded with different category levels, the same column name may refer to another level.
        if spec.variable in dtypes and (
            name not in dtypes or existing_indicators.get(name, spec) != spec
        ):
            feature_exprs[name] = indicator(
                col(spec.variable).cast("string"), spec.level
            )
    feature_exprs |= {
        name: _resolve_feature(name, dtypes, defaults or {})
        for name in names
        if name not in feature_exprs
    }
    if missing := [name for name in names if feature_exprs[name] is None]:
        raise MissingColumnsError(
            f"the model needs inputs that the table lacks: {', '.join(missing)}"
        )
    inputs = array([feature_exprs[name] for name in names]).cast("array<double>")
    return df.withColumn("inputs", inputs).drop(*dtypes.keys() - original_columns)


@dataclass(frozen=True)
class ModelInputs:
    """A model's feature names in training order, and the fill value used to impute nulls in each.

    A model trained on engineered listings also stores their `statistics` and the definitions of its one-hot
    `indicators`, so that it can score raw listings too.
    """

    names: tuple[str, ...]
    fill_values: tuple[float, ...]
    statistics: FeatureStatistics | None = None
    indicators: Mapping[str, Indicator] = field(default_factory=dict)

    @property
    def typical(self) -> dict[str, float]:
        """Fill values keyed by feature name."""
        return dict(zip(self.names, self.fill_values, strict=True))

    def add_to(
        self, df: DataFrame, defaults: Mapping[str, float] | None = None
    ) -> DataFrame:
        """Add the `inputs` column (before imputation), using `defaults` for absent features."""
        return with_inputs(df, self.names, defaults, self.statistics, self.indicators)

    def filled(
        self, inputs_col: str = "inputs", indices: Sequence[int] | None = None
    ) -> Column:
        """Return the `inputs_col` array with nulls imputed, optionally restricted to the given `indices`."""
        selected_indices = range(len(self.names)) if indices is None else indices
        exprs = [
            f"coalesce(get({inputs_col}, {i}), {float(self.fill_values[i])!r}D)"
            for i in selected_indices
        ]
        return expr(f"array({', '.join(exprs)})")

    def n_set(self, inputs_col: str = "inputs") -> Column:
        """Count the indicators set to 1 in the `inputs_col` array."""
        exprs = [
            f"get({inputs_col}, {i})"
            for i, name in enumerate(self.names)
            if name in self.indicators
        ]
        return size(
            array_remove(expr(f"array({', '.join(exprs)})").cast("array<double>"), 0.0)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.names, range(len(self.names)), self.fill_values, strict=True)
        return create_small_dataframe(
            spark, rows, schemas.to_ddl(schemas.MODEL_INPUTS_SCHEMA)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.table(spark).coalesce(1).write.parquet(f"{model_dir}/{INPUTS_TABLE}")
        files.write_json(spark, f"{model_dir}/{INDICATORS_FILE}", self.indicators)
        if self.statistics:
            self.statistics.save(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ModelInputs":
        path = f"{model_dir}/{INPUTS_TABLE}"
        if not files.exists(spark, path):
            raise ModelNotFoundError(
                f"there is no saved model in {model_dir}; run the train job first"
            )
        rows = collect_at_most(
            read_with_schema(spark, path, schemas.MODEL_INPUTS_SCHEMA),
            MAX_COLUMNS,
            "model inputs",
        )
        rows.sort(key=lambda row: row.input_no)
        names = tuple(row.feature for row in rows)
        fill_values = tuple(row.fill_value for row in rows)
        return cls(
            names,
            fill_values,
            FeatureStatistics.load(spark, model_dir),
            _load_indicators(spark, model_dir, names),
        )


def _load_indicators(
    spark: SparkSession, model_dir: str, names: Sequence[str]
) -> dict[str, Indicator]:
    """Load the indicator definitions saved with the model.

    Model tables exported by other tools have none, so definitions are inferred from `<variable>_<level>` names.
    """
    path = f"{model_dir}/{INDICATORS_FILE}"
    if files.exists(spark, path):
        return {
            name: Indicator(*spec)
            for name, spec in files.read_json(spark, path).items()
        }
    return {
        name: Indicator(variable, name.removeprefix(f"{variable}_"))
        for name in names
        for variable in CATEGORICAL_COLUMNS
        if name.startswith(f"{variable}_")
    }


def _resolve_feature(
    name: str, dtypes: Mapping[str, str], defaults: Mapping[str, float]
) -> Column | str | None:
    if name in dtypes:
        return (
            quote_identifier(name) if dtypes[name] == "int" else to_double(column(name))
        )
    return lit(float(defaults[name])) if name in defaults else None
