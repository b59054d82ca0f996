"""Save and load models. A saved model is a portable directory of Parquet and JSON files."""

from pyspark.sql import SparkSession

from nightrate.errors import ModelNotFoundError
from nightrate.models.base import SETTINGS_FILE, PriceModel
from nightrate.models.inputs import ModelInputs
from nightrate.models.linear import LinearModel
from nightrate.models.trees import TREES_TABLE, TreeEnsemble
from nightrate.sources import files, schemas
from nightrate.sources.publishing import current_version, publish
from nightrate.sources.tables import read_with_schema

# The train job saves its best model here, in a subdirectory named after the model.
BEST_MODEL_FOLDER = "best_model"


def save_model(spark: SparkSession, model: PriceModel, output_dir: str) -> None:
    """Publish a model to `output_dir`, replacing any previously saved model."""
    with publish(spark, output_dir) as model_dir:
        model.write(spark, model_dir)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    """Load a model from a directory of model tables, or from the output directory of `save_model` or the train job."""
    model_dir = current_version(spark, path) or path
    if best_model_names := files.list_names(spark, f"{model_dir}/{BEST_MODEL_FOLDER}"):
        model_dir = f"{model_dir}/{BEST_MODEL_FOLDER}/{best_model_names[0]}"
    inputs = ModelInputs.load(spark, model_dir)
    has_settings = files.exists(spark, f"{model_dir}/{SETTINGS_FILE}")
    settings = (
        files.read_json(spark, f"{model_dir}/{SETTINGS_FILE}")
        if has_settings
        else {"kind": "trees"}
    )
    if settings.pop("kind") == "linear":
        return LinearModel(inputs, **settings)
    if not files.exists(spark, f"{model_dir}/{TREES_TABLE}"):
        raise ModelNotFoundError(
            f"the model in {model_dir} has inputs but no trees; run the train job again"
        )
    trees_df = read_with_schema(
        spark, f"{model_dir}/{TREES_TABLE}", schemas.MODEL_TREES_SCHEMA
    )
    return TreeEnsemble.from_table(inputs, trees_df, **settings)
