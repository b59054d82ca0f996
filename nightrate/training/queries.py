"""Queries that train models on a data folder. The label is always the clipped price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrate.errors import InputError
from nightrate.functions.hashing import TEST_SHARE, split_name
from nightrate.models.inputs import ModelInputs
from nightrate.models.store import load_model, save_model
from nightrate.plans.staging import new_scratch_path
from nightrate.preparation.features import with_clipped_price
from nightrate.preparation.jobs import fit_model_table, build_model_table
from nightrate.scoring.jobs import score_file
from nightrate.sources.data_folder import DataFolder
from nightrate.training import experiments
