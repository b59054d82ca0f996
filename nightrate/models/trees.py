"""Regression tree ensembles, stored as a table with one row per tree.

Spark cannot score this format natively, so scoring uses an Arrow UDF over a broadcast copy of the trees. This is a
narrow transformation with no shuffle. Model size depends on the training hyperparameters, not the data volume, and is
checked against `MAX_NODES`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from nightrate.errors import InputError, TooLargeError
from nightrate.models import tree_math
from nightrate.models.base import SETTINGS_FILE, PriceModel
from nightrate.models.inputs import ModelInputs
from nightrate.models.tree_math import (
    NODE_DTYPE,
    Tree,
    iter_leaf_sums,
    coalesce_batches,
    path_table,
    shapley_values,
    to_list_array,
    to_matrix,
)
from nightrate.sources import files, schemas

TREES_TABLE = "model_trees.parquet"
# At 44 bytes per node, this keeps the broadcast under 90 MB.
MAX_NODES = 2_000_000
CACHED_PATH_TABLES = 4096
EXPLAINED_BATCH_BYTES = 24 * 2**20

# Default target scaling (the mean and spread of prices) for models saved without their own settings.
PRICE_OFFSET = 120.0
PRICE_SCALE = 85.0

# Serialize tree_math with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tree_math)


@dataclass(frozen=True, eq=False)
class TreeEnsemble(PriceModel):
    """A tree ensemble that predicts `offset + scale * output`, where `output` is the sum of leaf values across trees.

    Values less than or equal to a node's threshold go to the left child.
    """

    inputs: ModelInputs
    trees: Sequence[Tree]
    offset: float = PRICE_OFFSET
    scale: float = PRICE_SCALE

    def __post_init__(self) -> None:
        if sum(map(len, self.trees)) > MAX_NODES:
            raise TooLargeError(f"the model has more than {MAX_NODES:,} nodes")

    @classmethod
    def from_table(
        cls, inputs: ModelInputs, table: DataFrame, **scaling: float
    ) -> "TreeEnsemble":
        """Build an ensemble from a DataFrame matching `schemas.MODEL_TREES_SCHEMA`."""
        node_table = (
            table.selectExpr("tree_id", "posexplode(nodes) AS (node_no, node)")
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        node_table = node_table.sort_by(
            [("tree_id", "ascending"), ("node_no", "ascending")]
        ).flatten()
        input_no = pc.index_in(
            node_table["node.feature"], pa.array(inputs.names, pa.string())
        )
        if input_no.null_count > node_table["node.feature"].null_count:
            raise InputError(
                "the model's trees split on features that are not among its inputs"
            )
        nodes = np.empty(len(node_table), NODE_DTYPE)
        nodes["input_no"] = input_no.fill_null(-1)
        for name in NODE_DTYPE.names[1:]:
            nodes[name] = node_table[f"node.{name}"].fill_null(0)
        return cls(
            inputs,
            np.split(nodes, np.flatnonzero(node_table["node_no"].to_numpy() == 0))[1:],
            **scaling,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the trees as a DataFrame matching `schemas.MODEL_TREES_SCHEMA`."""
        nodes = np.concatenate([np.empty(0, NODE_DTYPE), *self.trees])
        is_leaf = nodes["input_no"] < 0
        null_masks = dict.fromkeys(NODE_DTYPE.names, is_leaf) | {
            "cover": None,
            "leaf_value": ~is_leaf,
        }
        input_no, *other_fields = (
            pa.array(nodes[name].copy(), mask=null_masks[name])
            for name in NODE_DTYPE.names
        )
        feature = pa.array(self.inputs.names, pa.string()).take(input_no)
        records = pa.StructArray.from_arrays(
            [feature, *other_fields], ["feature", *NODE_DTYPE.names[1:]]
        )
        nodes_by_tree = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, self.trees)]), records
        )
        tree_table = pa.table(
            {"tree_id": np.arange(len(nodes_by_tree)), "nodes": nodes_by_tree}
        )
        return spark.createDataFrame(
            tree_table, schemas.to_ddl(schemas.MODEL_TREES_SCHEMA)
        )

    def price(self, imputed_inputs: Column) -> Column:
        trees = self.broadcast
        n_inputs = len(self.inputs.names)

        @arrow_udf("double")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                pa.array,
                iter_leaf_sums(
                    trees.value, (to_matrix(batch, n_inputs) for batch in batches)
                ),
            )

        return self.offset + self.scale * predict_udf(imputed_inputs)

    def contributions(self, imputed_inputs: Column, features: Sequence[str]) -> Column:
        trees = self.broadcast
        n_inputs = len(self.inputs.names)
        scale = self.scale
        feature_indices = [self.inputs.names.index(name) for name in features]

        @arrow_udf("array<double>")
        def contributions_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            get_path_table = lru_cache(CACHED_PATH_TABLES)(path_table)
            for batch in coalesce_batches(batches, EXPLAINED_BATCH_BYTES):
                yield to_list_array(
                    scale
                    * shapley_values(
                        trees.value,
                        to_matrix(batch, n_inputs),
                        feature_indices,
                        get_path_table,
                    )
                )

        return contributions_udf(imputed_inputs)

    @property
    def base_price(self) -> float:
        leaves_by_tree = (tree[tree["input_no"] < 0] for tree in self.trees)
        means = (
            np.average(leaves["leaf_value"], weights=np.maximum(leaves["cover"], 1))
            for leaves in leaves_by_tree
        )
        return self.offset + self.scale * float(sum(means))

    def write(self, spark: SparkSession, model_dir: str) -> None:
        self.inputs.save(spark, model_dir)
        self.table(spark).write.parquet(f"{model_dir}/{TREES_TABLE}")
        settings = {"kind": "trees", "offset": self.offset, "scale": self.scale}
        files.write_json(spark, f"{model_dir}/{SETTINGS_FILE}", settings)

    @cached_property
    def broadcast(self) -> Broadcast:
        """The trees as a broadcast variable, for use on executors."""
        return SparkSession.active().sparkContext.broadcast(self.trees)
