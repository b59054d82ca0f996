"""Distributed connected components using randomised graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack, struct

from nightrate.functions.hashing import seeded_hash
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import checkpoint, checkpoint_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between ids `a` and `b`, return each connected `node` and its `component` (smallest reachable id)."""
    labels = checkpoint(_label_components(edges.filter(col("a") != col("b")), level=0))
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return lookup_join(labels, component_ids, ["label"]).select("node", "component")


def connected_components_in_memory(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _label_components(edges: DataFrame, level: int) -> DataFrame:
    """Assign each `node` a `label` shared by all nodes in its component.

    Each level orders the nodes by a freshly seeded hash and contracts each into the minimum of itself and its
    neighbours. This removes a constant fraction of the nodes regardless of topology, so there are O(log n) levels.
    The remaining graph is solved in memory only once its measured size fits in a single task.
    """
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    node_key, neighbour_key = (
        struct(seeded_hash(col(endpoint), level), col(endpoint).alias("id"))
        for endpoint in ("node", "other")
    )
    labels = checkpoint_and_measure(
        symmetric_edges.groupBy("node").agg(
            F.min(least(node_key, neighbour_key))["id"].alias("label")
        )
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(edges.withColumnRenamed(endpoint, "node"), labels, ["node"])
        edges = edges.drop("node").withColumnRenamed("label", endpoint)
    non_loop_edges = edges.filter(col("a") != col("b"))
    contracted_edges = checkpoint_and_measure(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    if not contracted_edges.n_rows:
        return labels.frame
    if contracted_edges.fits_one_task:
        parent_labels = contracted_edges.frame.coalesce(1).mapInArrow(
            _label_in_memory, "node bigint, label bigint"
        )
    else:
        parent_labels = _label_components(contracted_edges.frame, level + 1)
    joined_df = lookup_join(
        labels.frame, parent_labels.toDF("label", "upper_label"), ["label"], "left"
    )
    return joined_df.select("node", coalesce("upper_label", "label").alias("label"))


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = pa.Table.from_batches(batches)
    yield pa.record_batch(
        list(
            connected_components_in_memory(edges["a"].to_numpy(), edges["b"].to_numpy())
        ),
        ["node", "label"],
    )
