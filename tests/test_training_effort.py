"""Tests that per-row training cost on wide synthetic tables is bounded and that optimizations preserve results."""

from contextlib import contextmanager
from unittest.mock import Mock, patch

import numpy as np
import pytest

from nightrate.models import tree_math

N_ROWS = 120_003


@contextmanager
def additions_per_row(at_most):
    with patch.object(np, "add", Mock(wraps=np.add)) as mock_add:
        yield
    assert (
        0
        < sum(len(call.args[1]) for call in mock_add.at.call_args_list)
        <= at_most * N_ROWS
    )


def uniform_draws(block, tree_index, params):
    salt = (
        np.random.default_rng([params.seed, tree_index]).integers(
            2**64, dtype=np.uint64
        )
        | 1
    )
    return block.draw * salt * 2.0**-64


def leaf_indices(tree, block):
    return (np.cumsum(tree["input_no"] < 0) - 1)[
        tree_math.find_leaf_nodes(tree, block.bins)
    ]


@pytest.mark.parametrize(
    "n_splits", [[], [0], [3, 0, 63], [255], [256], [1023, 40]], ids=str
)
def test_rank_based_scoring_matches_naive_tree_traversal(n_splits):
    rng, trees = np.random.default_rng(5), []
    for n in n_splits:
        trees.append(tree := np.zeros(2 * n + 1, tree_math.NODE_DTYPE))
        tree["input_no"], tree["leaf_value"] = [1] * n + [-1] * (n + 1), rng.normal(
            size=len(tree)
        )
        tree["left_child"][:n], tree["right_child"][:n] = (
            np.arange(1, len(tree)).reshape(-1, 2).T
        )
        tree["threshold"][:n] = rng.normal(size=n)
    values = np.concatenate(
        [
            [np.nan, np.inf, -np.inf],
            rng.normal(size=200),
            *(tree["threshold"] for tree in trees),
        ]
    )

    def find_leaf_value(tree, value):
        node = tree[0]
        while node["input_no"] >= 0:
            node = tree[
                node["right_child" if value > node["threshold"] else "left_child"]
            ]
        return node["leaf_value"]

    batches = np.split(np.stack([-values, values]), [0, 100], axis=1)
    expected = [sum(find_leaf_value(tree, value) for tree in trees) for value in values]
    np.testing.assert_array_equal(
        np.concatenate(list(tree_math.iter_leaf_sums(trees, batches))), expected
    )
