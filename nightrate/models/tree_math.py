"""Vectorized batch predictions and Shapley values for regression trees. This code runs on executors.

A tree is an array of `NODE_DTYPE` records with the root at index 0; `input_no` is -1 for leaves.
A batch is a matrix of shape (n_inputs, n_rows), with one column per sample (listing).
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

Tree = np.ndarray
# A node, the cover fraction per feature on the path to it, and each sample's bitmask of features that go off the path.
Path = tuple[int, dict[int, float], np.ndarray]

NODE_DTYPE = np.dtype(
    [
        ("input_no", "i4"),
        ("threshold", "f8"),
        ("left_child", "i4"),
        ("right_child", "i4"),
        ("gain", "f8"),
        ("cover", "i8"),
        ("leaf_value", "f8"),
    ]
)

# Up to this tree size, node indices fit in one byte.
MAX_NODES_FOR_FULL_EVALUATION = 255
# Leaves with at most this many distinct features on their path use a lookup table of all off-path bitmasks.
MAX_TABULATED_INPUTS = 10
# A subtree is explained as a unit if its split count and the bit width of its decision keys are within these limits.
MAX_SUBTREE_SPLITS = 7
MAX_DECISION_BITS = 16
# Gauss-Legendre rules for the integral over [0, 1], keyed by the number of path features for which they are exact.
_QUADRATURES = {n: np.polynomial.legendre.leggauss((n + 1) // 2) for n in range(1, 64)}


def to_matrix(inputs: pa.Array, n_inputs: int) -> np.ndarray:
    return np.ascontiguousarray(
        inputs.flatten().to_numpy().reshape(len(inputs), n_inputs).T
    )


def coalesce_batches(batches: Iterable[pa.Array], min_bytes: int) -> Iterator[pa.Array]:
    """Concatenate consecutive batches until they reach `min_bytes`, to amortize per-node overhead."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.concat_arrays(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def sum_leaf_values(trees: Sequence[Tree], batch: np.ndarray) -> np.ndarray:
    """Sum each sample's leaf values across all trees."""
    total = np.zeros(batch.shape[1])
    for tree in trees:
        total += tree["leaf_value"].take(find_leaf_nodes(tree, batch))
    return total


def iter_leaf_sums(
    trees: Sequence[Tree], batches: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield `sum_leaf_values` for each batch.

    Every tree scans the whole batch, so each value is first replaced by its rank among its feature's thresholds.
    Ranks give the same split decisions and usually fit in one byte, which keeps the batch in the CPU cache.
    """
    thresholds_by_feature, rank_dtype, encoded_trees = _rank_encode_thresholds(trees)
    for batch in batches:
        ranks = np.zeros(batch.shape, rank_dtype)
        for input_no, thresholds in thresholds_by_feature.items():
            ranks[input_no] = thresholds.searchsorted(batch[input_no]) * ~np.isnan(
                batch[input_no]
            )
        yield sum_leaf_values(encoded_trees, ranks)


def _rank_encode_thresholds(
    trees: Sequence[Tree],
) -> tuple[dict[int, np.ndarray], np.dtype, list[Tree]]:
    """Return the distinct thresholds per feature, the rank dtype, and the trees with thresholds replaced by ranks."""
    nodes = np.concatenate([np.empty(0, NODE_DTYPE), *trees])
    thresholds_by_feature = {}
    split_features = nodes["input_no"].copy()
    ranks = np.zeros(len(nodes), int)
    for input_no in np.unique(split_features[split_features >= 0]).tolist():
        splits = np.flatnonzero(split_features == input_no)
        thresholds_by_feature[input_no], ranks[splits] = np.unique(
            nodes["threshold"][splits], return_inverse=True
        )
    nodes["threshold"], rank_dtype = ranks, np.min_scalar_type(ranks.max(initial=0) + 1)
    nodes = nodes.astype(
        [
            (name, rank_dtype if name == "threshold" else dtype)
            for name, dtype in NODE_DTYPE.descr
        ]
    )
    return (
        thresholds_by_feature,
        rank_dtype,
        np.split(nodes, np.cumsum(list(map(len, trees)), dtype=int))[:-1],
    )


def find_leaf_nodes(tree: Tree, batch: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each sample reaches."""
    return (
        _traverse_by_node(tree, batch)
        if 1 < len(tree) <= MAX_NODES_FOR_FULL_EVALUATION
        else _traverse_by_level(tree, batch)
    )


def _traverse_by_node(tree: Tree, batch: np.ndarray) -> np.ndarray:
    """Evaluate every split for every sample, selecting leaves with branchless bitwise operations that vectorize."""
    input_no, threshold, left, right = get_split_fields(tree)

    def evaluate_subtree(node: int) -> np.ndarray:
        if input_no[node] < 0:
            return np.uint8(node)
        left_leaf = evaluate_subtree(left[node])
        right_leaf = evaluate_subtree(right[node])
        return (batch[input_no[node]] > threshold[node]).view(np.uint8) * (
            left_leaf ^ right_leaf
        ) ^ left_leaf

    return evaluate_subtree(0).astype(np.intp)


def _traverse_by_level(tree: Tree, batch: np.ndarray) -> np.ndarray:
    """Advance all samples one tree level at a time. Leaves point to themselves."""
    n_rows = batch.shape[1]
    is_leaf = tree["input_no"] < 0
    children = np.where(
        is_leaf, np.arange(len(tree)), [tree["left_child"], tree["right_child"]]
    )
    # Each node has two slots in these lookup arrays: the first for going left, the second for going right.
    next_slot = 2 * children.T.ravel()
    threshold = tree["threshold"].repeat(2)
    feature_offsets = (np.where(is_leaf, 0, tree["input_no"]) * np.intp(n_rows)).repeat(
        2
    )
    row_indices = np.arange(n_rows)
    slot = np.zeros(n_rows, np.intp)
    level = np.zeros(1, np.intp)
    while len(level := children[:, level[~is_leaf[level]]].ravel()):
        # All indices are in range; "wrap" is just the cheapest bounds-checking mode.
        flat_indices = feature_offsets.take(slot, mode="wrap")
        flat_indices += row_indices
        slot += batch.take(flat_indices, mode="wrap") > threshold.take(
            slot, mode="wrap"
        )
        slot = next_slot.take(slot, mode="wrap")
    return slot >> 1


def assign_leaf_indices(
    tree: Tree, get_split_mask: Callable[[int, float], np.ndarray], n_rows: int
) -> tuple[np.ndarray, list[int]]:
    """Return each row's leaf index and the node for each leaf index. Branches with no rows are skipped.

    Row sets are packed bitmasks, and `get_split_mask` returns the mask of rows where a feature exceeds a threshold.
    All rows start with index 0. When a split separates them, those going right get the next unused index by XOR on
    the index's bit planes.
    """
    input_no, threshold, left, right = get_split_fields(tree)
    nodes = [0]
    bit_planes = []
    stack = [(0, np.full((n_rows + 7) // 8, 255, np.uint8))]
    while stack:
        leaf_index, row_mask = stack.pop()
        while input_no[node := nodes[leaf_index]] >= 0:
            right_mask = row_mask & get_split_mask(input_no[node], threshold[node])
            nodes[leaf_index] = left[node]
            if not right_mask.view(bool).any():
                continue
            row_mask ^= right_mask
            if not row_mask.view(bool).any():
                nodes[leaf_index], row_mask = right[node], right_mask
                continue
            if len(nodes) >> len(bit_planes):
                bit_planes.append(np.zeros_like(row_mask))
            for bit, plane in enumerate(bit_planes):
                if (leaf_index ^ len(nodes)) >> bit & 1:
                    plane ^= right_mask
            stack.append((len(nodes), right_mask))
            nodes.append(right[node])
    leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(nodes) - 1))
    for plane in reversed(bit_planes):
        leaf_indices += leaf_indices
        leaf_indices += np.unpackbits(plane, count=n_rows)
    return leaf_indices, nodes


def depth_first_positions(tree: Tree) -> np.ndarray:
    """Return each node's position in a preorder traversal, which keeps the leaves of any subtree together."""
    input_no, _, left, right = get_split_fields(tree)
    positions = np.zeros(len(tree), np.min_scalar_type(len(tree)))
    stack = [0]
    for position in range(len(tree)):
        node = stack.pop()
        positions[node] = position
        stack += [right[node], left[node]] if input_no[node] >= 0 else []
    return positions


def squared_errors(
    trees: Sequence[Tree], batch: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Return the residual sum of squares after each tree. Splits shared between trees are evaluated only once."""

    @cache
    def get_split_mask(input_no: int, threshold: float) -> np.ndarray:
        return np.packbits(batch[input_no] > threshold)

    errors = np.zeros(len(trees))
    residual = residual.copy()
    for tree_index, tree in enumerate(trees):
        leaf_indices, nodes = assign_leaf_indices(tree, get_split_mask, len(residual))
        residual -= tree["leaf_value"][nodes].take(leaf_indices)
        errors[tree_index] = residual @ residual
    return errors


def shapley_values(
    trees: Sequence[Tree],
    batch: np.ndarray,
    feature_indices: Sequence[int],
    get_path_table: Callable[[tuple], np.ndarray],
) -> np.ndarray:
    """Compute exact Shapley values for `feature_indices`. Splits on unknown features weight their children by cover.

    A leaf's contribution to each feature on its path depends only on which of those features send the sample off the
    path, so it is looked up by that bitmask. `get_path_table` is `path_table`, cached by the caller across batches.

    Samples that reach a small subtree with the same bitmask and make the same split decisions in it share a *decision
    key*. The subtree's leaves are evaluated for only one representative sample per key.
    """
    values = np.zeros((len(feature_indices), batch.shape[1]))
    values_by_feature = dict(zip(feature_indices, values, strict=True))
    for tree in trees:
        input_no, threshold, *_ = fields = [
            *get_split_fields(tree),
            tree["cover"].tolist(),
        ]
        subtrees, root = _find_small_subtrees(tree), (
            0,
            {},
            np.zeros(batch.shape[1], np.uint8),
        )
        for subtree, shares, off_path_masks in _iter_paths(
            fields, batch, root, subtrees
        ):
            split_features = {input_no[node] for node in subtrees[subtree]}
            if values_by_feature.keys().isdisjoint(split_features | shares.keys()):
                continue
            n_bits = len(shares) + len(subtrees[subtree])
            decision_keys = off_path_masks.astype(np.min_scalar_type(2**n_bits - 1))
            for node in subtrees[subtree]:
                decision_keys += decision_keys
                decision_keys += batch[input_no[node]] > threshold[node]
            unique_indices, inverse_indices = _factorize_keys(decision_keys, n_bits)
            inputs = {i: batch[i].take(unique_indices) for i in split_features}
            contributions = defaultdict(float)
            for leaf, path, patterns in _iter_paths(
                fields,
                inputs,
                (subtree, shares, off_path_masks.take(unique_indices)),
                {},
            ):
                if len(path) <= MAX_TABULATED_INPUTS:
                    table = get_path_table(tuple(path.values())).take(patterns, axis=1)
                else:
                    table = path_table(tuple(path.values()), patterns.astype(np.int64))
                for i, leaf_contributions in zip(
                    path, tree["leaf_value"][leaf] * table, strict=True
                ):
                    contributions[i] += leaf_contributions
            for i in contributions.keys() & values_by_feature.keys():
                values_by_feature[i] += contributions[i].take(inverse_indices)
    return values


def path_table(
    shares: tuple[float, ...], patterns: np.ndarray | None = None
) -> np.ndarray:
    """Compute the Shapley values of reaching a leaf, indexed by feature and pattern.

    Bit j of a pattern is set if feature j sends the sample off the path. `shares[j]` is the fraction of cover that the
    splits on feature j send along the path. A Shapley value is a feature's expected marginal contribution when every
    other feature is known with probability t, integrated over t from 0 to 1 (Owen, 1972).
    """
    n = len(shares)
    patterns = np.arange(1 << n) if patterns is None else patterns
    points, weights = _QUADRATURES[n]
    prior = np.array(shares)[:, None]
    marginal_effect = 1 - (patterns >> np.arange(n)[:, None] & 1) - prior
    probability = prior[..., None] + marginal_effect[..., None] * (points + 1) / 2
    return marginal_effect * (probability.prod(axis=0) / probability * weights / 2).sum(
        axis=-1
    )


def _find_small_subtrees(tree: Tree) -> dict[int, list[int]]:
    """Map the root of each subtree with at most `MAX_SUBTREE_SPLITS` splits to that subtree's split nodes."""
    input_no, _, left, right = get_split_fields(tree)
    bfs_order, subtrees = [0], {}
    for node in bfs_order:
        bfs_order += [left[node], right[node]] if input_no[node] >= 0 else []
    for node in reversed(bfs_order):
        if input_no[node] < 0:
            subtrees[node] = []
        elif left[node] in subtrees and right[node] in subtrees:
            splits = [node, *subtrees[left[node]], *subtrees[right[node]]]
            if len(splits) <= MAX_SUBTREE_SPLITS:
                subtrees[node] = splits
    return subtrees


def _factorize_keys(keys: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, and the inverse indices as in `np.unique`."""
    if n_bits > MAX_DECISION_BITS:
        return np.unique(keys, return_index=True, return_inverse=True)[1:]
    keys = keys.astype(np.intp)
    lookup = np.full(2**n_bits, -1)
    lookup[keys] = np.arange(len(keys))
    unique_keys = np.flatnonzero(lookup >= 0)
    unique_indices, lookup[unique_keys] = lookup[unique_keys], np.arange(
        len(unique_keys)
    )
    return unique_indices, lookup.take(keys)


def _iter_paths(
    fields: Sequence[list],
    batch: np.ndarray | Mapping[int, np.ndarray],
    start: Path,
    subtrees: Mapping[int, list[int]],
) -> Iterator[Path]:
    """Yield paths from `start` to each leaf, stopping early at `subtrees` whose keys fit in `MAX_DECISION_BITS`."""
    input_no, threshold, left, right, cover = fields
    stack = [start]
    while stack:
        node, shares, off_path_masks = stack.pop()
        split_feature = input_no[node]
        if split_feature < 0 or (
            node in subtrees and len(shares) + len(subtrees[node]) <= MAX_DECISION_BITS
        ):
            yield node, shares, off_path_masks
            continue
        shares.setdefault(split_feature, 1.0)
        bit = 1 << list(shares).index(split_feature)
        off_left_bits = (batch[split_feature] > threshold[node]).view(
            np.uint8
        ) * np.min_scalar_type(bit).type(bit)
        for child, off_path_bits in (
            (left[node], off_left_bits),
            (right[node], off_left_bits ^ bit),
        ):
            share = shares[split_feature] * cover[child] / cover[node]
            stack.append(
                (child, shares | {split_feature: share}, off_path_masks | off_path_bits)
            )


def get_split_fields(tree: Tree) -> list[list]:
    return [
        tree[field].tolist()
        for field in ("input_no", "threshold", "left_child", "right_child")
    ]
