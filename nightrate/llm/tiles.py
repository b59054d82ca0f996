"""Per-tile kernels for the Jaccard join. A *tile* is two size-bounded blocks of entries that share a prefix bundle.

Pairs are materialized only as cells of a tile's matrices. Each tile emits at most one row per entry.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from nightrate.llm.components import connected_components_in_memory

_MATRIX_COLUMNS = 2048

Columns = dict[str, np.ndarray | pa.Array]


def map_tiles(
    batches: Iterator[pa.RecordBatch],
    kernel: Callable[..., Columns],
    threshold: Fraction,
) -> Iterator[pa.RecordBatch]:
    """Apply `kernel` to every tile. If the `right` block is null, the `left` block is self-joined."""
    for batch in batches:
        results = []
        for bundle, left, right in zip(
            batch["bundle"].to_pylist(), batch["left"], batch["right"], strict=True
        ):
            block = left.values
            results.append(
                pa.record_batch(
                    kernel(
                        bundle,
                        block,
                        right.values if right.is_valid else block,
                        threshold,
                    )
                )
            )
        yield from pa.Table.from_batches(results).combine_chunks().to_batches()


def filter_groups(
    bundle: int, left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> Columns:
    """Return the groups with a candidate match in this tile. A group with several members can match itself.

    Groups in the same family are already connected, so those pairs are excluded.
    """
    candidates = _find_candidate_pairs(left, right, threshold)
    left_family = left.field("family")
    right_family = right.field("family")
    family_idx = np.ix_(
        *(
            family.is_valid().to_numpy(zero_copy_only=False)
            for family in (left_family, right_family)
        )
    )
    candidates[family_idx] &= np.not_equal.outer(
        left_family.drop_null().to_numpy(), right_family.drop_null().to_numpy()
    )
    if left is right:
        candidates[np.diag_indices(len(left))] &= _field_to_numpy(left, "n_members") > 1
    sides = (left.filter(candidates.any(axis=1)), right.filter(candidates.any(axis=0)))
    candidate_groups = sides[0] if left is right else pa.concat_arrays(sides)
    fields = {
        name: candidate_groups.field(name)
        for name in ("group", "family", "reach", "recent", "load")
    }
    return {"bundle": np.full(len(candidate_groups), bundle), **fields}


def verify_members(
    bundle: int, left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> Columns:
    """Return each matched member's component root (smallest member) and matching document count within this tile.

    A pair is counted only in the tile of its first shared bundle, so no edge is counted twice.
    """
    candidates = _find_candidate_pairs(left, right, threshold)
    rows, columns = np.nonzero(np.triu(candidates, 1) if left is right else candidates)
    sizes = (
        _field_to_numpy(left, "size")[rows] + _field_to_numpy(right, "size")[columns]
    )
    is_earlier = left.field("bundles").flatten().to_numpy() < bundle
    # Give earlier bundles a negative weight large enough that sharing even one rejects the pair.
    weights = np.where(
        is_earlier, -sizes.max(initial=0), left.field("weights").flatten().to_numpy()
    )
    overlaps = _weighted_overlap(
        left.field("bundles"), right.field("bundles"), weights
    )[rows, columns].astype(np.int64)
    is_match = _meets_jaccard_threshold(overlaps, sizes, threshold)
    rows, columns = rows[is_match], columns[is_match]
    endpoints = (
        _field_to_numpy(left, "node")[rows],
        _field_to_numpy(right, "node")[columns],
    )
    nodes, roots = connected_components_in_memory(*endpoints)
    n_linked = np.zeros(len(nodes), np.int64)
    np.add.at(
        n_linked,
        np.searchsorted(nodes, endpoints[0]),
        _field_to_numpy(right, "n_docs")[columns],
    )
    np.add.at(
        n_linked,
        np.searchsorted(nodes, endpoints[1]),
        _field_to_numpy(left, "n_docs")[rows],
    )
    return {"node": nodes, "root": roots, "n_linked": n_linked}


def connect_members(
    _bundle: int, left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> Columns:
    """Map each matched member `a` to the smallest member `b` of its connected component within this tile.

    Pairs are included even if they also share an earlier bundle.
    """
    weights = left.field("weights").flatten().to_numpy()
    overlaps = _weighted_overlap(
        left.field("bundles"), right.field("bundles"), weights
    ).astype(np.int64)
    sizes = np.add.outer(_field_to_numpy(left, "size"), _field_to_numpy(right, "size"))
    src = _field_to_numpy(left, "node")
    dst = _field_to_numpy(right, "node")
    rows, columns = np.nonzero(
        _meets_jaccard_threshold(overlaps, sizes, threshold)
        & np.not_equal.outer(src, dst)
    )
    nodes, roots = connected_components_in_memory(src[rows], dst[columns])
    return {"a": nodes, "b": roots}


def _meets_jaccard_threshold(
    overlaps: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlaps * threshold.denominator
        >= (summed_sizes - overlaps) * threshold.numerator
    )


def _field_to_numpy(entries: pa.StructArray, name: str) -> np.ndarray:
    return entries.field(name).to_numpy()


def _find_candidate_pairs(
    left: pa.StructArray, right: pa.StructArray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs that could meet the threshold, assuming this is their first shared bundle.

    The smaller `reach` is then an upper bound on the overlap, which combines the length and positional filters.
    Pairs that share a `recent` bundle are handled by an earlier tile.
    """
    max_overlap = np.minimum.outer(
        _field_to_numpy(left, "reach"), _field_to_numpy(right, "reach")
    )
    sizes = np.add.outer(_field_to_numpy(left, "size"), _field_to_numpy(right, "size"))
    can_meet_threshold = (
        max_overlap * (threshold.denominator + threshold.numerator)
        >= sizes * threshold.numerator
    )
    return can_meet_threshold & (
        _weighted_overlap(left.field("recent"), right.field("recent"), 1) == 0
    )


def _weighted_overlap(
    left: pa.ListArray, right: pa.ListArray, left_weights: np.ndarray | int
) -> np.ndarray:
    """Compute the total weight of the shared keys for every pair of lists, as a product of incidence matrices."""
    common_keys = np.intersect1d(left.flatten().to_numpy(), right.flatten().to_numpy())
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_keys), _MATRIX_COLUMNS):
        keys = common_keys[start : start + _MATRIX_COLUMNS]
        overlaps += (
            _incidence_matrix(left, keys, left_weights)
            @ _incidence_matrix(right, keys, 1).T
        )
    return overlaps


def _incidence_matrix(
    lists: pa.ListArray, keys: np.ndarray, weights: np.ndarray | int
) -> np.ndarray:
    values = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    columns = np.searchsorted(keys[:-1], values)
    found = keys[columns] == values
    matrix = np.zeros((len(lists), len(keys)))
    matrix[rows[found], columns[found]] = np.broadcast_to(weights, len(values))[found]
    return matrix
