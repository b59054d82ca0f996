"""Fingerprints for identifying the paragraphs that differ between two versions of a text.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). Each paragraph's digest is added
to one cell in each of three subtables. Subtracting two fingerprints cancels the common paragraphs. A digest can be
recovered from a pure cell (one that holds only that digest), and removing it from its other cells may make those pure
in turn. If this peeling process stalls, both sketches are rebuilt with twice as many cells.

A paragraph is a non-blank line stripped of leading and trailing ASCII whitespace; its digest is the 64-bit XXH3 of its
UTF-8 bytes. Paragraph order and duplicates are ignored. Null is treated as empty, and two empty texts are identical.
Rows are processed independently regardless of length, so duplicate rows get identical results and there is no shuffle.
"""

import base64
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from nightrate.llm.arrays import to_list_array, find_runs, splitmix64
from nightrate.llm.rows import text_of, with_struct_fields

N_HASHES = 3
SKETCH_CELLS = 24
DIFF_SCHEMA = "struct<removed: array<bigint>, added: array<bigint>, likeness: double, n_cells: int>"

# Each cell holds four sums modulo 2^32: the digest count, the high 32 bits, the low 32 bits and the checksums.
_SUMS_PER_CELL = 4
_SUM_TYPE = np.dtype("<u4")


class _Digests(NamedTuple):
    """Paragraph digests for a batch of texts. `owners` holds the index of the text each digest belongs to."""

    owners: np.ndarray
    values: np.ndarray

    def of(self, text_mask: np.ndarray) -> "_Digests":
        """Return the digests of the texts selected by `text_mask`, reindexing those texts from 0."""
        digest_mask = text_mask[self.owners]
        return _Digests(
            (np.cumsum(text_mask) - 1)[self.owners[digest_mask]],
            self.values[digest_mask],
        )


def with_fingerprint(
    df: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    cells: int = SKETCH_CELLS,
) -> DataFrame:
    """Add or replace column `name` with a Base64 sketch that can recover about `cells` / 2 differing paragraphs."""
    width = _subtable_width(cells)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        sketches = _build_sketches(_paragraph_digests(texts), len(texts), width)
        return pa.array(
            [base64.b64encode(sketch.tobytes()) for sketch in sketches], pa.string()
        )

    return df.withColumn(name, arrow_udf(compute_fingerprints, "string")(text_of(text)))


def compare_versions(
    df: DataFrame, old: str, new: str, cells: int = SKETCH_CELLS
) -> DataFrame:
    """Diff two text columns using sketches that start at `cells` cells and double in size until peeling succeeds.

    Adds or replaces `removed` and `added` (sorted digests), `likeness` (the Jaccard similarity of the two paragraph
    sets) and `n_cells` (the sketch size that succeeded).
    """
    width = _subtable_width(cells)

    def diff_texts(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return _reconcile(
            _paragraph_digests(old_texts),
            _paragraph_digests(new_texts),
            len(old_texts),
            width,
        )

    return with_struct_fields(
        df, arrow_udf(diff_texts, DIFF_SCHEMA)(text_of(old), text_of(new))
    )


def compare_fingerprints(
    df: DataFrame, old: str, new: str, cells: int = SKETCH_CELLS
) -> DataFrame:
    """Like `compare_versions`, but using only stored fingerprints of `cells` cells. Null represents an empty text.

    The output columns are null where too many paragraphs differ; only those rows need a full text comparison.
    """
    width = _subtable_width(cells)

    def diff_fingerprints(
        old_fingerprints: pa.Array, new_fingerprints: pa.Array
    ) -> pa.Array:
        return _diff_sketches(
            _decode(old_fingerprints, width), _decode(new_fingerprints, width)
        )

    return with_struct_fields(
        df, arrow_udf(diff_fingerprints, DIFF_SCHEMA)(text_of(old), text_of(new))
    )


def filter_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """Return the distinct paragraphs of `text` whose digest is in `digests`, in their original order."""

    def filter_paragraphs(texts: pa.Array, digest_lists: pa.Array) -> pa.Array:
        results = []
        for row_text, row_digests in zip(texts, digest_lists.to_pylist(), strict=True):
            unsigned = {digest % 2**64 for digest in row_digests or ()}
            results.append(
                [
                    line
                    for digest, line in _paragraphs_by_digest(row_text).items()
                    if digest in unsigned
                ]
            )
        return pa.array(results, pa.list_(pa.string()))

    return arrow_udf(filter_paragraphs, "array<string>")(
        coalesce(text, lit("")), digests
    )


def _subtable_width(cells: int) -> int:
    if cells < N_HASHES or cells % N_HASHES:
        raise ValueError(
            f"cells must be a positive multiple of {N_HASHES}, not {cells}"
        )
    return cells // N_HASHES


def _paragraphs_by_digest(text: pa.StringScalar) -> dict[int, bytes]:
    lines = map(bytes.strip, text.as_buffer().to_pybytes().splitlines())
    return {xxhash.xxh3_64_intdigest(line): line for line in lines if line}


def _paragraph_digests(texts: pa.Array) -> _Digests:
    digests_per_text = [
        np.fromiter(_paragraphs_by_digest(text), np.uint64) for text in texts
    ]
    text_ids = np.repeat(
        np.arange(len(texts)), [len(digests) for digests in digests_per_text]
    )
    return _Digests(text_ids, np.concatenate(digests_per_text))


def _decode(fingerprints: pa.Array, width: int) -> np.ndarray:
    empty_sketch = bytes(N_HASHES * width * _SUMS_PER_CELL * _SUM_TYPE.itemsize)
    decoded = [
        base64.b64decode(fingerprint) or empty_sketch
        for fingerprint in fingerprints.to_pylist()
    ]
    if any(len(sketch) != len(empty_sketch) for sketch in decoded):
        raise ValueError(f"a fingerprint does not have {N_HASHES * width} cells")
    return np.frombuffer(b"".join(decoded), _SUM_TYPE).reshape(
        -1, N_HASHES, width, _SUMS_PER_CELL
    )


def _build_sketches(digests: _Digests, n_texts: int, width: int) -> np.ndarray:
    sketches = np.zeros((n_texts, N_HASHES, width, _SUMS_PER_CELL), _SUM_TYPE)
    _update_sketches(sketches, digests, np.ones(len(digests.values), _SUM_TYPE))
    return sketches


def _update_sketches(
    sketches: np.ndarray, digests: _Digests, signs: np.ndarray
) -> None:
    """Insert each digest into its cells, or delete it if its sign is -1. The cell hash is seeded with the width."""
    width = sketches.shape[2]
    terms = (
        np.ones_like(digests.values),
        digests.values >> 32,
        digests.values,
        splitmix64(digests.values),
    )
    deltas = [signs * term.astype(_SUM_TYPE) for term in terms]
    for subtable in range(N_HASHES):
        bucket = (
            splitmix64(digests.values ^ np.uint64(N_HASHES * width + subtable)) % width
        ).astype(np.int64)
        cell = (digests.owners * N_HASHES + subtable) * width + bucket
        for sum_index, delta in enumerate(deltas):
            np.add.at(sketches.reshape(-1), cell * _SUMS_PER_CELL + sum_index, delta)


def _peel(sketches: np.ndarray) -> tuple[_Digests, np.ndarray]:
    """Remove all recoverable digests from the sketches in place and return them with their signs.

    A checksum can match by chance. To guarantee termination, a sketch yields no more digests than it has cells.
    """
    rounds = []
    budget = np.full(len(sketches), N_HASHES * sketches.shape[2])
    while len(rounds) < N_HASHES or any(
        len(text_ids) for text_ids, _, _ in rounds[-N_HASHES:]
    ):
        subtable = sketches[:, len(rounds) % N_HASHES]
        text_ids, buckets = np.nonzero(np.abs(subtable[..., 0].view(np.int32)) == 1)
        signs, high, low, checksums = subtable[text_ids, buckets].T
        values = (signs * high).astype(np.uint64) << 32 | signs * low
        is_pure = (splitmix64(values).astype(_SUM_TYPE) == signs * checksums) & (
            budget[text_ids] > 0
        )
        np.subtract.at(budget, text_ids[is_pure], 1)
        _update_sketches(
            sketches, _Digests(text_ids[is_pure], values[is_pure]), -signs[is_pure]
        )
        rounds.append((text_ids[is_pure], values[is_pure], signs[is_pure]))
    text_ids, values, signs = map(np.concatenate, zip(*rounds, strict=True))
    return _Digests(text_ids, values), signs.view(np.int32)


def _diff_sketches(old: np.ndarray, new: np.ndarray) -> pa.StructArray:
    """Diff each pair of sketches by peeling. Return null where non-empty cells remain or a digest is decoded twice."""
    n_texts, _, width, _ = old.shape
    residual = old - new
    digests, signs = _peel(residual)
    values = digests.values.view(np.int64)
    order = np.lexsort((values, digests.owners))
    removed = order[signs[order] > 0]
    added = order[signs[order] < 0]
    n_removed, n_added = (
        np.bincount(digests.owners[side], minlength=n_texts)
        for side in (removed, added)
    )
    n_old = old[:, 0, :, 0].sum(axis=1, dtype=np.int64)
    n_union = n_old + n_added
    fields = {
        "removed": to_list_array(pa.array(values[removed]), n_removed),
        "added": to_list_array(pa.array(values[added]), n_added),
        "likeness": np.divide(
            n_old - n_removed, n_union, out=np.ones(n_texts), where=n_union > 0
        ),
        "n_cells": np.full(n_texts, N_HASHES * width, np.int32),
    }
    failed = residual.any(axis=(1, 2, 3))
    run_starts, run_lengths = find_runs(digests.owners[order], values[order])
    failed[digests.owners[order[run_starts[run_lengths > 1]]]] = True
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(failed)
    )


def _reconcile(
    old: _Digests, new: _Digests, n_texts: int, width: int
) -> pa.StructArray:
    """Diff every pair of texts, retrying failed pairs with twice the sketch size until peeling succeeds."""
    pending = np.arange(n_texts)
    results, text_ids = [], []
    while len(pending):
        diffs = _diff_sketches(
            _build_sketches(old, len(pending), width),
            _build_sketches(new, len(pending), width),
        )
        failed = diffs.is_null().to_numpy(zero_copy_only=False)
        results.append(diffs.drop_null())
        text_ids.append(pending[~failed])
        old = old.of(failed)
        new = new.of(failed)
        pending = pending[failed]
        width = 2 * width
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(text_ids)))
