"""Find the word shingles shared between documents, with exact corpus-wide document frequencies.

A shingle that occurs in only one document contributes only to that document's set size, so it is dropped. Shingles
that occur in exactly the same documents are equivalent in every comparison, so they are merged into one *bundle*,
weighted by its shingle count. A bundle's key is prefixed with its log frequency, so the rarest bundles sort first.

Shingles are 64-bit hashes and bundles are 56-bit hashes, so results are exact barring hash collisions. Shingles are
shuffled as packed arrays, at about nine bytes each.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from nightrate.llm.arrays import to_list_array, distinct, find_runs, splitmix64
from nightrate.plans.limits import shuffle_partitions
from nightrate.plans.staging import stage_table

# A task processes one bucket at a time, so the bucket size bounds its memory usage.
SHINGLES_PER_BUCKET = 2_000_000
MAX_BUCKETS_PER_TASK = 32
# Shingles seen in at least this many documents are counted up front and spread across all tasks to avoid skew.
HOT_FREQUENCY = 500
MAX_HOT_SHINGLES = 500_000

_SLICE_BYTES = 4 * 2**20
_MIN_REPORTED_COUNT = 3
_SIGNATURE_BITS = 56
_WORD_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_SHINGLE_STATS_SCHEMA = "sets array<struct<doc_id: bigint, size: bigint>>, repeats array<struct<shingle: bigint, count: bigint>>"


def build_shared_bundles(
    texts: DataFrame, width: int, hot_frequency: int = HOT_FREQUENCY
) -> tuple[DataFrame, DataFrame]:
    """Return each document's shingle set `size`, and its bundles as (`doc_id`, `bundle`, `weight`) rows.

    `texts` must have a unique `doc_id` and a `text` column. A bundle's weight may be split across several rows.
    The texts are scanned twice and never shuffled.
    """
    spark = texts.sparkSession
    stats = stage_table(
        texts.mapInArrow(
            lambda batches: _compute_shingle_stats(batches, width),
            _SHINGLE_STATS_SCHEMA,
        ),
        "shingle-census",
    )
    sizes = stats.select(inline("sets"))
    [(n_shingles,)] = sizes.agg(F.sum("size")).collect()
    min_buckets = max(
        math.ceil((n_shingles or 0) / SHINGLES_PER_BUCKET), shuffle_partitions(spark)
    )
    buckets_per_task = min(
        min_buckets // shuffle_partitions(spark), MAX_BUCKETS_PER_TASK
    )
    n_tasks = math.ceil(min_buckets / buckets_per_task)
    hot_broadcast = spark.sparkContext.broadcast(
        _find_hot_shingles(stats, hot_frequency)
    )
    postings = texts.mapInArrow(
        lambda batches: _partition_postings(
            batches, width, n_tasks * buckets_per_task, hot_broadcast.value[0]
        ),
        "bucket int, shingles binary, doc_ids binary",
    )
    partitioned = postings.repartitionById(n_tasks, "bucket")
    bundles = (
        partitioned.sortWithinPartitions("bucket")
        if buckets_per_task > 1
        else partitioned
    ).mapInArrow(
        lambda batches: (
            _bundle_postings(*bucket, *hot_broadcast.value)
            for bucket in _iter_buckets(batches)
        ),
        "doc_id bigint, bundle bigint, weight bigint",
    )
    return sizes, bundles


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated into one array, and the set size per text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    n_words = words.value_lengths().fill_null(0).to_numpy()
    encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    # Zero-pad short, non-empty texts so they produce one shingle.
    padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    stream = np.insert(
        word_hashes[encoded.indices.to_numpy()],
        np.repeat(np.cumsum(n_words), padding),
        0,
    )
    hashes = np.zeros(max(len(stream) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = hashes * _WORD_HASH_MULTIPLIER + stream[offset : offset + len(hashes)]
    hashes, lengths = splitmix64(hashes).view(np.int64), n_words + padding
    starts = np.cumsum(lengths) - lengths
    counts = np.maximum(lengths - width + 1, 0)
    shingle_sets = [
        distinct(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=True)
    ]
    return np.concatenate(shingle_sets), np.array(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield document IDs, shingles and set sizes for a few megabytes of text at a time, never splitting a text."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _SLICE_BYTES
        )
        for start, length in zip(*find_runs(slice_ids), strict=True):
            chunk = batch.slice(start, length)
            yield chunk["doc_id"].to_numpy(), *compute_shingle_sets(
                chunk["text"], width
            )


def _compute_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per slice, with its set sizes and the shingle counts that reach `_MIN_REPORTED_COUNT`."""
    for doc_ids, shingles, sizes in _iter_shingle_batches(batches, width):
        sorted_shingles = np.sort(shingles)
        starts, counts = find_runs(sorted_shingles)
        is_frequent = counts >= _MIN_REPORTED_COUNT
        set_sizes = pa.StructArray.from_arrays([doc_ids, sizes], ["doc_id", "size"])
        repeats = pa.StructArray.from_arrays(
            [sorted_shingles[starts[is_frequent]], counts[is_frequent]],
            ["shingle", "count"],
        )
        yield pa.record_batch(
            {
                "sets": to_list_array(set_sizes, [len(set_sizes)]),
                "repeats": to_list_array(repeats, [len(repeats)]),
            }
        )


def _find_hot_shingles(
    stats: DataFrame, hot_frequency: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their counts. Any beyond the cap are counted normally."""
    counts = (
        stats.select(inline("repeats"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    hottest = (
        counts.filter(col("count") >= hot_frequency)
        .orderBy(desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    table = hottest.toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["count"].to_numpy()


def _find_indices(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is absent."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys[:-1], values)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _partition_postings(
    batches: Iterator[pa.RecordBatch],
    width: int,
    n_buckets: int,
    hot_shingles: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Pack (shingle, document) postings into buckets, hashing by shingle, or by document ID for hot shingles."""
    for doc_ids, shingles, sizes in _iter_shingle_batches(batches, width):
        posting_doc_ids = np.repeat(doc_ids, sizes)
        buckets = (
            splitmix64(
                np.where(
                    _find_indices(shingles, hot_shingles) < 0, shingles, posting_doc_ids
                )
            )
            % n_buckets
        )
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        starts, _ = find_runs(buckets[order])
        if len(starts):
            packed = [
                _pack_segments(values[order], starts)
                for values in (shingles, posting_doc_ids)
            ]
            yield pa.record_batch(
                [buckets[order[starts]].astype(np.int32), *packed],
                ["bucket", "shingles", "doc_ids"],
            )


def _pack_segments(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Yield the shingles and document IDs of each bucket. Input rows must be sorted by bucket."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["bucket"].to_numpy()), strict=True)
    )
    for _, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0].as_py()):
        buffers = {"shingles": bytearray(), "doc_ids": bytearray()}
        for chunk in bucket_chunks:
            for name, buffer in buffers.items():
                buffer += b"".join(chunk[name].to_numpy(zero_copy_only=False))
        yield [np.frombuffer(buffer, np.int64) for buffer in buffers.values()]


def _bundle_postings(
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> pa.RecordBatch:
    """Compute document frequencies for one bucket and return each document's shared bundles with their weights."""
    order = np.argsort(shingles)
    shingles[:], doc_ids[:] = shingles[order], doc_ids[order]
    is_shared = _find_indices(shingles, hot_shingles) >= 0
    is_repeated = shingles[1:] == shingles[:-1]
    is_shared[1:] |= is_repeated
    is_shared[:-1] |= is_repeated
    shingles = shingles[is_shared]
    doc_ids = doc_ids[is_shared]
    starts, lengths = find_runs(shingles)
    signatures = np.add.reduceat(splitmix64(doc_ids), starts)
    frequencies = lengths.copy()
    hot_idx = _find_indices(shingles[starts], hot_shingles)
    is_hot = hot_idx >= 0
    signatures[is_hot], frequencies[is_hot] = (
        hot_shingles.view(np.uint64)[hot_idx[is_hot]],
        hot_counts[hot_idx[is_hot]],
    )
    log_freq = (3 * np.log2(frequencies)).astype(np.uint64)
    bundles = np.repeat(
        log_freq << _SIGNATURE_BITS | signatures >> (64 - _SIGNATURE_BITS), lengths
    ).view(np.int64)
    order = np.lexsort((bundles, doc_ids))
    starts, weights = find_runs(doc_ids[order], bundles[order])
    return pa.record_batch(
        {
            "doc_id": doc_ids[order[starts]],
            "bundle": bundles[order[starts]],
            "weight": weights,
        }
    )
