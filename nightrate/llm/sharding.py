"""Split a corpus into size-bounded shards with extendible hashing, using only built-in Spark functions.

A document's bucket is identified by a prefix of its hash. Only buckets that exceed the size limit are split on the
next bit, so when a corpus grows, only the shards that overflow are renamed. A prefix index (the extendible hashing
directory) maps a fixed number of leading bits to the bucket depth. At one byte per entry it stays under 20 MB for
100 TB in 16 MiB shards, so it can be broadcast even at that scale and the texts are shuffled only once.

Bucket IDs use binary heap numbering: a leading 1 followed by the prefix bits. A single aggregation computes bucket
sizes for many levels, so splitting rarely needs a second pass, and no pass shuffles any text.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    substr,
    xxhash64,
)

from nightrate.functions.columns import column
from nightrate.llm.rows import text_of, unpack_row, pack_row
from nightrate.operators.ranking import with_running_totals_by_block
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import checkpoint, stage_table
from nightrate.sources.publishing import publish

SHARD_BYTES = 16 * 2**20
HASH_BITS = 62

_EXTRA_LEVELS = 1
_LEVELS_PER_LATER_PASS = 8
# Each row of the prefix index is a string of 2**_SECTION_BITS entries.
_SECTION_BITS = 8
# Each entry encodes its bucket's depth as chr(_DEPTH_ZERO + depth).
_DEPTH_ZERO = 64


class _SplitPass(NamedTuple):
    """The buckets finalized by one split pass, and the maximum depth of that pass."""

    buckets: DataFrame
    depth: int


def assign_shards(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add or replace `shard` (`s` followed by the hash prefix), `shard_depth` (prefix length in bits) and `n_bytes`.

    A document's size is its UTF-8 length plus one terminator byte; null text is treated as empty. The hash covers
    both key and text, so null or duplicate keys do not cause skew. No rows are dropped. Duplicates with the same key
    and text have the same hash: if they alone overflow a bucket, they go to overflow pages `-1`, `-2` and so on.
    A shard therefore exceeds `max_bytes` only if it holds a single oversized document. Empty input yields no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"max_bytes must be positive, not {max_bytes}")
    doc_hash = shiftrightunsigned(xxhash64(column(key), text_of(text)), 64 - HASH_BITS)
    hashed = documents.select(
        pack_row(documents),
        doc_hash.bitwiseOR(2**HASH_BITS).alias("code"),
        (octet_length(text_of(text)).cast("bigint") + 1).alias("n_bytes"),
    )
    passes = _split_buckets(stage_table(hashed.drop("row"), "shard-sizes"), max_bytes)
    bucketed = reduce(
        _lookup_shard_depth, passes, hashed.withColumn("shard_depth", lit(0))
    )
    bucketed = bucketed.withColumn(
        "bucket", expr(f"shiftright(code, {HASH_BITS} - shard_depth)")
    )
    overflow_buckets = reduce(
        DataFrame.union, [buckets for buckets, _ in passes]
    ).filter("overflows")
    paged = (
        bucketed.withColumn("page", lit(0))
        if overflow_buckets.isEmpty()
        else _paginate_overflow(bucketed, overflow_buckets, max_bytes)
    )
    prefix = substr(F.bin("bucket"), lit(2))
    shard_name = concat_ws("-", concat(lit("s"), prefix), nullif("page", lit(0)))
    return unpack_row(
        paged.withColumn("shard", shard_name), "shard", "shard_depth", "n_bytes"
    )


def shard_documents(
    documents: DataFrame,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run `assign_shards`, repartition by shard and sort each shard's rows in a deterministic pseudorandom order."""
    assigned = assign_shards(documents, max_bytes, key, text)
    return assigned.repartition("shard").sortWithinPartitions(
        "shard", xxhash64(column(key))
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Publish the output of `shard_documents` as one Parquet file per shard plus a manifest; return the manifest."""
    spark = sharded.sparkSession
    with publish(spark, output_dir) as publish_dir:
        sharded.write.partitionBy("shard").parquet(f"{publish_dir}/shards")
        written = spark.read.schema(sharded.schema).parquet(f"{publish_dir}/shards")
        size_aggs = (count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes"))
        written.groupBy("shard", "shard_depth").agg(*size_aggs).write.parquet(
            f"{publish_dir}/manifest"
        )
    return spark.read.parquet(f"{publish_dir}/manifest")


def _split_buckets(sizes: DataFrame, max_bytes: int) -> list[_SplitPass]:
    """Split buckets until all are final. Each later pass reads only the buckets that are still oversized."""
    [(total_bytes,)] = sizes.agg(F.sum("n_bytes")).collect()
    min_depth = 0
    depth = min(
        ((total_bytes or 0) // max_bytes).bit_length() + _EXTRA_LEVELS, HASH_BITS
    )
    passes = []
    while True:
        tree = checkpoint(_build_bucket_tree(sizes, min_depth, depth, max_bytes))
        passes.append(
            _SplitPass(tree.filter(col("parent_splits") & ~col("splits")), depth)
        )
        oversized = tree.filter(col("splits") & (col("height") == 0)).select("bucket")
        if oversized.isEmpty():
            return passes
        bucketed = sizes.withColumn("bucket", shiftright("code", HASH_BITS - depth))
        sizes = checkpoint(lookup_join(bucketed, oversized, ["bucket"]))
        min_depth = depth + 1
        depth = min(depth + _LEVELS_PER_LATER_PASS, HASH_BITS)


def _build_bucket_tree(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Return each bucket from `min_depth` to `depth`, with its `height` above `depth` and whether it must split."""
    aggs = {
        "n_bytes": F.sum("n_bytes"),
        "n_rows": F.sum("n_rows"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    agg_columns = [agg.alias(name) for name, agg in aggs.items()]
    parent = {
        name: agg.over(Window.partitionBy(shiftright("bucket", 1)))
        for name, agg in aggs.items()
    }
    parent_splits = (parent["n_bytes"] > max_bytes) & (
        parent["lowest"] < parent["highest"]
    )
    is_oversized = col("n_bytes") > max_bytes
    is_splittable = col("lowest") < col("highest")
    return (
        sizes.withColumns(
            {"n_rows": lit(1), "lowest": col("code"), "highest": col("code")}
        )
        .groupBy(shiftright("code", HASH_BITS - depth).alias("entry"))
        .agg(*agg_columns)
        .withColumn("height", explode(sequence(lit(0), lit(depth - min_depth))))
        .groupBy(expr("shiftright(entry, height)").alias("bucket"), "height")
        .agg(*agg_columns)
        .select(
            "bucket",
            "height",
            (is_oversized & is_splittable).alias("splits"),
            (is_oversized & ~is_splittable & (col("n_rows") > 1)).alias("overflows"),
            ((col("bucket") == 1) | parent_splits).alias("parent_splits"),
        )
    )


def _build_prefix_index(buckets: DataFrame, depth: int) -> DataFrame:
    """Index `depth`-bit hash prefixes as one `entries` string per `section`. Shallower buckets span several entries."""
    prefixes = expr(
        "sequence(shiftleft(bucket, height), shiftleft(bucket, height) + (shiftleft(1L, height) - 1))"
    )
    section, pos = _prefix_index_position(col("prefix"))
    entries = collect_list(
        struct(
            pos.alias("place"), char(_DEPTH_ZERO + depth - col("height")).alias("mark")
        )
    )
    empty_section = lit(chr(_DEPTH_ZERO) * 2**_SECTION_BITS)
    encoded = aggregate(
        entries,
        empty_section,
        lambda acc, entry: overlay(acc, entry["mark"], entry["place"]),
    )
    return (
        buckets.withColumn("prefix", explode(prefixes))
        .groupBy(section)
        .agg(encoded.alias("entries"))
    )


def _prefix_index_position(prefix: Column) -> tuple[Column, Column]:
    return shiftright(prefix, _SECTION_BITS).alias("section"), (
        prefix % 2**_SECTION_BITS + 1
    ).cast("int")


def _lookup_shard_depth(rows: DataFrame, split: _SplitPass) -> DataFrame:
    """Set `shard_depth` for rows whose bucket this pass finalized. Other rows match no entry, or a depth of 0."""
    section, pos = _prefix_index_position(shiftright("code", HASH_BITS - split.depth))
    joined = lookup_join(
        rows.select("*", section), _build_prefix_index(*split), ["section"], "left"
    )
    depth = F.ascii(substr("entries", pos, lit(1))) - _DEPTH_ZERO
    return joined.withColumn("shard_depth", greatest("shard_depth", depth)).drop(
        "section", "entries"
    )


def _paginate_overflow(
    bucketed: DataFrame, overflow_buckets: DataFrame, max_bytes: int
) -> DataFrame:
    """Number the duplicates in each overflowing bucket, partition by partition, and assign them to pages."""
    bucketed = lookup_join(
        bucketed, overflow_buckets.select("bucket", "overflows"), ["bucket"], "left"
    )
    # Duplicates cannot be distinguished by value, so use their physical position. The checkpoint keeps it stable.
    position_columns = {
        "part": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    duplicates = checkpoint(bucketed.filter("overflows").withColumns(position_columns))
    numbered = with_running_totals_by_block(
        duplicates, "part", {"copy_no": lit(1)}, ["place"], ["bucket"]
    )
    rows_per_page = greatest(floor(max_bytes / col("n_bytes")), lit(1))
    paged = numbered.select(
        *bucketed.columns, floor((col("copy_no") - 1) / rows_per_page).alias("page")
    )
    return (
        bucketed.filter(col("overflows").isNull())
        .withColumn("page", lit(0))
        .union(paged)
    )
