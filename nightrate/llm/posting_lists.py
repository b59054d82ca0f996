"""Split each prefix bundle's posting list into bounded-size blocks, and pair the blocks into tiles for comparison.

An entry may belong to a precluster (`family`) of entries known to be connected. In an oversized list, the largest
precluster is marked `settled` and gets separate blocks. These are compared with the *open* blocks, which hold all
other entries, but not with each other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import shuffle_partitions

LAYOUT_COLUMNS = ("n_blocks", "n_open", "settled")


def find_oversized_lists(
    postings: DataFrame, load: Column, block_entries: int
) -> DataFrame:
    """Return `bundle`, `n_blocks`, `n_open` (open block count) and `largest_family` for lists exceeding one block."""
    largest_precluster = F.max(
        when(col("family").isNotNull(), struct("load", "family"))
    )
    settled_load = coalesce("largest.load", lit(0))
    return (
        postings.groupBy("bundle", "family")
        .agg(F.sum(load).alias("load"))
        .groupBy("bundle")
        .agg(F.sum("load").alias("load"), largest_precluster.alias("largest"))
        .filter(col("load") > block_entries)
        .withColumn("n_open", ceil((col("load") - settled_load) / block_entries))
        .withColumn("n_blocks", col("n_open") + ceil(settled_load / block_entries))
        .select(
            "bundle",
            "n_blocks",
            "n_open",
            col("largest.family").alias("largest_family"),
        )
    )


def with_layout(postings: DataFrame, load: Column, block_entries: int) -> DataFrame:
    """Add `LAYOUT_COLUMNS`: the block counts of each posting's list and whether the posting is settled."""
    return (
        lookup_join(
            postings,
            find_oversized_lists(postings, load, block_entries),
            ["bundle"],
            "left",
        )
        .withColumn("settled", col("family") == col("largest_family"))
        .fillna({"n_blocks": 1, "n_open": 1, "settled": False})
        .drop("largest_family")
    )


def open_tiles(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build tiles covering each pair in a list once, unless both are settled. Hash the first field to assign blocks."""
    n_blocks = col("n_blocks")
    n_open = col("n_open")
    entry_hash = xxhash64(fields[0])
    block = when(
        col("settled"), n_open + pmod(entry_hash, n_blocks - n_open)
    ).otherwise(pmod(entry_hash, n_open))
    paired_blocks = sequence(
        lit(0), when(col("block") < n_open, n_blocks).otherwise(n_open) - 1
    )
    return _build_tiles(
        entries.filter(n_open > 0).withColumn("block", block), fields, paired_blocks
    )


def build_spanning_tiles(entries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Build one tile per block, pairing block n with block n // 2 to form a spanning tree of each list's blocks."""
    block = col("block")
    adjacent_blocks = array_distinct(
        array(shiftright(block, 1), 2 * block, 2 * block + 1)
    )
    paired_blocks = F.filter(
        adjacent_blocks, lambda other_block: other_block < col("n_blocks")
    )
    return _build_tiles(
        entries.withColumn("block", pmod(xxhash64(fields[0], "bundle"), "n_blocks")),
        fields,
        paired_blocks,
    )


def _build_tiles(
    entries: DataFrame, fields: Sequence[str], paired_blocks: Column
) -> DataFrame:
    """Return `bundle`, `left` and `right` for each pair of blocks that list each other in `paired_blocks`."""
    block = col("block")
    other_block = col("other")
    tile_keys = {"low": least(block, other_block), "high": greatest(block, other_block)}
    both_blocks_nonempty = col("left").isNotNull() & (
        col("right").isNotNull() | (col("low") == col("high"))
    )
    return (
        entries.groupBy("bundle", "n_blocks", "n_open", "block")
        .agg(collect_list(struct(*fields)).alias("entries"))
        .withColumn("other", explode(paired_blocks))
        .withColumns(tile_keys)
        .repartition(shuffle_partitions(entries.sparkSession), "bundle", *tile_keys)
        .groupBy("bundle", *tile_keys)
        .agg(
            first(when(block <= other_block, col("entries")), ignorenulls=True).alias(
                "left"
            ),
            first(when(block > other_block, col("entries")), ignorenulls=True).alias(
                "right"
            ),
        )
        .filter(both_blocks_nonempty)
    )
