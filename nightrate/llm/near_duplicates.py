"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles sorted by ascending frequency, two similar sets must overlap in their leading shingles (the *prefix*).

1. Reduce each document to its size and the shingle bundles it shares with other documents (see `shingles`).
   Documents that match on both, such as copies or templates differing only in unique values, become one *node*.
2. Combine nodes with the same size and prefix into a *group*, which is filtered only once.
3. Apply length and positional filters to pairs of groups that share a prefix bundle.
4. Expand the candidate groups and verify their members using the full sets.

Both pairwise steps run in bounded-size tiles (see `tiles`), so hot bundles are distributed across many tasks and
pairs are never materialized as rows. When link counts are not needed, hot posting lists are first preclustered in
linear time (the `family` column), and comparisons within each list's largest precluster are skipped.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from nightrate.functions.columns import column
from nightrate.llm.components import connected_components
from nightrate.llm.posting_lists import (
    LAYOUT_COLUMNS,
    find_oversized_lists,
    open_tiles,
    build_spanning_tiles,
    with_layout,
)
from nightrate.llm.rows import deduplicate_by_id, text_of, pack_row
from nightrate.llm.shingles import HOT_FREQUENCY, build_shared_bundles
from nightrate.llm.tiles import (
    connect_members,
    map_tiles,
    filter_groups,
    verify_members,
)
from nightrate.plans.joins import lookup_join
from nightrate.plans.staging import checkpoint_and_measure, stage_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ENTRIES = 1024

_BUNDLES_PER_ENTRY = 256
_RECENT_BUNDLES = 8
# Up to this many blocks, an all-pairs comparison costs no more than preclustering first.
_HOT_LIST_BLOCKS = 4
# A second posting list connects members that lack the first list's bundle to the rest of the precluster.
_LISTS_PER_GROUP = 2


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    *,
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
    block_entries: int = BLOCK_ENTRIES,
    hot_frequency: int = HOT_FREQUENCY,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest ID in the connected component) and `n_links` per document.

    Words are split on ASCII whitespace and compared ignoring ASCII case. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. A text shorter than `shingle_words` forms one shingle;
    null or blank texts have no shingles or links. Texts are never truncated.

    `key` must name an integer column. Rows with null keys are dropped, the rest are deduplicated by key, and other
    columns are ignored. Empty input returns no rows. `block_entries` and `hot_frequency` affect only task sizing.

    If `count_links` is false, `n_links` is omitted. The clusters are the same, but the cost of a large cluster of
    near-duplicates is linear rather than quadratic in its size.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = documents.select(
        column(key).cast("bigint").alias("doc_id"), text_of(text).alias("text")
    )
    sizes, bundles = build_shared_bundles(
        deduplicate_by_id(texts, "doc_id"), shingle_words, hot_frequency
    )
    profiles = stage_table(_build_profiles(sizes, bundles, min_similarity), "profiles")
    nodes = stage_table(_build_nodes(profiles), "nodes")
    if not count_links:
        nodes = _with_preclusters(nodes, min_similarity, block_entries)
    candidates = stage_table(
        _filter_groups(nodes, min_similarity, block_entries), "promising-groups"
    )
    links = stage_table(
        _verify_members(nodes, candidates, min_similarity, block_entries), "links"
    )
    linked_docs = lookup_join(
        profiles.select("doc_id", "profile"),
        _cluster_nodes(nodes, links, min_similarity),
        ["profile"],
    )
    clusters = sizes.join(linked_docs, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", **options: object
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster, unchanged. Pass `options` to `cluster_near_duplicates`."""
    corpus = deduplicate_by_id(documents, key)
    clusters = cluster_near_duplicates(corpus, key=key, count_links=False, **options)
    duplicates = clusters.filter(col("component_id") != col("doc_id")).select(
        "doc_id", "component_id"
    )
    packed = corpus.select(column(key).cast("bigint").alias("doc_id"), pack_row(corpus))
    return (
        lookup_join(packed, duplicates, ["doc_id"], "left")
        .filter(col("component_id").isNull())
        .select("row.*")
    )


def _meets_threshold(part: Column, total: Column, min_similarity: Fraction) -> Column:
    return part * min_similarity.denominator >= total * min_similarity.numerator


def _digest(*columns: str | Column) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _build_profiles(
    sizes: DataFrame, bundles: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return sorted `bundles` and `weights` for each document with enough shared shingles to meet the threshold.

    A bundle's `reach` is its suffix length: the number of shingles from it to the end of the set. The prefix consists
    of bundles whose suffix length is at least `min_similarity` times the set size; `reaches` lists those lengths.
    """
    suffix_window = (
        Window.partitionBy("doc_id")
        .orderBy(desc("bundle"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bundles.repartition("doc_id")
        .groupBy("doc_id", "bundle")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reach", F.sum("weight").over(suffix_window))
        .groupBy("doc_id")
        .agg(
            F.max("reach").alias("n_shared"),
            collect_list(struct("bundle", "weight", "reach")).alias("shared"),
        )
        .join(sizes, "doc_id")
        .filter(_meets_threshold(col("n_shared"), col("size"), min_similarity))
        .withColumn("shared", sort_array("shared"))
        .select(
            "doc_id",
            _digest("size", "shared.bundle").alias("profile"),
            "size",
            "n_shared",
            col("shared.bundle").alias("bundles"),
            col("shared.weight").alias("weights"),
            F.filter(
                "shared.reach",
                lambda suffix_length: _meets_threshold(
                    suffix_length, col("size"), min_similarity
                ),
            ).alias("reaches"),
        )
    )


def _build_nodes(profiles: DataFrame) -> DataFrame:
    """Return one row per distinct profile, with its group. Large sets count as multiple entries in a block's `load`."""
    return (
        profiles.groupBy(*profiles.drop("doc_id").columns)
        .agg(F.min("doc_id").alias("node"), count("*").alias("n_docs"))
        .withColumn("prefix", F.slice("bundles", 1, size("reaches")))
        .withColumn("group", _digest("size", "n_shared", "prefix"))
        .withColumn("load", ceil(size("bundles") / _BUNDLES_PER_ENTRY))
        .withColumn("family", lit(None).cast("bigint"))
    )


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Return one posting per group and prefix `bundle`, with its `reach` and the preceding bundles in `recent`."""
    position = col("position")
    n_recent = least(position, lit(_RECENT_BUNDLES))
    return (
        nodes.groupBy("group", "family", "size", "prefix", "reaches")
        .agg(count("*").alias("n_members"), F.sum("load").alias("load"))
        .select("*", posexplode("prefix").alias("position", "bundle"))
        .withColumn("reach", col("reaches")[position])
        .withColumn("recent", F.slice("prefix", position - n_recent + 1, n_recent))
        .drop("prefix", "reaches")
    )


def _with_preclusters(
    nodes: DataFrame, min_similarity: Fraction, block_entries: int
) -> DataFrame:
    """Assign preclusters (`family`) using a few tiles of each node's longest posting lists, and split groups by them.

    Preclusters use only verified links. Any link missed here is found by the subsequent join.
    """
    postings = _build_postings(nodes)
    list_lengths = find_oversized_lists(postings, col("load"), block_entries).select(
        "bundle", col("n_blocks").alias("length")
    )
    hot_lists = checkpoint_and_measure(
        list_lengths.filter(col("length") > _HOT_LIST_BLOCKS)
    )
    if not hot_lists.n_rows:
        return nodes
    rank = row_number().over(
        Window.partitionBy("group").orderBy(desc("length"), "bundle")
    )
    hot_postings = (
        lookup_join(postings, hot_lists, ["bundle"])
        .withColumn("rank", rank)
        .filter(col("rank") <= _LISTS_PER_GROUP)
    )
    members = _expand_postings_to_members(
        nodes, stage_table(hot_postings, "crowded-postings"), block_entries
    )
    tiles = build_spanning_tiles(members, ("node", "size", "bundles", "weights"))
    links = stage_table(
        _map_tiles(tiles, connect_members, min_similarity, "a bigint, b bigint"),
        "family-links",
    )
    preclustered = nodes.drop("family").join(
        connected_components(links).toDF("node", "family"), "node", "left"
    )
    return stage_table(
        preclustered.withColumn("group", _digest("group", "family")), "families"
    )


def _filter_groups(
    nodes: DataFrame, min_similarity: Fraction, block_entries: int
) -> DataFrame:
    """Return the (group, prefix bundle) postings that have at least one candidate match."""
    entries = with_layout(_build_postings(nodes), lit(1), block_entries)
    tiles = open_tiles(
        entries, ("group", "family", "size", "reach", "recent", "n_members", "load")
    )
    output_schema = "bundle bigint, group binary, family bigint, reach bigint, recent array<bigint>, load bigint"
    return _map_tiles(tiles, filter_groups, min_similarity, output_schema).distinct()


def _verify_members(
    nodes: DataFrame,
    candidates: DataFrame,
    min_similarity: Fraction,
    block_entries: int,
) -> DataFrame:
    """Verify candidates and return rows of `node`, a connected `root`, and a partial count of linked documents."""
    entry_fields = ("node", "n_docs", "size", "reach", "recent", "bundles", "weights")
    tiles = open_tiles(
        _expand_postings_to_members(nodes, candidates, block_entries), entry_fields
    )
    precluster_links = nodes.filter(col("family").isNotNull()).select(
        "node", "family", lit(0)
    )
    return _map_tiles(
        tiles,
        verify_members,
        min_similarity,
        "node bigint, root bigint, n_linked bigint",
    ).union(precluster_links)


def _expand_postings_to_members(
    nodes: DataFrame, postings: DataFrame, block_entries: int
) -> DataFrame:
    """Expand each group posting to one row per member node, including the posting list's layout."""
    posting_array = collect_list(
        struct("bundle", *LAYOUT_COLUMNS, "reach", "recent")
    ).alias("postings")
    postings_by_group = (
        with_layout(postings, col("load"), block_entries)
        .groupBy("group")
        .agg(posting_array)
    )
    return lookup_join(nodes, postings_by_group, ["group"]).select(
        "*", inline("postings")
    )


def _map_tiles(
    tiles: DataFrame, tile_func: Callable, min_similarity: Fraction, output_schema: str
) -> DataFrame:
    return tiles.mapInArrow(
        lambda batches: map_tiles(batches, tile_func, min_similarity), output_schema
    )


def _cluster_nodes(
    nodes: DataFrame, links: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the `component` and per-document `n_links` for each `profile` that has links.

    Two documents in the same node overlap in exactly its shared shingles, so they do not always meet the threshold.
    """
    components = connected_components(
        links.select(col("node").alias("a"), col("root").alias("b"))
    )
    has_internal_links = _meets_threshold(
        col("n_shared"), 2 * col("size") - col("n_shared"), min_similarity
    )
    n_links = when(has_internal_links, col("n_docs") - 1).otherwise(0) + coalesce(
        "n_linked", lit(0)
    )
    external_links = (
        links.groupBy("node")
        .agg(F.sum("n_linked").alias("n_linked"))
        .join(components, "node")
    )
    return (
        nodes.join(external_links, "node", "left")
        .filter(col("component").isNotNull() | (n_links > 0))
        .select(
            "profile",
            coalesce("component", "node").alias("component"),
            n_links.alias("n_links"),
        )
    )
