import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from nightrate.llm import near_duplicates, queries, shingles
from nightrate.llm.components import (
    connected_components,
    connected_components_in_memory,
)
from nightrate.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from nightrate.llm.posting_lists import open_tiles, with_layout
from nightrate.llm.shingles import compute_shingle_sets
from nightrate.plans.limits import ROWS_PER_TASK_SETTING, create_small_dataframe
from tests.helpers import assert_same_rows, session_settings
from tests.llm.corpus import (
    edge_case_documents,
    generate_text,
    read_test_table,
    make_documents_df,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


def reference_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def brute_force_near_duplicates(texts, width, threshold):
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= min_jaccard * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            sum(doc_id in edge for edge in edges),
        )
        for doc_id in shingle_sets
    ]


def near_duplicate_texts():
    """Return test texts, many of them near the similarity threshold.

    Includes exact and edited copies, templates with unique suffixes, prefixes of one text, and texts sharing a passage.
    """
    rng = random.Random(5)
    passage, texts = generate_text(99, 60), []
    for seed in range(6):
        base_words = generate_text(seed, 40 + 30 * seed).split()
        for _ in range(25):
            words = list(base_words)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(
                    ("", "edit", f"edit{rng.random()}", "two words")
                )
            texts.append(" ".join(words))
    texts += [f"{generate_text(50, 100)} stamp{i}" for i in range(20)]
    texts += [f"{generate_text(51, 20)} stamp{i} and{i} more{i}" for i in range(10)] + [
        generate_text(51, 20)
    ]
    texts += [f"{generate_text(52, 20)} stamp{i} and{i} more{i}" for i in range(10)]
    texts += [
        " ".join(generate_text(53, 300).split()[:length])
        for length in range(20, 300, 7)
    ]
    texts += [f"{passage} {generate_text(100 + i, i)}" for i in range(40)]
    texts += [
        "a b",
        "A  B\n",
        "b a",
        "a b c",
        "É b",
        "é b",
        "a a a a a a a",
        "a a a a a",
        "",
        " ",
        None,
        None,
    ]
    rng.shuffle(texts)
    return texts


def test_similarity_join_matches_brute_force(spark):
    texts = near_duplicate_texts()
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 5, 0.8)
    assert_same_rows(cluster_near_duplicates(make_documents_df(spark, texts)), expected)


def test_matches_brute_force_with_small_buckets_small_tiles_and_hot_shingles(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 100)
    texts = near_duplicate_texts()
    result = cluster_near_duplicates(
        make_documents_df(spark, texts), 3, 0.6, block_entries=5, hot_frequency=12
    )
    assert_same_rows(
        result, brute_force_near_duplicates(dict(enumerate(texts)), 3, 0.6)
    )


def test_matches_brute_force_on_small_vocabulary_without_broadcasts(
    spark, tight_limits
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 14)))
        for _ in range(200)
    ]
    expected = brute_force_near_duplicates(dict(enumerate(texts)), 1, 0.75)
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, texts), 1, 0.75, block_entries=16
        ),
        expected,
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.6)])
def test_clusters_are_unchanged_when_link_counting_is_disabled(spark, width, threshold):
    texts = near_duplicate_texts()
    options = {"count_links": False, "block_entries": 2, "hot_frequency": 12}
    expected = [
        row[:3]
        for row in brute_force_near_duplicates(dict(enumerate(texts)), width, threshold)
    ]
    assert_same_rows(
        cluster_near_duplicates(
            make_documents_df(spark, texts), width, threshold, **options
        ),
        expected,
    )


def test_tiles_cover_each_posting_pair_once_except_within_largest_cluster(spark):
    cluster_by_node = dict(enumerate([7] * 20 + [8] * 6 + [None] * 5))
    postings = create_small_dataframe(
        spark, cluster_by_node.items(), "node bigint, family bigint"
    ).withColumn("bundle", lit(1))
    tiles = (
        open_tiles(with_layout(postings, lit(1), 4), ["node"])
        .select("left.node", "right.node")
        .collect()
    )
    candidate_pairs = [
        pair
        for left, right in tiles
        for pair in (product(left, right) if right else combinations(left, 2))
    ]
    expected = [
        [a, b]
        for a, b in combinations(cluster_by_node, 2)
        if not cluster_by_node[a] == cluster_by_node[b] == 7
    ]
    assert sorted(map(sorted, candidate_pairs)) == expected


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_counts = []

    def open_tiles_spy(entries, fields):
        tiles = open_tiles(entries, fields)
        tile_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_duplicates, "open_tiles", open_tiles_spy)
    base_words = generate_text(60, 300).split()
    # Every edit is shared by several copies, so no two of the 435 documents collapse into one node.
    edits = combinations(range(5, 300, 10), 2)
    texts = [
        " ".join(
            "edit" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )
        for edit_positions in edits
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*texts, generate_text(61, 300)]), block_entries=32
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, len(texts)]
    assert max(tile_counts) <= 30


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_test_table(sample_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force_near_duplicates(texts, 4, 0.85),
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    documents = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    rows = deduplicated_df.collect()
    assert sorted(row.doc_id for row in rows) == [-9, 1, 3, 4, 5, 6, 7, 8, 2**63 - 1]
    assert set(rows) <= set(documents.collect())


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé \t\n\x0b\x1c ", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hash_counts_match_distinct_shingle_counts(texts, width):
    hashes, sizes = compute_shingle_sets(pa.array(texts), width)
    expected = [make_shingles(text, width) for text in texts]
    assert sizes.tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(set().union(*expected))


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_in_memory_connected_components_match_reference(edges):
    nodes, roots = connected_components_in_memory(
        *np.array(edges, np.int64).reshape(-1, 2).T
    )
    assert dict(zip(nodes, roots, strict=True)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_iterative_contraction_handles_long_chain_and_star_graphs(spark):
    edges = [(i, i + 1) for i in range(150)] + [(5000, i) for i in range(1000, 1300)]
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "30"}):
        result = connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        )
    assert dict(result.collect()) == {
        node: 0 if node <= 150 else 1000 for edge in edges for node in edge
    }
