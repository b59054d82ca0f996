from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.llm import queries
from nightrate.llm.mixing import mix_sources, allocate_token_budget
from nightrate.llm.slots import SamplingSchedule, permute
from nightrate.plans.limits import create_small_dataframe
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_documents, read_test_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def reference_budget_allocation(sizes, weights, budget, max_epochs):
    capped: set[int] = set()
    while len(capped) < len(sizes):
        remaining_budget = budget * sum(sizes) - sum(
            max_epochs * sizes[i] for i in capped
        )
        remaining_weight = sum(weights) - sum(weights[i] for i in capped)
        targets = {
            i: remaining_budget * weight / remaining_weight
            for i, weight in enumerate(weights)
            if i not in capped
        }
        if not (
            over_cap := {
                i for i, target in targets.items() if target > max_epochs * sizes[i]
            }
        ):
            return [targets.get(i, max_epochs * size) for i, size in enumerate(sizes)]
        capped |= over_cap
    return [max_epochs * size for size in sizes]


def numbered_words():
    """Return document rows whose words are ``doc_id:position``, so each word can be traced through a mix."""
    sources = ("big", "big", "big", "small", None, "unwanted")
    return [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(doc_id * 7 % 53)),
            sources[doc_id % 6],
        )
        for doc_id in range(120)
    ]


def small_mix(documents):
    return mix_sources(
        documents,
        {"big": 1, "small": 5, None: 0.7},
        1.0,
        2,
        block_tokens=16,
        blocks_per_shard=20,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), min_size=1),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_budget_allocation_matches_iterative_redistribution(sources, budget):
    sizes, weights = zip(*sources, strict=True)
    targets = [
        float(target) for target in allocate_token_budget(sizes, weights, budget, 2)
    ]
    assert targets == pytest.approx(
        reference_budget_allocation(sizes, weights, budget, 2), abs=1e-9
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 256, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 17 or permutations[0] != permutations[1]


def test_shards_are_full_and_source_counts_vary_around_weights():
    schedule = SamplingSchedule(
        np.array([90_000, 10_005, 0]), np.array([45_000, 15_000, 0]), 10, 100, seed=1
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.n_shards))
    ).to_pandas()
    assert slots.groupby("source_no")["length"].sum().tolist() == [45_000, 15_000]
    assert (
        not slots.duplicated(["source_no", "epoch", "block"]).any()
        and not slots.duplicated(["shard", "slot"]).any()
    )
    full_shard_slots = slots[slots["shard"] < 60]
    assert (full_shard_slots.groupby("shard").size() == 100).all()
    assert (
        2
        < full_shard_slots[full_shard_slots["source_no"] == 1]
        .groupby("shard")
        .size()
        .std()
        < 10
    )


def test_word_counts_are_consistent_across_blocks_documents_and_usage(spark):
    rows = numbered_words()
    mix = small_mix(create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    tokens_by_document = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert {row.doc_id: row.taken for row in usage if row.taken} == tokens_by_document
    assert all(len(block.text.split()) == block.n_tokens for block in blocks)
    assert sum(block.n_tokens != 16 for block in blocks) <= 5
    repeats_by_source = defaultdict(set)
    for _, text, source in rows:
        repeats_by_source[source] |= {word_counts[word] for word in text.split()}
    assert repeats_by_source == {
        "big": {0, 1},
        "small": {2},
        None: {1, 2},
        "unwanted": {0},
    }


def test_slots_are_never_broadcast(spark):
    plan = physical_plan(
        small_mix(
            create_small_dataframe(spark, numbered_words(), DOCUMENTS_SCHEMA)
        ).pieces
    )
    assert "SortMergeJoin [source_no" in plan


def test_mix_is_independent_of_partitioning(spark, request):
    documents = create_small_dataframe(spark, numbered_words(), DOCUMENTS_SCHEMA)
    expected = small_mix(documents).pieces.collect()
    request.getfixturevalue("tight_limits")
    assert_same_rows(small_mix(documents.repartition(3)).pieces, expected)


def test_mix_usage_meets_source_targets_on_sample_data(spark, small_dir):
    documents = {row["doc_id"]: row for row in read_test_table(small_dir, "documents")}
    rows = queries.mix_usage(spark, small_dir).collect()
    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in rows:
        assert (
            row.size == len(documents[row.doc_id]["text"].encode().split())
            and row.taken <= 2 * row.size
        )
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    sources = sorted(source_sizes)
    weights = [(3, 1, 2)[i % 3] for i in range(len(sources))]
    targets = dict(
        zip(
            sources,
            reference_budget_allocation(
                [source_sizes[source] for source in sources], weights, 1.5, 2
            ),
            strict=True,
        )
    )
    assert len(rows) == len(documents)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert all(row.source_size == source_sizes[row.source] for row in rows)
    assert all(
        abs(sampled_tokens[source] - targets[source]) <= 0.5 for source in sources
    )


def test_handles_edge_case_rows(spark):
    documents = edge_case_documents(spark)
    mix = mix_sources(documents, [1], budget=2, max_epochs=2)
    usage = mix.usage().collect()
    mixed_df = mix.documents()
    assert len(usage) == 10 and all(row.taken == 2 * row.size for row in usage)
    assert mixed_df.columns == documents.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == {
        row.doc_id: 2 for row in usage if row.size
    }
    assert set(rows) <= set(documents.collect()) and all(
        rows[0][name] == "mine" for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_produces_no_blocks(spark, rows):
    mix = queries.build_standard_mix(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA)
    )
    assert_same_rows(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(rows))
    assert mix.blocks().collect() == []
