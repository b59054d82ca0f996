from collections import Counter, defaultdict

from pyspark.sql.functions import col, lit, xxhash64

from nightrate.llm import queries
from nightrate.llm.sharding import assign_shards, shard_documents, write_shards
from nightrate.plans.limits import BROADCAST_BYTES_SETTING, create_small_dataframe
from tests.helpers import physical_plan, session_settings
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    read_test_table,
    make_documents_df,
)


def reference_shard_assignments(documents, max_bytes):
    def split_bucket(prefix, rows):
        if len(rows) <= 1 or sum(size for _, _, size in rows) <= max_bytes:
            return {doc_id: f"s{prefix}" for doc_id, _, _ in rows}
        child_assignments = [
            split_bucket(
                prefix + bit, [row for row in rows if row[1][len(prefix)] == bit]
            )
            for bit in "01"
        ]
        return child_assignments[0] | child_assignments[1]

    hashed_rows = documents.select(
        "doc_id", xxhash64("doc_id", "text"), "text"
    ).collect()
    return split_bucket(
        "",
        [
            (doc_id, f"{row_hash % 2**64:064b}", len(text.encode()) + 1)
            for doc_id, row_hash, text in hashed_rows
        ],
    )


def collect_shard_assignments(documents, max_bytes):
    return dict(assign_shards(documents, max_bytes).select("doc_id", "shard").collect())


def test_only_oversized_buckets_are_split(spark, either_method):
    documents = make_documents_df(
        spark, ["é" * (3000 if i % 9 == 0 else i % 70) for i in range(600)]
    )
    assert collect_shard_assignments(documents, 2000) == reference_shard_assignments(
        documents, 2000
    )


def test_adding_documents_only_splits_existing_shards(spark):
    before, after = (
        collect_shard_assignments(make_documents_df(spark, ["text"] * n), 200)
        for n in (500, 640)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert (
        0
        < sum(after[doc_id] == shard for doc_id, shard in before.items())
        < len(before)
    )


def test_compact_shard_lookup_avoids_shuffling_documents(spark):
    documents = spark.range(200_000).select(
        col("id").alias("doc_id"), lit("nine byte").alias("text")
    )
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "10000"}):
        assigned_df = assign_shards(documents, 1000)
    assert "Exchange hashpartitioning" not in physical_plan(assigned_df)
    assignments = dict(assigned_df.select("doc_id", "shard").collect())
    assert len(set(assignments.values())) > 2500
    assert assignments == reference_shard_assignments(documents, 1000)


def test_duplicate_rows_are_split_across_overflow_shards(spark):
    rows = (
        [(doc_id, "some text") for doc_id in range(200)]
        + [(7, "the same row")] * 100
        + [(None, None)] * 250
    )
    rows_by_shard = defaultdict(list)
    for row in assign_shards(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"), 100
    ).collect():
        rows_by_shard[row.shard].append(row)
    assert Counter(
        (row.doc_id, row.text)
        for shard_rows in rows_by_shard.values()
        for row in shard_rows
    ) == Counter(rows)
    assert (
        max(
            sum(row.n_bytes for row in shard_rows)
            for shard_rows in rows_by_shard.values()
        )
        <= 100
    )


def test_handles_edge_case_rows(spark):
    rows = assert_preserves_edge_case_rows(
        shard_documents(edge_case_documents(spark), 1000), ["shard", "n_bytes"]
    )
    for shard in {row.shard for row in rows}:
        sizes = [row.n_bytes for row in rows if row.shard == shard]
        assert sum(sizes) <= 1000 or len(sizes) == 1


def test_writes_one_file_per_shard(spark, small_dir, tmp_path):
    documents = queries.read_table(spark, small_dir, "documents")
    manifest = write_shards(shard_documents(documents, 60_000), str(tmp_path)).collect()
    [shards_dir] = tmp_path.glob("v*/shards")
    written_partitions = [file.parent.name for file in shards_dir.glob("*/*.parquet")]
    assert sorted(written_partitions) == sorted(
        f"shard={row.shard}" for row in manifest
    )
    assert len(manifest) > 8 and all(row.n_bytes <= 60_000 for row in manifest)
    assert sorted(
        spark.read.parquet(str(shards_dir)).select(documents.columns).collect()
    ) == sorted(documents.collect())


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(
            shard_documents(make_documents_df(spark, [])), str(tmp_path)
        ).collect()
        == []
    )


def test_shards_sample_data_without_python_udfs(spark, small_dir):
    result = queries.document_shards(spark, small_dir)
    assert result.count() == len(read_test_table(small_dir, "documents"))
    assert not any(
        name in physical_plan(result) for name in ("Python", "Arrow", "Pandas")
    )
