from collections import Counter

import pytest

import corpus_pipeline
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.staging import stage_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    edge_case_documents,
    read_test_table,
)


def run_pipeline_stages(spark, documents, data_dir):
    """Run the stages in order and return their output rows, keyed by stage name."""
    input_dtypes, rows_by_stage = documents.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = stage_table(stage(spark, documents, data_dir), name)
        rows_by_stage[name] = documents.collect()
    return rows_by_stage


def reverse_words(text):
    """Reverse the word order of each line, leaving the last word in place.

    The result resembles the sample prose but contains no benchmark passage.
    """
    return "\n".join(
        " ".join(words[-2::-1] + words[-1:])
        for words in map(str.split, text.split("\n"))
    )


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(
    spark, sample_dir
):
    high_quality_ids = {
        label["doc_id"]
        for label in read_test_table(sample_dir, "labels")
        if label["quality"]
    }
    texts = [
        row["text"]
        for row in read_test_table(sample_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    clean_texts = [reverse_words(text) for text in texts if len(text) > 2000][:12]
    benchmark_text = read_test_table(sample_dir, "benchmark")[0]["text"]
    injected_documents = {
        100: clean_texts[0].upper().replace(" ", "!! "),
        101: clean_texts[1],
        102: clean_texts[2] + " One more sentence.",
        103: f"{clean_texts.pop()}\n{benchmark_text}",
    }
    documents = dict(enumerate(clean_texts)) | injected_documents
    rows = [
        (doc_id, text, "en", f"src{doc_id % 2}", len(text))
        for doc_id, text in documents.items()
    ]
    rows_by_stage = run_pipeline_stages(
        spark, create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA), sample_dir
    )
    dropped_ids = {
        name: documents.keys() - {row.doc_id for row in stage_rows}
        for name, stage_rows in rows_by_stage.items()
    }
    assert dropped_ids["quality"] == {100}
    assert dropped_ids["near_duplicates"] == {100, 101, 102}
    assert dropped_ids["decontamination"] == {100, 101, 102, 103}
    n_words = {
        name: sum(len(row.text.split()) for row in stage_rows)
        for name, stage_rows in rows_by_stage.items()
    }
    assert n_words["mixing"] == pytest.approx(1.5 * n_words["decontamination"], abs=1)
    assert all(row.n_chars == len(row.text) for row in rows_by_stage["mixing"])
    assert Counter(row[:5] for row in rows_by_stage["sharding"]) == Counter(
        map(tuple, rows_by_stage["mixing"])
    )


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, small_dir):
    sharded_rows = run_pipeline_stages(spark, edge_case_documents(spark), small_dir)[
        "sharding"
    ]
    passthrough_columns = set(CONFLICTING_COLUMNS) - {"shard", "n_bytes"}
    assert sharded_rows and all(
        row[name] == "mine" for row in sharded_rows for name in passthrough_columns
    )


def test_handles_empty_input(spark, small_dir):
    assert not any(
        run_pipeline_stages(
            spark, create_small_dataframe(spark, [], DOCUMENTS_SCHEMA), small_dir
        ).values()
    )


def test_pipeline_end_to_end(spark, small_dir):
    counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()
    )
    assert (
        set(counts.values()) == {1, 2}
        and 0.5 < len(counts) / len(read_test_table(small_dir, "documents")) < 0.9
    )
