import base64

import pytest
import xxhash
from pyspark.sql.functions import col

from nightrate.llm.fingerprints import (
    SKETCH_CELLS,
    compare_fingerprints,
    compare_versions,
    filter_paragraphs_by_digest,
    with_fingerprint,
)
from nightrate.plans.limits import create_small_dataframe
from tests.helpers import physical_plan
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    generate_text,
    make_documents_df,
)


def make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {i}" for i in range(start, stop))


def expected_paragraph_hashes(text: str | None) -> set[int]:
    paragraphs = {line.strip() for line in (text or "").encode().splitlines()} - {b""}
    return {
        int.from_bytes(xxhash.xxh3_64_digest(paragraph), signed=True)
        for paragraph in paragraphs
    }


def make_version_pairs_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "old string, new string")


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    pairs = [
        (make_paragraphs(0, 300), make_paragraphs(shift, 300 + shift // 2))
        for shift in range(0, 300, 3)
    ]
    pairs += [
        (generate_text(seed, 400), generate_text(seed, 200 + 9 * seed))
        for seed in range(40)
    ]
    pairs += [
        (None, None),
        ("", "a"),
        ("a\na\n\n b \r\n", "b\na"),
        (make_paragraphs(0, 20_000), None),
    ]
    for row in compare_versions(
        make_version_pairs_df(spark, pairs), "old", "new"
    ).collect():
        old = expected_paragraph_hashes(row.old)
        new = expected_paragraph_hashes(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)


def test_sketch_size_scales_with_diff_size_not_text_size(spark):
    pairs = [
        (make_paragraphs(0, 5000), make_paragraphs(1, 5001)),
        (make_paragraphs(0, 200), make_paragraphs(200, 400)),
    ]
    similar, different = compare_versions(
        make_version_pairs_df(spark, pairs), "old", "new"
    ).collect()
    assert similar.n_cells == SKETCH_CELLS
    assert 400 < different.n_cells <= 1600


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    pairs = [
        (make_paragraphs(0, 900), make_paragraphs(2, 901)),
        (make_paragraphs(0, 900), make_paragraphs(500, 900)),
        (None, "a"),
    ]
    fingerprints_df = with_fingerprint(
        with_fingerprint(make_version_pairs_df(spark, pairs), "old", "old"),
        "new",
        "new",
    )
    fingerprints_df = fingerprints_df.union(
        make_version_pairs_df(spark, [(None, None)])
    )
    small_diff, large_diff, old_null, both_null = compare_fingerprints(
        fingerprints_df, "old", "new"
    ).collect()
    assert (set(small_diff.removed), set(small_diff.added)) == (
        expected_paragraph_hashes(make_paragraphs(0, 2)),
        expected_paragraph_hashes(make_paragraphs(900, 901)),
    )
    assert (large_diff.removed, large_diff.likeness) == (None, None)
    assert (set(old_null.added), both_null.likeness) == (
        expected_paragraph_hashes("a"),
        1,
    )


def test_decoding_fails_on_false_pure_cell(spark):
    cells = base64.b64decode(
        with_fingerprint(make_documents_df(spark, ["a"])).first().fingerprint
    )
    # Corrupt the sketch by rotating it one cell, so removing a digest never clears the cell that holds it.
    corrupted = base64.b64encode(cells[16:] + cells[:16]).decode()
    assert (
        compare_fingerprints(
            make_version_pairs_df(spark, [(corrupted, None)]), "old", "new"
        )
        .first()
        .removed
        is None
    )


def test_filter_by_digest_returns_changed_paragraphs(spark):
    diff_df = compare_versions(
        make_version_pairs_df(
            spark, [(make_paragraphs(0, 50), make_paragraphs(3, 51))]
        ),
        "old",
        "new",
    )
    paragraph_cols = (
        filter_paragraphs_by_digest(col("old"), col("removed")),
        filter_paragraphs_by_digest(col("new"), col("added")),
    )
    assert tuple(diff_df.select(*paragraph_cols).first()) == (
        make_paragraphs(0, 3).split("\n"),
        ["paragraph 50"],
    )


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    rows = assert_preserves_edge_case_rows(
        with_fingerprint(edge_case_documents(spark)), ["fingerprint"]
    )
    pairs = {
        (frozenset(expected_paragraph_hashes(row.text)), row.fingerprint)
        for row in rows
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_handles_empty_input_without_shuffle(spark):
    diff_df = compare_versions(
        with_fingerprint(make_documents_df(spark, [])), "text", "text"
    )
    assert diff_df.collect() == [] and "Exchange" not in physical_plan(diff_df)


def test_cell_count_must_be_multiple_of_three(spark):
    with pytest.raises(ValueError, match="multiple of 3"):
        with_fingerprint(make_documents_df(spark, []), cells=10)
