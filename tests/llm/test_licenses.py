import random

import pytest

from nightrate.errors import InputError
from nightrate.llm import queries, sql
from nightrate.llm.license_templates import TEMPLATES, Template
from nightrate.llm.licenses import scan_licenses
from tests.helpers import assert_matches_sql, physical_plan
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    generate_text,
    make_documents_df,
)


def run_license_scan(spark, texts, *templates, **options):
    return (
        scan_licenses(
            make_documents_df(spark, texts), templates or TEMPLATES, **options
        )
        .orderBy("doc_id")
        .collect()
    )


def test_indexed_scan_matches_brute_force(spark):
    template_texts = ("[a b]", "[a] c [b b]", "d [c]", "[b a d c a]", "[a a]")
    patterns = (
        ("a", "b"),
        ("a", None, "b", "b"),
        (None, "c"),
        ("b", "a", "d", "c", "a"),
        ("a", "a"),
    )
    rng = random.Random(3)
    word_lists = [rng.choices("abcd", k=rng.randrange(60)) for _ in range(200)]
    rows = run_license_scan(
        spark,
        map(" ".join, word_lists),
        *[Template("x", text) for text in template_texts],
        min_score=0,
    )
    for words, row in zip(word_lists, rows, strict=True):
        word_by_position = dict(enumerate(words))
        expected = [
            (start, template_index)
            for start in range(-5, len(words))
            for template_index, pattern in enumerate(patterns)
            if all(
                word is None or word_by_position.get(start + offset) == word
                for offset, word in enumerate(pattern)
            )
        ]
        assert [(match.start, match.template) for match in row.matches] == expected


def test_each_template_matches_its_text_at_end_of_long_document(spark):
    filler = generate_text(1, 3000)
    rows = run_license_scan(
        spark, [f"{filler} {template.wording.upper()}" for template in TEMPLATES]
    )
    assert [(row.labels, row.score) for row in rows] == [
        ([template.label], 1) for template in TEMPLATES
    ]


def test_key_phrases_are_required_and_other_mismatches_lower_score(spark):
    texts = [
        "you may copy this if you like",
        "we may copy that if we like",
        "you may sell this if you like",
    ]
    exact, reworded, unmatched = run_license_scan(
        spark, texts, Template("own", "you [may copy] this [if] you like")
    )
    assert exact.score == 1 > reworded.score > 0.5 and (
        unmatched.labels,
        unmatched.score,
    ) == ([], 0)


def test_matches_whole_words_with_ascii_only_case_folding(spark):
    texts = ["CC_BY-NC, cc by nc", "acc by nc", "cc by ncé", "cc by nc"]
    texts += ["Apache License Version 20", "under the MİT license"]
    assert [len(row.matches) for row in run_license_scan(spark, texts)] == [
        2,
        0,
        0,
        0,
        0,
        0,
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = assert_preserves_edge_case_rows(
        scan_licenses(edge_case_documents(spark)),
        ["n_words", "matches", "labels", "score"],
    )
    assert all((row.labels, row.score) == ([], 0) for row in rows)
    assert all((row.n_words > 0) == bool((row.text or "").strip()) for row in rows)
    assert run_license_scan(spark, []) == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(InputError, match="key phrase"):
        run_license_scan(spark, [], Template("vague", "no brackets here"))


def test_license_findings_match_sql_without_python_udfs_or_shuffle(spark, sample_dir):
    result = queries.license_findings(spark, sample_dir)
    assert_matches_sql(
        result.drop("labels", "score"), sample_dir, sql.BASE_LICENSE_PHRASES_SQL
    )
    assert {"gpl-3", "all-rights-reserved", "mit", ""} <= {
        row.labels for row in result.collect()
    }
    assert not any(
        name in physical_plan(result)
        for name in ("Python", "Arrow", "Pandas", "Exchange")
    )
    assert physical_plan(result).count("regexp_extract_all") == 1
