import random
from itertools import product
from unittest.mock import Mock

import pytest

from nightrate.llm import decontamination, queries, sql
from nightrate.llm.decontamination import drop_contaminated, find_contamination
from nightrate.plans.limits import create_small_dataframe
from tests.helpers import assert_matches_sql, physical_plan
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    generate_text,
    make_documents_df,
)


def make_benchmark_df(spark, items):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def collect_contamination(spark, texts, items, **options):
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), **options
    )
    return result_df.orderBy("doc_id").collect()


@pytest.mark.parametrize(
    "automaton_words", [1000, 25], ids=["one automaton", "benchmark in parts"]
)
def test_automaton_matches_brute_force_ngram_search(
    spark, monkeypatch, automaton_words
):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    rng = random.Random(4)
    items = {
        item_id: rng.choices("abcde", k=rng.randint(2, 9)) for item_id in range(12)
    }
    documents = [rng.choices("abcdef", k=rng.randrange(120)) for _ in range(150)]
    rows = collect_contamination(
        spark,
        map(" ".join, documents),
        [(item_id, ", ".join(words)) for item_id, words in items.items()],
        window=4,
    )
    for words, row in zip(documents, rows, strict=True):
        matched_positions, matched_ids = set(), set()
        for item_id, item in items.items():
            ngram_size = min(len(item), 4)
            ngrams = [
                item[start : start + ngram_size]
                for start in range(len(item) - ngram_size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + ngram_size] in ngrams:
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(matched_positions),
            sorted(matched_ids),
        )
        assert {
            offset // 2 for span in row.spans for offset in range(span.start, span.end)
        } == matched_positions


def test_automaton_skips_runs_too_short_to_match():
    symbols, automaton, *rest = decontamination._build_automaton(
        [("1", "a b c d")], window=3
    )
    automaton_spy = Mock(wraps=automaton)
    scan_result = decontamination._scan(
        "a b x x c d x d a b c x d", symbols, automaton_spy, *rest
    )
    assert scan_result == (13, ["1"], [(8, 10, 16, 21)])
    assert [len(call.args[0]) for call in automaton_spy.iter.call_args_list] == [4]


@pytest.mark.parametrize("items", [["aab"], ["aab", "ba"], ["aaa", "b"]], ids=" ".join)
def test_finds_matches_around_out_of_vocabulary_words(spark, items):
    texts = [
        "".join(letters)
        for n_words in range(8)
        for letters in product("abx", repeat=n_words)
    ]
    rows = collect_contamination(
        spark, map(" ".join, texts), enumerate(map(" ".join, items))
    )
    for text, row in zip(texts, rows, strict=True):
        matches = [
            range(start, start + len(item))
            for item in items
            for start in range(len(text))
            if text.startswith(item, start)
        ]
        matched_positions = set().union(*matches)
        matched_ids = [
            str(item_id) for item_id, item in enumerate(items) if item in text
        ]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(text),
            len(matched_positions),
            matched_ids,
        )
        assert {
            offset // 2 for span in row.spans for offset in range(span.start, span.end)
        } == matched_positions


def test_handles_null_blank_and_duplicate_texts(spark):
    rows = collect_contamination(
        spark, [None, "", " ?! ", "a", "a b", "a b", "a\x00\x01b"], [(1, "a b")]
    )
    assert [(row.n_words, row.n_hit) for row in rows] == [(0, 0)] * 3 + [(1, 0)] + [
        (2, 2)
    ] * 3


def test_span_offsets_refer_to_original_text(spark):
    # Synthetic question-answer benchmark item.
    items = [("q1", "What colour is the café's door?", "Bright green")]
    benchmark_df = create_small_dataframe(
        spark, items, "item_id string, question string, answer string"
    )
    text = "🦩🦩 Ünï: WHAT  colour -- is the\ncafé's door?! Nobody knows; bright_GREEN, or bright greenish."
    [row] = find_contamination(
        make_documents_df(spark, [text]),
        benchmark_df,
        item_texts=["question", "answer"],
    ).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHAT  colour -- is the\ncafé's door",
        "bright_GREEN",
    ]
    assert (row.n_hit, row.item_ids) == (9, ["q1"])


def test_handles_null_blank_and_duplicate_benchmark_items(spark):
    items = [(10, "a b"), (10, "a b"), (9, "A B"), (None, "d"), (3, None), (4, " ?! ")]
    [row] = collect_contamination(spark, ["a b c d"], items)
    assert (row.n_hit, row.item_ids) == (3, ["10", "9"])


def test_handles_vocabulary_exceeding_16_bit_ids(spark):
    words = [f"w{i}" for i in range(70_000)]
    texts = [
        " ".join(words[start : start + 10]) for start in (0, 55_290, 65_530, 69_990)
    ]
    texts.append(" ".join(words[:9] + [words[65_536 + 9]]))
    assert [
        row.n_hit for row in collect_contamination(spark, texts, [(1, " ".join(words))])
    ] == [10, 10, 10, 10, 0]


def test_handles_edge_case_rows(spark):
    documents_df = edge_case_documents(spark)
    benchmark_df = make_benchmark_df(
        spark, [(1, generate_text(7, 30_000)[-200:]), (2, generate_text(1, 80)[:150])]
    )
    assert_preserves_edge_case_rows(
        find_contamination(documents_df, benchmark_df), ["n_words", "n_hit"]
    )
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert decontaminated_df.collect() == [
        row for row in documents_df.collect() if row.doc_id not in (1, 2, 7)
    ]


def test_handles_empty_inputs(spark):
    assert collect_contamination(spark, [], [(1, "a")]) == []
    assert [
        (row.n_words, row.n_hit) for row in collect_contamination(spark, ["a b"], [])
    ] == [(2, 0)]


def test_contamination_report_matches_sql_in_single_scan(spark, small_dir):
    result_df = queries.contamination_report(spark, small_dir)
    assert_matches_sql(result_df, small_dir, sql.CONTAMINATION_REPORT_SQL)
    assert result_df.filter("contaminated").count() > 0
    plan = physical_plan(result_df)
    assert (
        "Exchange" not in plan
        and plan.count("each_text") == 1
        and "source#" not in plan
    )
