import os
from itertools import pairwise

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from nightrate.llm import queries
from nightrate.llm.token_counts import (
    TokenCounter,
    count_bpe_tokens,
    count_tokens,
    read_merge_ranks,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    edge_case_documents,
    read_test_table,
    make_documents_df,
)

SPACES = (" ", "  ", " " * 17, "▁", "\n", "\r", "\t")
FRAGMENTS = (
    *SPACES,
    "the",
    "ing",
    "aa",
    "<s>",
    "<unk>",
    "<0x0A>",
    ");",
    "1",
    "é",
    "梦",
)


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def test_token_counts_match_sentencepiece(model_path, library):
    counter = TokenCounter(read_merge_ranks(model_path))

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=30).map(
            "".join
        )
    )
    def assert_counts_match(text):
        assert counter.count(text) == len(library.encode(text))

    assert_counts_match()


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=40),
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 5)),
)
def test_heap_based_bpe_matches_naive_implementation(fragment, ranks):
    symbols = list(fragment)
    while merge_candidates := [
        (ranks[a + b], position)
        for position, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        _, position = min(merge_candidates)
        symbols[position : position + 2] = [symbols[position] + symbols[position + 1]]
    assert len(fragment) - count_bpe_tokens(fragment, ranks) == len(symbols)


def test_handles_edge_case_rows_and_empty_input(spark, model_path, library):
    rows = assert_preserves_edge_case_rows(
        count_tokens(edge_case_documents(spark), model_path), ["n_tokens"]
    )
    assert [row.n_tokens for row in rows] == [
        len(library.encode(row.text or "")) for row in rows
    ]
    assert count_tokens(make_documents_df(spark, []), model_path).collect() == []


def test_token_counts_match_sentencepiece_on_sample_data(spark, sample_dir, library):
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            (n_tokens := len(library.encode(row["text"]))),
            n_tokens > 4096,
        )
        for row in read_test_table(sample_dir, "documents")
    ]
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)
