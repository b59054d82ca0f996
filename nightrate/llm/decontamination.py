"""Detect benchmark questions and answers in documents using a single Aho-Corasick automaton.

Texts are normalised to lowercase words without punctuation. Each benchmark word is encoded as one symbol, and each
word n-gram becomes one pattern. Runs of in-vocabulary words in a document are encoded with the same symbols and
scanned once. Match positions are word indices, which are then mapped back to offsets in the original text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    lit,
    regexp_count,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from nightrate.functions.columns import column
from nightrate.llm.rows import make_text_udf, text_of, temp_column_name, pack_row
from nightrate.llm.words import WORD_PATTERN
from nightrate.operators.ranking import with_running_totals
from nightrate.plans.staging import stage_table

WINDOW_WORDS = 10
# Limits the size of the automaton, which uses about 600 bytes per word in every Python worker.
AUTOMATON_WORDS = 500_000

_SCAN_RESULT_SCHEMA = (
    "n_words bigint, item_ids array<string>, "
    "stretches array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>"
)
_WORD = re.compile(WORD_PATTERN)
_BYTE_NORMALIZATION_TABLE = bytes(
    code if _WORD.match(chr(code)) else ord(" ") for code in range(256)
).lower()


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add or replace the `n_words`, `n_hit`, `item_ids` and `spans` columns without shuffling the documents.

    A word counts as a hit if it is part of an n-gram of `window` words that also occurs in one of the `item_texts`,
    such as a question or its answer. A shorter item text forms a single n-gram, and one without words is ignored.
    `item_ids` lists the IDs of the matched items as sorted strings; an item with a null ID produces hits but is not
    listed. `spans` holds the contiguous runs of hits as zero-based, end-exclusive code point offsets.

    A null text has no words. Texts are never truncated, duplicate documents get identical results, duplicate items
    count once, and an empty benchmark matches nothing. A benchmark larger than `AUTOMATON_WORDS` words is split into
    chunks of that size with one scan per chunk, which does not change the result.
    """
    scan_cols = []
    for items in _partition_benchmark(benchmark, item_id, item_texts):
        if scan_cols:
            # Materialise the previous scan so that no task has to load two automata.
            documents = stage_table(documents, "scanned")
        scan_cols.append(temp_column_name())
        documents = documents.withColumn(
            scan_cols[-1], _scan_column(items, window, text_of(text))
        )
    scans = array(*scan_cols)
    spans = (
        _merge_spans(flatten(scans["stretches"]))
        if len(scan_cols) > 1
        else scans[0]["stretches"]
    )
    result_cols = {
        "n_words": scans[0]["n_words"],
        "n_hit": aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["last"] - span["first"] + 1,
        ),
        "item_ids": sort_array(array_distinct(flatten(scans["item_ids"]))),
        "spans": transform(spans, lambda span: span.dropFields("first", "last")),
    }
    return documents.withColumns(result_cols).drop(*scan_cols)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: object
) -> DataFrame:
    """Return the rows, unchanged, for which `find_contamination` reports no hits with the given options."""
    packed = documents.select(pack_row(documents), column(text).alias("text"))
    return (
        find_contamination(packed, benchmark, **options)
        .filter(col("n_hit") == 0)
        .select("row.*")
    )


def _partition_benchmark(
    benchmark: DataFrame, item_id: str, item_texts: Sequence[str]
) -> list[DataFrame]:
    """Split the distinct item texts that have words into chunks exceeding `AUTOMATON_WORDS` by less than one item."""
    n_words = regexp_count("text", lit(WORD_PATTERN))
    texts = explode(array(*map(text_of, item_texts))).alias("text")
    items = (
        benchmark.select(column(item_id).cast("string").alias("id"), texts)
        .filter(n_words > 0)
        .distinct()
    )
    with_totals = with_running_totals(items, {"n_so_far": n_words}, ["id", "text"])
    chunk_id = floor((col("n_so_far") - 1) / AUTOMATON_WORDS)
    [(max_chunk_id,)] = with_totals.agg(F.max(chunk_id)).collect()
    return [
        with_totals.filter(chunk_id == i).select("id", "text")
        for i in range((max_chunk_id or 0) + 1)
    ]


def _scan_column(items: DataFrame, window: int, text: Column) -> Column:
    matcher = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window)
    )
    return make_text_udf(
        lambda document: _scan(document, *matcher.value), _SCAN_RESULT_SCHEMA
    )(text)


def _merge_spans(spans: Column) -> Column:
    """Sort the word spans from multiple scans and merge those that are adjacent or overlap."""

    def merge_next(acc: Column, span: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        extended = previous.withField("last", span["last"]).withField(
            "end", span["end"]
        )
        return (
            when(previous["last"] >= span["last"], acc)
            .when(
                previous["last"] + 1 >= span["first"],
                array_append(F.slice(acc, 1, size(acc) - 1), extended),
            )
            .otherwise(array_append(acc, span))
        )

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_next)


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_BYTE_NORMALIZATION_TABLE).split()


def _build_automaton(
    items: Iterable[tuple[str | None, str]], window: int
) -> tuple[dict[bytes, str], ahocorasick.Automaton, int]:
    """Return the word-to-symbol map, an automaton of n-gram to (length, item IDs), and the minimum n-gram length."""
    symbols: dict[bytes, str] = {}
    item_ids_by_pattern = defaultdict(set)
    for item_id, text in items:
        encoded = "".join(
            symbols.setdefault(word, chr(1 + len(symbols))) for word in _tokenize(text)
        )
        for start in range(max(len(encoded) - window, 0) + 1):
            item_ids_by_pattern[encoded[start : start + window]].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in item_ids_by_pattern.items():
        automaton.add_word(pattern, (len(pattern), tuple(item_ids - {None})))
    automaton.make_automaton()
    return symbols, automaton, min(map(len, item_ids_by_pattern), default=window)


def _scan(
    text: str,
    symbols: dict[bytes, str],
    automaton: ahocorasick.Automaton,
    min_length: int,
) -> tuple:
    n_words, item_ids, spans = _match(_tokenize(text), symbols, automaton, min_length)
    offsets = [word.span() for word in _WORD.finditer(text)] if spans else []
    spans_with_offsets = [
        (first, last, offsets[first][0], offsets[last][1]) for first, last in spans
    ]
    return n_words, list(item_ids), spans_with_offsets


def _match(
    words: list[bytes],
    symbols: dict[bytes, str],
    automaton: ahocorasick.Automaton,
    min_length: int,
) -> tuple:
    """Return the word count, the matched item IDs, and the first and last word index of each matched span."""
    spans: list[tuple[int, int]] = []
    item_ids: set[str] = set()
    for start, encoded in _encode_candidate_runs(words, symbols, min_length):
        # Matches are ordered by end position, so a new match can only merge with the most recent spans.
        for end_index, (length, matched_ids) in automaton.iter(encoded):
            last = start + end_index
            first = last - length + 1
            while spans and spans[-1][1] >= first - 1:
                first = min(first, spans.pop()[0])
            spans.append((first, last))
            item_ids.update(matched_ids)
    return len(words), item_ids, spans


def _encode_candidate_runs(
    words: list[bytes], symbols: dict[bytes, str], min_length: int
) -> Iterator[tuple[int, str]]:
    """Yield the start index and encoding of each run of at least `min_length` in-vocabulary words.

    All matches fall within these runs. The automaton searches a node's edges linearly, and its root has an edge for
    nearly every benchmark word, so it is slowest on out-of-vocabulary words, which can never match.
    """
    start, n_words = 0, len(words)
    while (end := start + min_length) <= n_words:
        # Check backwards, since an out-of-vocabulary word rules out every start position up to its own.
        vocab_start = end
        while vocab_start > start and words[vocab_start - 1] in symbols:
            vocab_start -= 1
        if vocab_start > start:
            start = vocab_start
            continue
        while end < n_words and words[end] in symbols:
            end += 1
        yield start, "".join(map(symbols.get, words[start:end]))
        start = end + 1
