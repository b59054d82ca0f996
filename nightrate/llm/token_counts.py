"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without materializing them.

A text starts as one symbol per character, or per byte for out-of-vocabulary characters. A heap holds the adjacent
symbol pairs that form a vocabulary piece, and a linked list tracks adjacency. The best-ranked pair is merged until none
remain, and the token count is the initial number of symbols minus the number of merges.

No merge can cross a character bigram that occurs in no piece. Splitting the text at those boundaries preserves the
count and yields short fragments whose counts are worth caching.
"""

import heapq
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nightrate.errors import InputError
from nightrate.llm.rows import text_of

MAX_CACHED_FRAGMENTS = 1_000_000
MAX_CACHED_FRAGMENT_LENGTH = 48

_SPACE_MARK = "▁"
_SPACES_AND_WORD = re.compile(" *[^ ]+| +")
_PROBE_TEXT = "  Unbelievably,  the ﬁrst\tguests' 1,024 reservations\r\nwere Ａ-rated: \U0001f9a9 <s> "


def count_tokens(
    documents: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add or replace `n_tokens`, the SentencePiece token count of the full text, excluding BOS and EOS tokens.

    `model_path` is a local file on the driver; only its vocabulary is broadcast to the executors. Null and empty
    texts have no tokens, and strings such as `<s>` are treated as plain text. Rows are processed independently, so
    duplicates get equal counts and there is no shuffle. A word of n characters takes O(n log n) time at any length.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_merge_ranks(model_path))

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(ranks.value)
        for texts in batches:
            yield pa.array(
                [counter.count(value.as_py()) for value in texts], pa.int64()
            )

    return documents.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "bigint")(text_of(text))
    )


def read_merge_ranks(model_path: str) -> dict[str, float]:
    """Load the rank of every mergeable piece. Lower ranks merge first.

    Only BPE models with byte fallback, no normalization and no pieces spanning word boundaries are supported.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_path).read_bytes()
    )
    ranks = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    }
    if (
        model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK)
        or any(
            " " in piece.lstrip(" ") or not ranks.keys() >= set(piece)
            for piece in ranks
        )
        or TokenCounter(ranks).count(_PROBE_TEXT) != len(model.encode(_PROBE_TEXT))
    ):
        raise InputError(
            f"{model_path} is not a byte-pair model with byte fallback and without normalisation"
        )
    return ranks


class TokenCounter(dict):
    """Cache of token counts by fragment, computed on first access and cleared when full."""

    def __init__(self, ranks: dict[str, float]) -> None:
        super().__init__()
        self.ranks = ranks
        self.neighbours = {pair for piece in ranks for pair in pairwise(piece)}

    def count(self, text: str) -> int:
        """Count the tokens in a text, prepending a space as the model does."""
        if not text:
            return 0
        return sum(
            map(
                self.__getitem__,
                _SPACES_AND_WORD.findall(" " + text.replace(_SPACE_MARK, " ")),
            )
        )

    def __missing__(self, fragment: str) -> int:
        if len(fragment) == 1:
            n_tokens = 1 if fragment in self.ranks else len(fragment.encode())
        elif self.neighbours.issuperset(pairwise(fragment)):
            n_tokens = len(fragment) - count_bpe_tokens(fragment, self.ranks)
        else:
            split_points = [
                pos
                for pos, pair in enumerate(pairwise(fragment), 1)
                if pair not in self.neighbours
            ]
            n_tokens = sum(
                self[fragment[start:end]]
                for start, end in pairwise([0, *split_points, len(fragment)])
            )
        if len(self) >= MAX_CACHED_FRAGMENTS:
            self.clear()
        if len(fragment) <= MAX_CACHED_FRAGMENT_LENGTH:
            self[fragment] = n_tokens
        return n_tokens


def count_bpe_tokens(fragment: str, ranks: dict[str, float]) -> int:
    """Repeatedly merge the lowest-ranked adjacent pair (leftmost on ties) and return the number of merges.

    A symbol is identified by the offset of its first character. A heap entry stores the start and end offsets of
    its two symbols, and is stale if they no longer match the linked list.
    """
    length, get_rank = len(fragment), ranks.get
    next_pos = list(range(1, length + 1))
    prev_pos = list(range(-1, length))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(length - 1)
        if (rank := get_rank(fragment[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heapq.heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        if left > 0 and (rank := get_rank(fragment[prev_pos[left] : end])) is not None:
            heapq.heappush(heap, (rank, prev_pos[left], left, end))
        if (
            end < length
            and (rank := get_rank(fragment[left : next_pos[end]])) is not None
        ):
            heapq.heappush(heap, (rank, left, end, next_pos[end]))
    return n_merges
