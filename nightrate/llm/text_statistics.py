"""Language-agnostic text statistics used for quality scoring."""

import math
import unicodedata
from collections import Counter
from itertools import count

import numpy as np

from nightrate.llm.arrays import distinct

CHARACTER_KINDS = ("lower", "upper", "digit", "space", "sentence_mark", "symbol")
STATISTICS = (
    "log_characters",
    "log_words",
    "mean_word_length",
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "short_word_share",
    "long_word_share",
    "alphabetic_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "finished_line_share",
)

_SHORT_WORD, _LONG_WORD = 3, 20
_SENTENCE_MARKS = ".,;:'\"-()’“”«»、。，"
_LINE_ENDINGS = tuple('.!?"”。！？')
_TRIGRAM_HASH_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


def classify_character(character: str) -> int:
    """Return the character's index in `CHARACTER_KINDS`. Caseless letters and combining marks count as lowercase."""
    category = unicodedata.category(character)
    if category[0] in "LM":
        kind = "upper" if category == "Lu" else "lower"
    elif character in _SENTENCE_MARKS:
        kind = "sentence_mark"
    else:
        kind = (
            "digit"
            if category[0] == "N"
            else "space" if character.isspace() else "symbol"
        )
    return CHARACTER_KINDS.index(kind)


_COMMON_KINDS = np.array(
    [classify_character(chr(code)) for code in range(0x800)], np.uint8
)


def text_statistics(text: str) -> list[float]:
    """Compute the `STATISTICS` over the full text. Return all zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    first_index_by_word: dict[str, int] = {}
    word_ids = np.fromiter(
        map(first_index_by_word.setdefault, words, count()), np.uint64, len(words)
    )
    word_freqs = np.bincount(word_ids.view(np.int64)) / len(words)
    word_freqs = word_freqs[word_freqs > 0]
    word_lengths = np.fromiter(map(len, first_index_by_word), np.int64)
    trigrams = (
        word_ids[:-2] * _TRIGRAM_HASH_MULTIPLIER + word_ids[1:-1]
    ) * _TRIGRAM_HASH_MULTIPLIER + word_ids[2:]
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return [
        math.log(len(text)),
        math.log(len(words)),
        word_freqs @ word_lengths,
        *(_count_character_kinds(text) / len(text)),
        word_freqs @ (word_lengths <= _SHORT_WORD),
        word_freqs @ (word_lengths >= _LONG_WORD),
        word_freqs @ np.fromiter(map(str.isalpha, first_index_by_word), bool),
        len(word_freqs) / len(words),
        word_freqs.max(),
        np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(words),
        len(distinct(trigrams)) / len(trigrams) if len(trigrams) else 1.0,
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / len(lines),
    ]


def _count_character_kinds(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_common = code_points < len(_COMMON_KINDS)
    counts = np.bincount(
        _COMMON_KINDS[code_points[is_common]], minlength=len(CHARACTER_KINDS)
    )
    for code, n in Counter(code_points[~is_common].tolist()).items():
        counts[classify_character(chr(code))] += n
    return counts
