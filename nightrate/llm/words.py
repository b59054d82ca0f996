"""Tokenization helpers. The regex patterns behave the same in Java, Python and DuckDB."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# A token delimited by ASCII whitespace, including any punctuation.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so the result does not depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words, dropping punctuation."""
    return regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0)
