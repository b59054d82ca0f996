"""Amenity word frequencies and word cloud weights."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
)

CLOUD_WORDS = 200

# Common English words that carry no information about an amenity.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "at",
    "by",
    "for",
    "in",
    "of",
    "on",
    "or",
    "own",
    "the",
    "to",
    "with",
)

_WORD = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
_NUMBER = r"^\p{N}+\z"
_POSSESSIVE_ENDING = r"'s\z"
_PLURAL_ENDING = r"(?<!s)s\z"


def count_words(
    listings: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count each lowercased `word` as `n_uses`. A plural is merged into its singular when both occur.

    Amenity entries have low cardinality, so they are aggregated first and only distinct entries are tokenised.
    """
    entry_counts = (
        listings.select(explode(split("amenities", ",")).alias("entry"))
        .groupBy("entry")
        .count()
    )
    text = translate(lower("entry"), '{}"', "")
    word, stem = col("word"), col("stem")
    return (
        entry_counts.select(
            explode(regexp_extract_all(text, lit(_WORD), 0)).alias("word"), "count"
        )
        .withColumn("word", regexp_replace(word, _POSSESSIVE_ENDING, ""))
        .filter(~word.rlike(_NUMBER) & ~word.isin(*stop_words))
        .withColumn("stem", regexp_replace(word, _PLURAL_ENDING, ""))
        .groupBy(stem)
        # At most two words share a stem, and the singular sorts first.
        .agg(F.min(word).alias("word"), F.sum("count").alias("n_uses"))
        .drop("stem")
    )


def word_weights(
    listings: DataFrame, n: int = CLOUD_WORDS, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return the `n` most frequent words, with `weight` as each count divided by the maximum count."""
    top_words = (
        count_words(listings, stop_words).orderBy(desc("n_uses"), "word").limit(n)
    )
    return top_words.withColumn(
        "weight", col("n_uses") / F.max("n_uses").over(Window.partitionBy())
    )
