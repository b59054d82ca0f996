"""Predefined reports over a directory containing `documents`, `pages`, `benchmark` and `labels` Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
)

from nightrate.llm.block_classifier import fit_block_weights
from nightrate.llm.decontamination import find_contamination
from nightrate.llm.license_templates import BASE_TEMPLATES
from nightrate.llm.licenses import scan_licenses
from nightrate.llm.main_text import extract_main_text
from nightrate.llm.mixing import Mix, mix_sources
from nightrate.llm.near_duplicates import cluster_near_duplicates
from nightrate.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from nightrate.llm.rows import text_of
from nightrate.llm.sharding import shard_documents
from nightrate.llm.token_counts import count_tokens
from nightrate.llm.url_filter import apply_url_rules
from nightrate.plans.limits import create_small_dataframe
from nightrate.plans.parallel import ensure_parallelism

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Return true for documents in the quality model's 20% holdout set."""
    return crc32(doc_id.cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quality model's training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def build_standard_mix(documents: DataFrame) -> Mix:
    """Plan a mix of 1.5 times the corpus, with round-robin source weights of 3, 1 and 2 and at most two epochs."""
    return mix_sources(documents, weights=(3, 1, 2), budget=1.5, max_epochs=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from `URL_RULES`. Unmatched pages are allowed."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules, literal_hosts=True).drop("url")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using four-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into bounded-size shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the count and positions of base template matches."""
    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a hash of the matched item IDs."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_quality(
        ensure_parallelism(documents, "doc_id"),
        fit_quality_model(documents, load_training_labels(spark, data_dir)),
    )
    predicted = (col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag context overflows. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id"),
        model_path,
    ).select(
        "doc_id",
        octet_length(text_of("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points, using a classifier trained on the same pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        ensure_parallelism(pages, "page_id"), weights=fit_block_weights(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )
