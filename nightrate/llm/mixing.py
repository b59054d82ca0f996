"""Mix sources according to target weights, in fixed-size token blocks. Tokens are whitespace-delimited words.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. For each output shard, sample the number of slots allocated to each source.
3. Number each source's slots across all shards, and map each number to a block with a pseudorandom permutation.
   Each epoch of a source has its own permutation, so no block repeats until every block has been used.
4. Join slots to blocks on source and block index.

Planning uses only token counts; text is shuffled only when the mix's blocks or documents are requested.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from nightrate.functions.columns import column
from nightrate.functions.hashing import HASH_BITS, SEED, seeded_hash
from nightrate.llm.rows import bind_once, deduplicate_by_id, text_of, pack_row
from nightrate.llm.slots import SLOTS_SCHEMA, SamplingSchedule
from nightrate.llm.words import WHITESPACE_TOKEN_PATTERN, WHITESPACE_PATTERN
from nightrate.operators.ranking import with_running_totals_by_block
from nightrate.plans.joins import lookup_join
from nightrate.plans.limits import (
    collect_at_most,
    rows_per_task,
    shuffle_partitions,
    create_small_dataframe,
)
from nightrate.plans.staging import checkpoint_and_measure, stage_table

BLOCK_TOKENS = 1024
BLOCKS_PER_SHARD = 8192
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for a weighted mix of sources.

    `sizes` has one row per document. `pieces` has one row per document span in a slot: `shard`, `slot`, `epoch`,
    `doc_id`, `place` (token offset in the block), `first` (token offset in the document), and `n_tokens`.
    """

    corpus: DataFrame
    key: str
    text: str
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return per-document usage: `doc_id`, `size`, `source_size`, source `target`, tokens `taken` and `source`."""
        sampled_tokens = self.pieces.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("taken")
        )
        usage_df = self.sizes.join(sampled_tokens, "doc_id", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: `shard`, `slot`, `source`, `doc_ids`, `n_tokens` and `text`.

        Documents are separated by newlines. Partial blocks occur only at the end of an epoch or a source's quota.
        """
        spans = collect_list(
            struct("shard", "slot", "source", "place", "first", "n_tokens")
        )
        spans_by_doc = self.pieces.groupBy("doc_id").agg(spans.alias("stretches"))
        texts = self.corpus.select(
            column(self.key).alias("doc_id"), text_of(self.text).alias("text")
        )
        parts = collect_list(struct("place", "doc_id", "text"))
        return (
            texts.join(spans_by_doc, "doc_id")
            .select("doc_id", inline(_with_span_texts(col("stretches"), col("text"))))
            .groupBy("shard", "slot", "source")
            .agg(F.sum("n_tokens").alias("n_tokens"), sort_array(parts).alias("parts"))
            .withColumns(
                {"doc_ids": col("parts.doc_id"), "text": array_join("parts.text", "\n")}
            )
            .select("shard", "slot", "source", "doc_ids", "n_tokens", "text")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the corpus schema, with one row per sampled document and epoch.

        Fully sampled documents are unchanged; partially sampled ones contain only the selected spans.
        """
        spans_by_epoch = self.pieces.groupBy("doc_id", "epoch").agg(
            (F.sum("n_tokens") == F.max("size")).alias("whole"),
            sort_array(collect_list(struct("first", "n_tokens"))).alias("stretches"),
        )
        row = col("row")
        excerpt = array_join(
            _with_span_texts(col("stretches"), row[self.text])["text"], ""
        )
        overrides = {self.text: when(col("whole"), row[self.text]).otherwise(excerpt)}
        joined = self.corpus.select(
            column(self.key).alias("doc_id"), pack_row(self.corpus)
        ).join(spans_by_epoch, "doc_id")
        return joined.select(
            *[
                overrides.get(name, row[name]).alias(name)
                for name in self.corpus.columns
            ]
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    *,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = SEED,
) -> Mix:
    """Plan a mix of `budget` times the corpus token count, rounding each source's target to whole tokens.

    `weights` maps sources to weights, defaulting to 0; a sequence is assigned round-robin to sources sorted by code
    point, nulls last. Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others.

    Null is treated as a separate source. Null and empty texts have no tokens and are never sampled; long texts can
    span any number of blocks. Rows with null keys are dropped, and the rest are deduplicated by key. Other columns are
    ignored. Empty input produces an empty mix, and more than `MAX_SOURCES` sources raises an error. The plan is
    deterministic for the same rows and seed, regardless of partitioning.
    """
    if block_tokens < 1 or blocks_per_shard < 1 or budget < 0 or max_epochs < 0:
        raise ValueError(
            "blocks and shards must have a positive size, and budget and max_epochs must not be negative"
        )
    spark = documents.sparkSession
    corpus = deduplicate_by_id(documents, key)
    token_counts = corpus.select(
        column(key).alias("doc_id"),
        make_valid_utf8(column(source).cast("string")).alias("source"),
        regexp_count(text_of(text), lit(WHITESPACE_TOKEN_PATTERN))
        .cast("bigint")
        .alias("size"),
    )
    token_counts = stage_table(token_counts, "document-sizes")
    source_totals = dict(
        collect_at_most(
            token_counts.groupBy("source").sum("size"), MAX_SOURCES, "sources"
        )
    )
    source_names = sorted(source_totals, key=lambda name: (name is None, name))
    source_sizes = [source_totals[name] for name in source_names]
    targets = allocate_token_budget(
        source_sizes, _resolve_weights(source_names, weights), budget, max_epochs
    )
    source_rows = zip(
        source_names,
        range(len(source_names)),
        source_sizes,
        map(float, targets),
        strict=True,
    )
    sources = checkpoint_and_measure(
        create_small_dataframe(
            spark,
            source_rows,
            "source string, source_no bigint, source_size bigint, target double",
        )
    )
    sizes = lookup_join(token_counts, sources, ["source"])
    quotas = np.array([round(target) for target in targets], np.int64)
    schedule = SamplingSchedule(
        np.array(source_sizes, np.int64), quotas, block_tokens, blocks_per_shard, seed
    )
    spans = _join_slots(
        _pack_documents(sizes, token_counts.count(), block_tokens, seed), schedule
    )
    return Mix(corpus, key, text, sizes, spans)


def allocate_token_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[Fraction]:
    """Return each source's exact token target, allocating capped sources first and redistributing the remainder."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(active_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        targets[index] = min(
            remaining_tokens * active_weights[index] / remaining_weight,
            Fraction(max_epochs) * sizes[index],
        )
        remaining_tokens -= targets[index]
        remaining_weight -= active_weights[index]
    return targets


def _resolve_weights(
    source_names: Sequence[str | None], weights: Weights
) -> list[float]:
    if isinstance(weights, Mapping):
        return [weights.get(name, 0) for name in source_names]
    return [weights[index % len(weights)] for index in range(len(source_names))]


def _pack_documents(
    sizes: DataFrame, n_documents: int, block_tokens: int, seed: int
) -> DataFrame:
    """Compute each document's `start` and `end` token offsets in its source, with one row per overlapping `block`.

    Running totals are computed over sections of the seeded order to distribute large sources across many tasks.
    """
    spark = sizes.sparkSession
    section_bits = max(
        n_documents // rows_per_task(spark), shuffle_partitions(spark)
    ).bit_length()
    bucketed = (
        sizes.filter(col("size") > 0)
        .select(
            "doc_id",
            "source",
            "source_no",
            "size",
            seeded_hash(col("doc_id"), seed).alias("draw"),
        )
        .withColumn("section", shiftright("draw", HASH_BITS - section_bits))
    )
    return (
        with_running_totals_by_block(
            bucketed, "section", {"end": col("size")}, ["draw", "doc_id"], ["source_no"]
        )
        .withColumn("start", col("end") - col("size"))
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(start div {block_tokens}, (`end` - 1) div {block_tokens})"
                )
            ),
        )
    )


def _join_slots(packed: DataFrame, schedule: SamplingSchedule) -> DataFrame:
    """Generate each shard's slots on the executors and join each slot to the document spans in its block."""

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(schedule.slots, batch["id"].to_pylist())

    spark = packed.sparkSession
    n_tasks = max(
        math.ceil(schedule.n_slots.sum() / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    slots = spark.range(
        0, schedule.n_shards, 1, max(min(n_tasks, schedule.n_shards), 1)
    ).mapInArrow(generate_slots, SLOTS_SCHEMA)
    block_start = col("block") * schedule.block_tokens
    span_start = greatest("start", block_start)
    span_end = least("end", block_start + col("length"))
    span_columns = {
        "place": span_start - block_start,
        "first": span_start - col("start"),
        "n_tokens": span_end - span_start,
    }
    # Force a sort-merge join: Spark estimates the size of `slots` from the small shard ID range and would broadcast it.
    return (
        slots.hint("merge")
        .join(packed, ["source_no", "block"])
        .filter(span_end > span_start)
        .withColumns(span_columns)
        .select("shard", "slot", "source", "epoch", "doc_id", "size", *span_columns)
    )


def _with_span_texts(spans: Column, text: Column) -> Column:
    """Add a `text` field with each span's tokens and their trailing whitespace. Tokenize the document only once."""
    tokens = regexp_extract_all(
        text, lit(f"{WHITESPACE_TOKEN_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )

    def add_span_text(all_tokens: Column, span: Column) -> Column:
        span_tokens = F.slice(
            all_tokens, (span["first"] + 1).cast("int"), span["n_tokens"].cast("int")
        )
        return span.withField("text", array_join(span_tokens, ""))

    return bind_once(
        tokens,
        lambda all_tokens: transform(
            spans, lambda span: add_span_text(all_tokens, span)
        ),
    )
