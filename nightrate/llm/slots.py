"""Assign a source block to each slot of a data mix. Any task can compute any shard's assignments independently."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightrate.llm.arrays import splitmix64

SLOTS_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, length bigint"

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SamplingSchedule:
    """Available (`sizes`) and required (`quotas`) tokens per source, and their layout in blocks and shards."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    blocks_per_shard: int
    seed: int

    @property
    def n_blocks(self) -> np.ndarray:
        """Number of blocks per source, including a final partial block."""
        return -(-self.sizes // self.block_tokens)

    @property
    def n_slots(self) -> np.ndarray:
        """Number of slots per source: one per block for each full epoch, plus enough for the remaining quota."""
        full_epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self.n_blocks - (-remainder // self.block_tokens)

    @property
    def n_shards(self) -> int:
        return int(-(-self.n_slots.sum() // self.blocks_per_shard))

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in this shard, and its total over all preceding shards.

        The shard range is repeatedly bisected, sampling the first half's counts from the totals of the range.
        The counts therefore sum to exactly `n_slots` across shards, and each shard can be computed independently.
        """
        counts = self.n_slots
        offsets = np.zeros_like(self.sizes)
        low, high = 0, self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = draw_counts(
                rng, (middle - low) * self.blocks_per_shard, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                offsets = offsets + left_counts
        return counts, offsets

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slots, each with its assigned block and the number of tokens to read from it."""
        counts, offsets = self.source_counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        sample_index = (
            np.arange(len(source)) + (offsets - (np.cumsum(counts) - counts))[source]
        )
        epoch, step = np.divmod(sample_index, self.n_blocks[source])
        size = self.sizes[source]
        # The partial block comes last in every epoch, so the token offset of any slot has a closed form.
        n_full_blocks = size // self.block_tokens
        block, is_full = step.copy(), step < n_full_blocks
        keys = splitmix64(
            splitmix64(splitmix64(source) ^ np.uint64(self.seed))
            ^ epoch.astype(np.uint64)
        )
        block[is_full] = permute(step[is_full], n_full_blocks[is_full], keys[is_full])
        remaining_tokens = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - step * self.block_tokens
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng(
                    [self.seed, shard, shard + 1]
                ).permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "length": np.minimum(remaining_tokens, self.block_tokens),
            }
        )


def draw_counts(rng: np.random.Generator, n: int, available: np.ndarray) -> np.ndarray:
    """Draw `n` slots from a multinomial weighted by `available`, resampling any that exceed a source's capacity."""
    counts = np.zeros_like(available)
    while n_remaining := n - counts.sum():
        capacity = available - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of [0, size), without materializing the permutation.

    Uses a Feistel network over the next even power of two, cycle-walking until the value is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        round_keys = keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            round_keys = splitmix64(round_keys)
            left, right = right, left ^ (splitmix64(right ^ round_keys) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
