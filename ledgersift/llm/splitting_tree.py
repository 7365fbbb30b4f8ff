"""Allocate exact block quotas to shards so each shard can compute its allocation independently.

The root of a binary tree holds every source's quota. Each node allocates a multivariate
hypergeometric sample of its blocks to the left half of its shards and the rest to the right half.
Nodes are seeded by their shard range, so all shards under a node compute the same sample. The
result has the same distribution as a global shuffle, but no task handles more than one shard.
"""

from __future__ import annotations

import numpy as np

from ledgersift.llm.hashing import mix64

_FEISTEL_STEPS = 6


def draw_without_replacement(
    counts: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``n`` items without replacement and return the number drawn from each category.

    NumPy's sampler is limited to a billion items, so binomial draws add or remove items until
    exactly ``n`` are selected. Items are treated symmetrically, so every subset of size ``n`` is
    equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := n - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def get_shard_allocation(
    shard: int, n_shards: int, quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts of all preceding shards combined and of this shard."""
    total = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left_counts = draw_without_replacement(
            counts, n_left, np.random.default_rng([seed, low, high])
        )
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Evaluate a keyed permutation of ``range(size)`` at ``indices`` without materializing it.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((size - 1).bit_length() + 1) // 2
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.random.default_rng(key).integers(
        2**64, size=_FEISTEL_STEPS, dtype=np.uint64
    )
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def get_shard_blocks(
    shard: int, n_shards: int, quotas: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source index and block index for each position in the shard."""
    offsets, counts = get_shard_allocation(shard, n_shards, quotas, seed)
    sources = np.repeat(np.arange(len(quotas), dtype=np.int32), counts)
    blocks = [np.empty(0, np.int64)]
    for source in np.flatnonzero(counts).tolist():
        indices = offsets[source] + np.arange(counts[source])
        blocks.append(
            permute(indices, int(quotas[source]), seed * len(quotas) + source)
        )
    order = np.random.default_rng([seed, shard, shard + 1]).permutation(len(sources))
    return sources[order], np.concatenate(blocks)[order]
