"""Hashing whole arrays at once, inside tasks."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# 2**64 over the golden ratio, the base of the polynomial hashes.
_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values under which related ones look unrelated."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` values, in a number of passes logarithmic in it."""
    values = values.astype(np.uint64, copy=False)
    hashes, covered = values, 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-covered] * np.uint64(pow(_BASE, covered, 2**64)) + hashes[covered:]
        )
        covered *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_BASE) + values[covered:]
            covered += 1
    return mix64(hashes + np.uint64(length))
