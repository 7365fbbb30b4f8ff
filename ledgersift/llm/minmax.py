"""Shingling and min-max hash signatures, computed on the executors.

Based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013). Under a random permutation, the
maxima of two sets collide with probability equal to their Jaccard similarity, just as the minima
do. Using both halves the number of permutations and slightly reduces the estimator's variance.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

from ledgersift.llm.hashing import hash_ngrams, mix64

PERMUTATIONS_PER_BAND = 3
# Number of shingles permuted at a time. Bounds memory usage on long texts.
_CHUNK_SIZE = 2048


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``n_words``-word shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n_words``
    words produces a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    shingles = np.sort(hash_ngrams(hashes, min(n_words, len(words))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def required_band_count(similarity: float, miss_rate: float) -> int:
    """Return the LSH band count that caps false negatives at ``miss_rate`` for ``similarity``."""
    band_miss_prob = 1 - similarity ** (2 * PERMUTATIONS_PER_BAND)
    return math.ceil(math.log(miss_rate, band_miss_prob)) if band_miss_prob else 1


class MinMaxHasher:
    """Min-max hasher that permutes 32-bit shingle hashes with an odd multiplier and an offset."""

    def __init__(self, n_bands: int) -> None:
        seeds = mix64(
            np.arange(1, n_bands * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)
        )
        self._factors = (seeds.astype(np.uint32) | 1)[:, None]
        self._shifts = (seeds >> 32).astype(np.uint32)[:, None]
        self._places = (
            np.arange(2 * len(seeds), dtype=np.uint64).reshape(n_bands, -1) << 32
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one ``(min, max)`` row per permutation for a non-empty shingle set."""
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(shingles), _CHUNK_SIZE):
            permuted = self._factors * shingles[start : start + _CHUNK_SIZE].astype(
                np.uint32
            )
            permuted += self._shifts
            minima = np.minimum(minima, permuted.min(1))
            maxima = np.maximum(maxima, permuted.max(1))
        return np.column_stack([minima, maxima])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._places.shape)
        return mix64(bands | self._places).sum(axis=1).view(np.int64)
