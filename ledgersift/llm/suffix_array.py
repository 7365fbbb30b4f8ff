"""Suffix array construction for one block of text, using two-stage sorting within a single task.

See Itoh and Tanaka, "An Efficient Method for In Memory Construction of Suffix Arrays" (1999). Only
S-type suffixes, those smaller than their successors, are sorted by comparison. Within each
first-byte bucket, the remaining (L-type) suffixes come first and follow the order of their
successors, so their positions can be induced in one pass over the buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ALPHABET_SIZE = 256


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes."""
    suffix_array = np.empty(len(text), np.int64)
    if len(text):
        is_s_type = _is_s_type(text)
        bucket_ends = np.bincount(text, minlength=_ALPHABET_SIZE).cumsum()
        _place_s_type(suffix_array, text, is_s_type, bucket_ends, depth)
        _induce_l_type(suffix_array, text, is_s_type, bucket_ends)
    return suffix_array


def compute_lcp_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the common prefix lengths of adjacent suffixes in ``starts``, capped at ``depth``."""
    prefixes = _suffix_prefixes(text, depth)[starts]
    mismatches = prefixes[:-1] != prefixes[1:]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(len(first_mismatch)), first_mismatch],
        first_mismatch,
        depth,
    )
    return np.minimum(lcp, len(text) - np.maximum(starts[:-1], starts[1:]))


def _suffix_prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return a view of the first ``depth`` bytes of every suffix, padded with zeros."""
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, whose leading run of equal bytes is followed by a greater byte."""
    run_ends = np.append(np.flatnonzero(text[:-1] != text[1:]), len(text) - 1)
    run_bytes = text[run_ends]
    is_s_type_run = np.append(run_bytes[:-1] < run_bytes[1:], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1))


def _place_s_type(
    suffix_array: np.ndarray,
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_ends: np.ndarray,
    depth: int,
) -> None:
    # List the shortest suffixes first so that zero padding sorts before real zero bytes.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    prefixes = _suffix_prefixes(text, depth)[s_suffixes].view(f"S{depth}").ravel()
    s_suffixes = s_suffixes[np.argsort(prefixes, kind="stable")]
    cumulative_l_counts = (
        bucket_ends - np.bincount(text[s_suffixes], minlength=_ALPHABET_SIZE).cumsum()
    )
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[text[s_suffixes]]] = (
        s_suffixes
    )


def _induce_l_type(
    suffix_array: np.ndarray,
    text: np.ndarray,
    is_s_type: np.ndarray,
    bucket_ends: np.ndarray,
) -> None:
    """Scan buckets in ascending order, appending each L-type predecessor to its own bucket."""
    bucket_starts = np.append(0, bucket_ends[:-1])
    next_free = bucket_starts.copy()

    def induce_from(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        counts = np.bincount(text[predecessors], minlength=_ALPHABET_SIZE)
        next_free[:] += counts
        suffix_array[
            (next_free - counts.cumsum())[text[predecessors]]
            + np.arange(len(predecessors))
        ] = predecessors

    induce_from(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_ends > bucket_starts):
        cursor = bucket_starts[byte]
        while cursor < (filled_end := next_free[byte]):
            induce_from(suffix_array[cursor:filled_end])
            cursor = filled_end
        induce_from(suffix_array[cursor : bucket_ends[byte]])
