"""Segment text by minimizer so that identical windows fall in segments with the same anchor.

A window's anchor (its minimizer) is the minimum hash of the ``n_hashes`` n-grams that cover it. The
anchor depends only on the window's bytes, and adjacent windows usually share the same one.
"""

from __future__ import annotations

import numpy as np

from ledgersift.llm.hashing import hash_ngrams

# Hash long texts in chunks of this many windows so that the arrays fit in the CPU cache.
_CHUNK_WINDOWS = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)


def split_segments(text: bytes, window_size: int, n_hashes: int) -> np.ndarray:
    """Return an array of rows ``start``, ``length``, ``anchor``, ``recurs``, one column per segment.

    Every window belongs to exactly one segment, and a segment has at most ``n_hashes`` windows.
    ``recurs`` is 1 if they take their anchor from multiple positions, as happens in periodic text.
    """
    data = np.frombuffer(text, np.uint8)
    chunks = [np.empty((4, 0), np.int64)]
    for start in range(0, len(data) - window_size + 1, _CHUNK_WINDOWS):
        chunks.append(
            _segment_chunk(
                data[start : start + _CHUNK_WINDOWS + window_size - 1],
                window_size,
                n_hashes,
            )
        )
        chunks[-1][0] += start
    return np.hstack(chunks)


def _segment_chunk(data: np.ndarray, window_size: int, n_hashes: int) -> np.ndarray:
    hashes = hash_ngrams(data, window_size - n_hashes + 1)
    offsets = _leftmost_minima(hashes, n_hashes)
    anchors = hashes.view(np.int64)[offsets]
    bounds = np.flatnonzero(
        np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    )
    if np.diff(bounds).max() > n_hashes:
        run_starts = np.repeat(bounds[:-1], np.diff(bounds))
        is_segment_start = (np.arange(len(anchors)) - run_starts) % n_hashes == 0
        bounds = np.flatnonzero(np.append(is_segment_start, True))
    first, last = bounds[:-1], bounds[1:] - 1
    return np.array(
        [
            first,
            last - first + window_size,
            anchors[first],
            offsets[first] != offsets[last],
        ]
    )


def _leftmost_minima(hashes: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``n_hashes``, comparing upper bits only."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, n_hashes - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).view(np.int64)
