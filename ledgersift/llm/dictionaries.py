"""Train toxic and non-toxic zstandard dictionaries and score text windows by compression gain.

Toxic text consists almost entirely of ordinary words. Dictionaries trained on whole texts therefore
differ mostly by chance, and that noise masks the few discriminative words. Instead, the toxic
dictionary is trained only on those words, and the non-toxic (``ordinary``) one on similar-looking
benign words from non-toxic texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import zstandard

# Below 63 bytes, zstandard stores literals uncompressed, so a match saves its full length.
WINDOW_BYTES = 60
_OVERLAP = 16
# Zstandard skips compression for blocks that barely shrink. This padding makes every window shrink.
_TAIL = b"\1" * 24
_MIN_MATCH = 6
_DICTIONARY_BYTES = 16 << 10
_MIN_SAMPLES = 64

# A stem (a word's byte prefix) is discriminative if it is at least _MIN_LIFT times more frequent in
# toxic texts, with a log-likelihood ratio of at least _MIN_EVIDENCE against equal frequency.
_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 20
_MIN_EVIDENCE = 6

_PUNCTUATION_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def tokenize_words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACES)
        .split()
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic dictionaries. Both are empty if there are no discriminative words."""

    toxic: bytes
    ordinary: bytes

    def gain_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the bytes saved by the toxic dictionary per text window.

        Each window is compressed with the non-toxic dictionary alone and with both combined. The
        size difference measures how much of its distance from non-toxic text is due to toxic words.
        """
        compress_baseline = _build_compressor(self.ordinary)
        compress_combined = _build_compressor(self.toxic + self.ordinary)

        def compute_gains(text: bytes) -> np.ndarray:
            normalized = b" ".join([b"", *tokenize_words(text), b""])
            starts = range(
                0, max(1, len(normalized) - _OVERLAP), WINDOW_BYTES - _OVERLAP
            )
            windows = (
                normalized[start : start + WINDOW_BYTES] + _TAIL for start in starts
            )
            return np.array(
                [
                    len(compress_baseline(window)) - len(compress_combined(window))
                    for window in windows
                ]
            )

        return compute_gains


def train_dictionaries(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> CompressionDictionaries:
    toxic_stems = _select_discriminative_stems(toxic, ordinary)
    toxic_dictionary = _train_dictionary(
        toxic, lambda word: not toxic_stems.isdisjoint(_word_stems(word))
    )
    toxic_ngrams = set(_byte_ngrams(toxic_dictionary))
    ordinary_dictionary = _train_dictionary(
        ordinary, lambda word: not toxic_ngrams.isdisjoint(_byte_ngrams(b" %b " % word))
    )
    return CompressionDictionaries(toxic_dictionary, ordinary_dictionary)


def _word_stems(word: bytes) -> list[bytes]:
    word += b" "
    return [word[:length] for length in _STEM_LENGTHS]


def _byte_ngrams(content: bytes) -> list[bytes]:
    return [
        content[start : start + _MIN_MATCH]
        for start in range(len(content) - _MIN_MATCH + 1)
    ]


def _text_stems(text: bytes) -> set[bytes]:
    return {stem for word in set(tokenize_words(text)) for stem in _word_stems(word)}


def _select_discriminative_stems(
    toxic: Sequence[bytes], ordinary: Sequence[bytes]
) -> set[bytes]:
    """Select the highest-scoring stems overall, plus the top-scoring stem of each toxic text.

    Taking only the top stem per text excludes rare words shared by near-duplicate toxic texts.
    """
    toxic_counts = Counter(stem for text in toxic for stem in _text_stems(text))
    ordinary_counts = Counter(stem for text in ordinary for stem in _text_stems(text))
    totals = toxic_counts.total(), ordinary_counts.total()
    scores = {}
    for stem, n_toxic in toxic_counts.items():
        counts = n_toxic, ordinary_counts[stem]
        if counts[0] * totals[1] >= _MIN_LIFT * counts[1] * totals[0]:
            pooled_rate = sum(counts) / sum(totals)
            llr = sum(
                n * math.log(n / total / pooled_rate)
                for n, total in zip(counts, totals)
                if n
            )
            if llr >= _MIN_EVIDENCE:
                scores[stem] = llr
    threshold = max(scores.values(), default=0) / 3
    selected_stems = {stem for stem in scores if scores[stem] >= threshold}
    for text in toxic:
        if candidates := _text_stems(text) & scores.keys():
            selected_stems.add(
                max(candidates, key=lambda stem: (scores[stem], len(stem), stem))
            )
    return selected_stems


def _train_dictionary(
    texts: Sequence[bytes], word_filter: Callable[[bytes], bool]
) -> bytes:
    """Train a dictionary on the filtered words, stripping its magic number for use as raw content."""
    word_filter = cache(word_filter)
    samples = [
        b" %b \0" % word
        for text in texts
        for word in tokenize_words(text)
        if word_filter(word)
    ]
    if not samples:
        return b""
    samples *= math.ceil(_MIN_SAMPLES / len(samples))
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=20, d=_MIN_MATCH, f=20, split_point=1.0, dict_id=1
    )
    return dictionary.as_bytes()[8:]


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=_MIN_MATCH,
        window_log=17,
        hash_log=16,
        chain_log=15,
        search_log=4,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
