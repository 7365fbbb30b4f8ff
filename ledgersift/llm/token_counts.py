"""Token counting by batch encoding in an Arrow UDF that returns only the counts.

An encoder uses about 100 bytes per token, so it is never given a whole Arrow batch or a whole long
text. Texts are split at boundaries that no token can span, and the chunks are encoded in batches of
similar byte size. The same boundaries split a chunk into words whose token counts sum to the
chunk's. When most words repeat, as in prose and code, a task encodes only the uncached words.
"""

from __future__ import annotations

import math
import os
import re
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from ledgersift.llm import corpus

# A single space preceded by a word or ASCII punctuation and followed by a word. The space starts
# the next chunk, or is dropped for tokenizers that add a prefix space to every text.
_BEFORE_SPACE = re.compile(r"(?<=[\w!-~])(?= \w)")
_AT_SPACE = re.compile(r"(?<=[\w!-~]) (?=\w)")
# For text without spaces, also split between a letter or digit and one of these delimiters. The
# ranges are ASCII, Cyrillic, Thai, kana, Han and Hangul, classified alike in all Unicode versions.
_SIGNS = '\n\t,.;:/"、。，！？'
_LETTERS = "0-9A-Za-zА-яก-ฮぁ-んァ-ン一-龥가-힣"
_BEFORE_SPACE_OR_SIGN = re.compile(
    f"{_BEFORE_SPACE.pattern}|(?<=[{_LETTERS}])(?=[{_SIGNS}])"
)
_PROBE = "It's 1 of the café's 22 \"signs\", n° 3.  Or not\n\tat all: 文字 x" + "".join(
    f"{letter}{delimiter}{letter}" for letter in "a1文" for delimiter in _SIGNS
)

Encoder = tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor


def _load_json_tokenizer(path: Path) -> tuple[Encoder, re.Pattern | None]:
    """Load a ``tokenizers`` file and find the finest boundary its pre-tokenizer also splits on."""
    tokenizer = tokenizers.Tokenizer.from_buffer(path.read_bytes())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def pre_tokenize(text: str) -> list[str]:
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    for boundary, delimiters in (
        (_BEFORE_SPACE_OR_SIGN, {" ", *_SIGNS}),
        (_BEFORE_SPACE, {" "}),
    ):
        spans_boundary = any(
            delimiters & set(token.content) or token.rstrip for token in added_tokens
        )
        chunked_words = [
            word for chunk in boundary.split(_PROBE) for word in pre_tokenize(chunk)
        ]
        if chunked_words == pre_tokenize(_PROBE) and not spans_boundary:
            return tokenizer, boundary
    return tokenizer, None


def _load_sentencepiece_model(path: Path) -> tuple[Encoder, re.Pattern | None]:
    """Load a ``sentencepiece`` model, with a safe boundary if spaces only start its tokens."""
    model = sentencepiece.SentencePieceProcessor(model_proto=path.read_bytes())
    vocab = model.id_to_piece(list(range(model.get_piece_size())))
    spans_spaces = any("▁" in piece.lstrip("▁") for piece in vocab)
    chunked_tokens = [
        token for chunk in _AT_SPACE.split(_PROBE) for token in model.encode(chunk)
    ]
    return model, (
        _AT_SPACE
        if chunked_tokens == model.encode(_PROBE) and not spans_spaces
        else None
    )


_LOADERS = {".json": _load_json_tokenizer, ".model": _load_sentencepiece_model}


def _lengths(encoder: Encoder, texts: list[str]) -> list[int]:
    """Count tokens per text on a single thread, as each extra thread would keep its own cache."""
    if isinstance(encoder, tokenizers.Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return list(
            map(len, encoder.encode_batch_fast(texts, add_special_tokens=False))
        )
    return list(map(len, encoder.encode(texts, num_threads=1)))


class _CachedTokenCounter:
    """Counts tokens using a per-word cache that is cleared when it exceeds ``memory_bytes``."""

    def __init__(
        self, encoder: Encoder, boundary: re.Pattern | None, memory_bytes: int
    ) -> None:
        self.encoder = encoder
        self.boundary = boundary
        self.memory_bytes = memory_bytes
        self.known: dict[str, int] = {}
        self.word_bytes = 0

    def lengths(self, texts: list[str]) -> list[int]:
        if self.boundary is None:
            return _lengths(self.encoder, texts)
        words_by_text = split_words(texts, self.boundary)
        words = words_by_text.values.dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.known.get, unique_words, repeat(-1)), np.int64, len(unique_words)
        )
        is_cache_miss = counts < 0
        # Encoding a word on its own costs more than twice as much as encoding it within its text.
        if 2 * is_cache_miss.sum() > len(words):
            return _lengths(self.encoder, texts)
        counts[is_cache_miss] = self._learn(unique_words[is_cache_miss].tolist())
        text_offsets = words_by_text.offsets.to_numpy()[:-1]
        return np.add.reduceat(counts[words.indices.to_numpy()], text_offsets).tolist()

    def _learn(self, words: list[str]) -> list[int]:
        counts = _lengths(self.encoder, words)
        self.known.update(zip(words, counts, strict=True))
        self.word_bytes += sum(map(sys.getsizeof, words))
        if self.word_bytes + sys.getsizeof(self.known) > self.memory_bytes:
            self.known, self.word_bytes = {}, 0
        return counts


def count_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = 1 << 18,
    piece_length: int = 1 << 13,
    memory_bytes: int = 1 << 26,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each row's text, without adding special tokens.

    ``tokenizer_file`` is a ``.json`` or ``.model`` file on the driver, broadcast to the workers.
    Text is split at the first safe boundary after every ``piece_length`` characters, or encoded
    whole if it has no such boundary. Each task caches per-word token counts in up to
    ``memory_bytes``. The three size parameters never affect the counts.

    Null text is treated as empty and has no tokens. Rows are counted independently, regardless of
    id. Existing ``n_bytes`` and ``n_tokens`` columns are replaced; all others are preserved. Empty
    input produces empty output.
    """
    path = Path(tokenizer_file)
    if path.suffix not in _LOADERS:
        raise ValueError(
            f"{path.name} is not a tokenizer file ending in {' or '.join(_LOADERS)}"
        )
    encoder, boundary = _LOADERS[path.suffix](path)
    broadcast_encoder = docs_df.sparkSession.sparkContext.broadcast(encoder)

    @arrow_udf("bigint")
    def token_count(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _CachedTokenCounter(broadcast_encoder.value, boundary, memory_bytes)
        for texts in arrays:
            row_indices, chunks = [], []
            for row_index, text in enumerate(texts):
                row_chunks = split(
                    text.as_py().decode(errors="replace"), boundary, piece_length
                )
                chunks += row_chunks
                row_indices += [row_index] * len(row_chunks)
            counts = np.zeros(len(texts), np.int64)
            for batch in split_balanced_batches(
                [len(chunk.encode()) for chunk in chunks], batch_bytes
            ):
                np.add.at(counts, row_indices[batch], counter.lengths(chunks[batch]))
            yield pa.array(counts)

    n_bytes = octet_length(corpus.text()).cast("bigint")
    count_cols = {"n_bytes": n_bytes, "n_tokens": token_count(corpus.text_bytes())}
    return corpus.prepare_for_arrow(docs_df).withColumns(count_cols)


def split(text: str, boundary: re.Pattern | None, min_length: int) -> list[str]:
    """Split text into chunks, each ending at the first boundary after ``min_length`` characters."""
    chunks, start = [], 0
    while boundary and (match := boundary.search(text, start + min_length)):
        chunks.append(text[start : match.start()])
        start = match.end()
    return [*chunks, text[start:]]


def split_words(texts: list[str], boundary: re.Pattern) -> pa.LargeListArray:
    """Split each text like ``boundary.split``, without allocating a Python string per word."""
    joined = "\0".join(["", *texts, ""])
    separator_positions = np.cumsum([0, *(len(text) + 1 for text in texts)])
    widths = _boundary_widths(joined, boundary)
    widths[separator_positions] = 1
    split_points = np.flatnonzero(widths >= 0)
    is_dropped = widths[split_points] == 1
    utf8 = np.frombuffer(joined.encode(), np.uint8)
    offsets = np.flatnonzero((utf8 & 0xC0) != 0x80)[split_points]
    word_data = np.delete(utf8, offsets[is_dropped])
    offsets[1:] -= np.cumsum(is_dropped[:-1])
    buffers = map(pa.py_buffer, (offsets, word_data))
    words = pa.LargeStringArray.from_buffers(len(split_points) - 1, *buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(split_points, separator_positions), words
    )


def _boundary_widths(text: str, boundary: re.Pattern) -> np.ndarray:
    """Return the width of the boundary match at each character, or -1 where there is none.

    ``text`` must start and end with NUL. A boundary occurs at a space or delimiter and depends only
    on the adjacent characters, so the pattern is evaluated once per distinct trigram.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    positions = np.flatnonzero(
        np.isin(code_points, list(map(ord, f" {_SIGNS}")), kind="sort")
    )
    trigrams = np.stack(
        [code_points[positions + offset] for offset in (-1, 0, 1)], axis=1
    )
    contexts = pa.Array.from_buffers(
        pa.binary(12), len(positions), [None, pa.py_buffer(trigrams)]
    )
    contexts = contexts.dictionary_encode()
    matches = (
        boundary.match(context.decode("utf-32-le"), 1)
        for context in contexts.dictionary.to_pylist()
    )
    match_widths = np.array(
        [len(match[0]) if match else -1 for match in matches], np.int8
    )
    widths = np.full(len(code_points), -1, np.int8)
    widths[positions] = match_widths[contexts.indices.to_numpy()]
    return widths


def split_balanced_batches(sizes: Sequence[int], batch_bytes: int) -> list[slice]:
    """Return slices of equal byte size, to within one item, averaging at most ``batch_bytes``."""
    offsets = np.cumsum([0, *sizes])
    n_batches = max(1, math.ceil(offsets[-1] / batch_bytes))
    split_points = np.searchsorted(
        offsets, np.arange(n_batches) * offsets[-1] / n_batches
    )
    return [
        slice(*bounds)
        for bounds in pairwise(sorted({*split_points.tolist(), len(sizes)}))
    ]
