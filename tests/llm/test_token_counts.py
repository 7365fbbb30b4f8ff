"""Token counts match full-text encoding regardless of chunking and batching."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from ledgersift.llm import queries, token_counts
from ledgersift.llm.corpus import read_table
from ledgersift.llm.token_counts import (
    count_tokens,
    split_balanced_batches,
    split,
    split_words,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns

FRAGMENTS = (
    " ",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "文",
)
SPECIAL_FRAGMENTS = ("<|endoftext|>", "<s>", "▁", "́", "😀", "Σ", "_")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(path: str, rows: list[tuple]) -> list[tuple]:
    texts = [text or "" for _, text in rows]
    if path.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = tokenizers.Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encoded)
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_at_every_safe_boundary_preserves_counts(spark, name):
    rng = random.Random(1)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS * 2 + SPECIAL_FRAGMENTS, k=60)))
        for i in range(500)
    ]
    counts_df = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(name),
        batch_bytes=200,
        piece_length=1,
    )
    assert_rows_equal(
        counts_df.drop("text"), count_tokens_unchunked(get_tokenizer_path(name), rows)
    )


@pytest.fixture
def encoded_characters(spark, monkeypatch):
    """Return an accumulator that counts the characters tasks pass to the encoder."""
    char_count = spark.sparkContext.accumulator(0)
    original_lengths = token_counts._lengths

    def spy_lengths(encoder, texts):
        char_count.add(sum(map(len, texts)))
        return original_lengths(encoder, texts)

    monkeypatch.setattr(token_counts, "_lengths", spy_lengths)
    return char_count


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_words_shared_across_texts_are_cached(spark, name, encoded_characters):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(50)]
    n_texts = 40 * spark.sparkContext.defaultParallelism
    rows = [(i, " ".join(rng.choices(words, k=100))) for i in range(n_texts)]
    counts_df = count_tokens(
        documents(spark, rows), get_tokenizer_path(name), batch_bytes=1000
    )
    assert_rows_equal(
        counts_df.drop("text"), count_tokens_unchunked(get_tokenizer_path(name), rows)
    )
    assert 0 < encoded_characters.value < sum(len(text) for _, text in rows) / 10


def test_full_word_cache_is_cleared_without_changing_counts():
    path = get_tokenizer_path(queries.TOKENIZER_FILE)
    counter = token_counts._CachedTokenCounter(
        *token_counts._load_json_tokenizer(Path(path)), memory_bytes=10_000
    )
    rows = [(i, " ".join([generate_text(20, i)] * 3)) for i in range(100)]
    cache_sizes = []
    for (_, text), (*_, n_tokens) in zip(rows, count_tokens_unchunked(path, rows)):
        assert counter.lengths([text]) == [n_tokens]
        cache_sizes.append(sum(map(sys.getsizeof, [counter.known, *counter.known])))
    assert 5_000 < max(cache_sizes) <= 10_000


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_per_word_counting_matches_full_text_encoding(name):
    rng = random.Random(2)
    path = Path(get_tokenizer_path(name))
    fragments = (*FRAGMENTS * 2, *SPECIAL_FRAGMENTS, *'\0。，,:/"я')
    texts = ["".join(rng.choices(fragments, k=i % 60)) for i in range(2000)]
    expected = [
        row[2] for row in count_tokens_unchunked(str(path), list(enumerate(texts)))
    ]
    encoder, boundary = token_counts._LOADERS[path.suffix](path)
    assert split_words(texts, boundary).to_pylist() == list(map(boundary.split, texts))
    counter = token_counts._CachedTokenCounter(encoder, boundary, memory_bytes=1 << 26)
    assert counter.lengths(texts * 2) == expected * 2
    assert counter.known
    assert [counter.lengths([text])[0] for text in texts] == expected


def test_text_without_repeated_words_bypasses_cache():
    path = get_tokenizer_path(queries.TOKENIZER_FILE)
    text = generate_text(1000, 1)
    counter = token_counts._CachedTokenCounter(
        *token_counts._load_json_tokenizer(Path(path)), memory_bytes=1 << 26
    )
    assert counter.lengths([text]) == [count_tokens_unchunked(path, [(1, text)])[0][2]]
    assert not counter.known


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_without_spaces_is_split_at_punctuation(name):
    fragments = (*'文字かカ한กяa7。，、！,.:/"\n\t', "'s", "'", *SPECIAL_FRAGMENTS)
    text = "".join(random.Random(1).choices(fragments, k=50_000))
    tokenizer, boundary = token_counts._load_json_tokenizer(
        Path(get_tokenizer_path(name))
    )
    chunks = split(text, boundary, 1)
    assert max(map(len, chunks)) < 500
    full_encoding, *chunk_encodings = tokenizer.encode_batch(
        [text, *chunks], add_special_tokens=False
    )
    assert [
        token for encoding in chunk_encodings for token in encoding.ids
    ] == full_encoding.ids


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    model = tokenizers.models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])
    tokenizers.Tokenizer(model).save(path := str(tmp_path / "spanning.json"))
    counts_df = count_tokens(documents(spark, [(1, "a a a a")]), path, piece_length=1)
    assert counts_df.first().n_tokens == 4


def test_batches_are_balanced_by_bytes_not_item_count():
    assert split_balanced_batches([100, *[1] * 100, 50, 50], 100) == [
        slice(0, 1),
        slice(1, 101),
        slice(101, 103),
    ]
    assert split_balanced_batches([0, 0], 100) == [slice(0, 2)]
    assert split_balanced_batches([], 100) == []


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, generate_text(99_000, 1)),
    ]
    rows.append((5, "xy" * 20_000))
    docs = with_clashing_columns(documents(spark, rows))
    path = get_tokenizer_path(queries.TOKENIZER_FILE)
    counts_df = count_tokens(docs, path)
    assert counts_df.columns == [*docs.columns, "n_bytes"]
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        count_tokens_unchunked(path, rows),
    )
    assert count_tokens(docs.limit(0), path).isEmpty()


def test_query_flags_documents_over_token_limit(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = count_tokens_unchunked(get_tokenizer_path(queries.TOKENIZER_FILE), rows)
    assert_rows_equal(
        queries.token_counts(spark, small_dir),
        [(*row, row[2] > 512) for row in expected],
    )
