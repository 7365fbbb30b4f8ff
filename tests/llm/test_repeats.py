"""Tests that suffix arrays are sorted and repeat removal matches brute-force window counting."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.llm import queries
from ledgersift.llm.anchors import split_segments
from ledgersift.llm.corpus import read_table
from ledgersift.llm.repeats import remove_repeats
from ledgersift.llm.suffix_array import compute_lcp_array, sort_suffixes
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns

REPETITIVE_BYTES = st.lists(st.sampled_from([0, 0, 1, 97, 255]), max_size=80).map(bytes)


def brute_force_removals(rows, window_size) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        b[pos : pos + window_size]
        for _, b in encoded_docs
        for pos in range(len(b) - window_size + 1)
    )
    removals = []
    for doc_id, content in encoded_docs:
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - window_size + 1):
            if counts[content[pos : pos + window_size]] > 1:
                removal_mask[pos : pos + window_size] = b"\1" * window_size
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removal_mask)
        ]
        removals.append(
            (
                doc_id,
                len(content),
                spans,
                bytes(b for b, removed in zip(content, removal_mask) if not removed),
            )
        )
    return removals


@settings(database=None, max_examples=400, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 90))
def test_two_stage_sort_orders_suffixes(content, depth):
    text = np.frombuffer(content, np.uint8)
    suffix_array = sort_suffixes(text, depth)
    prefixes = [content[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@settings(database=None, deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 5))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(content, reach):
    starts, anchor_by_window = [], {}
    for start, length, anchor, _ in split_segments(content, 5, reach).T:
        for pos in range(start, start + length - 4):
            starts.append(pos)
            assert anchor_by_window.setdefault(content[pos : pos + 5], anchor) == anchor
    assert starts == list(range(len(content) - 4))


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("window", "block_bytes"), [(200, 1 << 17), (200, 2000), (9, 500)]
)
def test_matches_brute_force_on_shared_passages_in_varied_contexts(
    spark, window, block_bytes
):
    rng = random.Random(1)
    passage = generate_text(150, 0)
    texts = [
        generate_text(rng.randrange(60), seed)
        + passage[: rng.choice([90, 199, 200, 500])]
        + generate_text(40, ~seed)
        for seed in range(100, 220, 2)
    ]
    rows = list(enumerate([*texts, texts[0], passage[600:] + "|" + passage[600:]]))
    result_df = remove_repeats(documents(spark, rows), window, block_bytes)
    assert_rows_equal(result_df.drop("text"), brute_force_removals(rows, window))


def test_handles_edge_case_texts(spark):
    shared_text = generate_text(60, 1)
    long_text = generate_text(50_000, 2)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 200,
        "b" * 201,
        "cde" * 20_000,
        "\0" * 450,
        long_text,
    ]
    texts += [
        long_text[16_300:16_520],
        f"é{shared_text}é",
        f"©{shared_text}è",
        long_text[:150],
        long_text[150:300],
    ]
    result_df = remove_repeats(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert_rows_equal(
        result_df.drop("text"), brute_force_removals(enumerate(texts), 200)
    )


def test_split_utf8_sequence_becomes_replacement_character(spark):
    docs_df = documents(
        spark,
        [(1, f"{generate_text(60, 1)}é one"), (2, f"{generate_text(60, 1)}è two")],
    )
    assert_rows_equal(remove_repeats(docs_df).select("text"), [("� one",), ("� two",)])


def test_deduplicates_rows_and_drops_null_ids(spark):
    text = generate_text(100, 1)
    docs_df = documents(spark, [(1, text), (1, text), (None, text)])
    assert_rows_equal(remove_repeats(docs_df).select("doc_id", "text"), [(1, text)])
    assert remove_repeats(docs_df.limit(0)).isEmpty()


def test_repeated_passages_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_removals(rows, 200)
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)
