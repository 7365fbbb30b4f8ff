"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ledgersift.llm import near_duplicates, queries
from ledgersift.llm.minmax import MinMaxHasher, required_band_count, shingle_set
from ledgersift.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_clashing_columns, words


def brute_force_clusters(texts, threshold="0.8", n=5) -> list[tuple]:
    shingles = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        shingles.append(
            {tuple(tokens[pos : pos + n]) for pos in range(max(1, len(tokens) - n + 1))}
            - {()}
        )
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = f"edit{rng.random()}"
    return edited


def test_min_and_max_hashes_estimate_jaccard_similarity():
    hasher, matches = MinMaxHasher(n_bands=40), []
    for seed in range(100):
        tokens = [f"{seed}-{i}".encode() for i in range(100)]
        a, b = (
            shingle_set(b" ".join(subset), 1) for subset in (tokens[:80], tokens[20:])
        )
        matches.append(hasher.signature(a) == hasher.signature(b))
    assert np.mean(matches, axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.015)
    assert np.mean(matches, axis=(1, 2)).var() < 1.4 * 0.6 * 0.4 / 240


def test_band_count_is_minimal_for_false_negative_rate():
    n_bands = required_band_count(0.8, 1e-6)
    assert (1 - 0.8**6) ** n_bands <= 1e-6 < (1 - 0.8**6) ** (n_bands - 1)
    assert required_band_count(1.0, 1e-6) == 1


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("similarity", "n"), [("0.8", 5), ("0.85", 3)])
def test_transitive_clusters_match_brute_force_near_threshold(spark, similarity, n):
    rng, texts = random.Random(n), []
    for seed in range(6):
        variants = [words(80 + 20 * seed, seed)]
        for _ in range(70):
            variants.append(
                apply_random_edits(rng.choice(variants[:12]), rng.randint(0, 5), rng)
            )
        texts += map(" ".join, variants[seed % 2 :])
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), float(similarity), n
    )
    assert_rows_equal(result_df, brute_force_clusters(texts, similarity, n))


def test_similarity_threshold_is_inclusive(spark):
    a, b = ([f"{prefix}{i}" for i in range(100)] for prefix in "ab")
    texts = [" ".join(tokens) for tokens in (a, a[:85], b, b[:84])]
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), 0.85, 1)
    assert_rows_equal(
        result_df.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_large_cluster_and_shared_boilerplate_need_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    original = words(120, 0)
    footer = generate_text(100, -1)
    variants = [
        *(" ".join(apply_random_edits(original, 2, rng)) for _ in range(400)),
        " ".join(original),
    ]
    texts = [
        *variants,
        *(f"{generate_text(16, seed)} {footer}" for seed in range(2, 402)),
    ]
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    assert (
        find_near_duplicates(documents(spark, enumerate(texts))).where("kept").count()
        == 401
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_edge_case_texts(spark):
    long_text = generate_text(100_000, 1)
    texts = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\x0bTWO ",
        "É",
        "é",
        "a\xa0b",
        long_text,
        f"{long_text} x",
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(documents(spark, enumerate(texts)))
    )
    assert_rows_equal(result_df, brute_force_clusters(texts))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(5, "a"), (5, "a"), (9, "A"), (7, "c"), (7, "b"), (None, "a"), (8, None)]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    expected_df = documents(spark, [(5, "a"), (7, "b"), (None, "a"), (8, None)])
    assert_rows_equal(deduplicated_df, with_clashing_columns(expected_df))


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_classes_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert_matches_sql(result_df, queries.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)
