"""Tests that winnowing finds every benchmark window using only built-in DataFrame functions."""

from __future__ import annotations

import random
import re

import pytest

from ledgersift.llm import corpus, queries
from ledgersift.llm.decontamination import drop_contaminated, find_contamination, winnow
from ledgersift.runtime import create_small_dataframe
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_clashing_columns, words


def benchmark(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(spark, list(rows), "item_id bigint, text string")
    )


def brute_force_window_matches(docs, items, window_size=10) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_window = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for pos in range(max(len(tokens) - window_size + 1, bool(tokens))):
            item_ids_by_window.setdefault(tokens[pos : pos + window_size], set()).add(
                item_id
            )
    results = []
    for doc_id, text in docs:
        tokens, matched_item_ids = tokenize(text), set()
        match_mask = bytearray(len(tokens))
        for length in set(map(len, item_ids_by_window)):
            for pos in range(len(tokens) - length + 1):
                if tokens[pos : pos + length] in item_ids_by_window:
                    match_mask[pos : pos + length] = b"\1" * length
                    matched_item_ids |= item_ids_by_window[tokens[pos : pos + length]]
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", match_mask)
        ]
        results.append((doc_id, len(tokens), spans, sorted(matched_item_ids - {None})))
    return results


def test_matches_shared_template_repeated_throughout_document(spark):
    template = generate_text(12, 0)
    items = [(item_id, f"{template} item{item_id}") for item_id in range(5000)]
    docs_df = documents(spark, [(1, f"{template} and " * 20_000)])
    result = find_contamination(docs_df, benchmark(spark, items)).first()
    assert result.spans == [(start, start + 12) for start in range(0, 13 * 20_000, 13)]
    assert result.item_ids == list(range(5000))


def test_winnow_selects_about_two_in_seven_ngrams(spark):
    tokenized_df = create_small_dataframe(
        spark, [(words(7000, 1),)], "words array<string>"
    )
    assert winnow(tokenized_df, span=10, gram_words=5).count() == pytest.approx(
        2000, rel=0.05
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("alphabet", "lengths"), [("ab", (9, 10, 14)), ("abcdefgh", range(3, 9))]
)
def test_matches_brute_force_on_repetitive_texts_without_broadcast(
    spark, monkeypatch, alphabet, lengths
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(1)
    items = list(
        enumerate(" ".join(rng.choices(alphabet, k=n)) for n in list(lengths) * 3)
    )
    items += [(90, "a " * 12), (91, "a b " * 6)]
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(150)]
    texts += [
        f"{prefix} {text} b"
        for _, text in items
        for prefix in ("", "a " * 30, "a b " * 9)
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert_rows_equal(result_df, brute_force_window_matches(enumerate(texts), items))


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item_words = words(14, 1)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words)),
        (10, "Été"),
        (None, "x_y"),
        (3, None),
    ]
    contaminated = [
        (1, "--".join(item_words[2:12]).upper()),
        (None, "X, Y!"),
        *[(2, "ÉTé")] * 2,
    ]
    contaminated.append((3, f"{generate_text(100_000, 2)} {' '.join(item_words)}"))
    clean = [(4, " ".join(item_words[:9])), (2, "été"), (None, None), (5, ""), (5, "")]
    docs_df = with_clashing_columns(documents(spark, contaminated + clean))
    benchmark_df = benchmark(spark, items)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df),
        brute_force_window_matches(contaminated + clean, items),
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        with_clashing_columns(documents(spark, clean)),
    )


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    assert_rows_equal(
        find_contamination(docs_df, benchmark(spark, [])), [(1, 2, [], [])]
    )
    assert find_contamination(docs_df.limit(0), benchmark(spark, [(1, "a")])).isEmpty()


def test_benchmark_overlap_matches_sql_without_python_udfs(
    spark, sample_dir, monkeypatch, capsys
):
    original_materialize = corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: df.explain() or original_materialize(df)
    )
    result_df = queries.benchmark_overlap(spark, sample_dir)
    result_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
    assert not result_df.where("contaminated").isEmpty()
