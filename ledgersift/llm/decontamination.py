"""Detect benchmark contamination in training documents by winnowing, using only built-in functions.

See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). The minimum
n-gram hash in each run of ``span`` words is selected as a fingerprint. Texts that share such a run
therefore share a fingerprint, although only about two in seven n-grams are kept. When a document
matches a benchmark fingerprint, the match is extended to the surrounding windows, which are then
compared word for word. Both steps are equi-joins, so a phrase common to many items and documents
does not trigger pairwise comparisons.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ledgersift.functions.columns import named, unique_column_name
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.operators.skew import lookup
from ledgersift.runtime import repartition_small_input

# Matches runs of ASCII letters, digits and non-ASCII characters. Characters are listed individually
# because the JVM then uses a lookup table, which is several times faster than testing ranges.
WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, item_ids)`` for each row of ``docs``.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. Matching ignores ASCII case. ``spans`` holds the maximal zero-based word ranges covered
    by matching windows, and ``item_ids`` the sorted ids of the matching items. There are no false
    negatives for any value of ``gram_words``.

    In both inputs, null and empty texts have no words and long texts are not truncated. Each row is
    evaluated independently, even if it is a duplicate or has a null id. Items with a null id
    contribute to ``spans`` but not to ``item_ids``. Other columns are ignored. Empty ``docs`` gives
    an empty result, and an empty benchmark gives no matches.
    """
    overlaps_df = _find_overlaps(docs, benchmark, window_words, gram_words)
    counts_df = repartition_small_input(docs.select("doc_id", "text")).select(
        _row().alias("row"), corpus.word_count(WORD).alias("n_words")
    )
    array_cols = (coalesce(name, array()).alias(name) for name in ("spans", "item_ids"))
    return counts_df.join(overlaps_df, "row", "left").select(
        "row.doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Drop rows for which `find_contamination` finds a match, preserving all columns."""
    key_col = unique_column_name("_row", docs)
    contaminated_keys = _find_overlaps(
        docs, benchmark, window_words, gram_words
    ).select(col("row").alias(key_col))
    clean_df = docs.withColumn(key_col, _row()).join(
        corpus.materialize_join_keys(contaminated_keys), key_col, "left_anti"
    )
    return clean_df.select(*map(named, docs.columns))


def winnow(
    words_df: DataFrame, span: int, gram_words: int, context_words: int = 0
) -> DataFrame:
    """Explode ``words`` into one row per ``fingerprint``, preserving the other columns.

    ``first`` is the offset of the first window that selects the fingerprint. It also represents the
    following windows for as long as its n-gram remains their leftmost minimum. ``context`` holds
    up to ``context_words`` words starting at ``first``.
    """
    ngram_size = min(gram_words, span)
    words, hashes, minima = map(col, ("words", "hashes", "minima"))

    def rolling_apply(values: Column, length: int, func) -> Column:
        starts = sequence(lit(0), F.size(values) - length)
        results = transform(
            starts, lambda pos: func(*(values[pos + i] for i in range(length)))
        )
        return when(F.size(values) >= length, results)

    def emit_if_new(min_hash: Column, pos: Column) -> Column:
        is_new = (
            (pos == 0) | (min_hash != minima[pos - 1]) | (min_hash == hashes[pos - 1])
        )
        context = _extract_phrase(pos, lit(context_words), context_words).alias(
            "context"
        )
        return when(
            is_new, struct(min_hash.alias("fingerprint"), pos.alias("first"), context)
        )

    rolling_min = (
        rolling_apply(hashes, span - ngram_size + 1, least)
        if span > ngram_size
        else hashes
    )
    fingerprints = array_compact(transform(minima, emit_if_new))
    return (
        words_df.withColumn("hashes", rolling_apply(words, ngram_size, xxhash64))
        .withColumn("minima", rolling_min)
        .select(*words_df.drop("words").columns, inline(fingerprints))
    )


def _row() -> Column:
    """Return a join key that distinguishes rows with null or equal ids. Struct keys are null-safe."""
    return struct("doc_id", xxhash64(corpus.text()).alias("text_hash"))


def _extract_words() -> Column:
    lowercased = translate(
        corpus.text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD), 0).alias("words")


def _extract_phrase(start: Column, length: Column, max_length: int) -> Column:
    """Concatenate ``length`` words from ``start``. Unlike a slice, this avoids a full array copy."""
    phrase_words = (
        when(length > i, get("words", start + i)) for i in range(max_length)
    )
    return concat_ws(" ", *phrase_words)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return ``(row, item_ids, spans)`` for rows with at least one benchmark match."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and grams must have at least one word")
    items_df = materialize_and_free_shuffle(
        benchmark.select("item_id", _extract_words())
    )
    items_df = items_df.withColumn(
        "length", least(F.size("words"), lit(window_words))
    ).where("length > 0")
    words_df = repartition_small_input(docs.select("doc_id", "text")).select(
        _row().alias("row"), _extract_words()
    )

    # Short items need denser fingerprints. Bucket lengths by power of two, with one pass per bucket.
    span = when(col("length") == window_words, window_words).otherwise(
        2 ** floor(log2("length"))
    )
    span_sizes = [
        int(size) for (size,) in items_df.select(span).distinct().collect()
    ] or [window_words]
    candidate_dfs = (
        _extend_matches(
            words_df, items_df.where(span == size), size, gram_words, window_words
        )
        for size in span_sizes
    )
    candidates_df = materialize_and_free_shuffle(reduce(DataFrame.union, candidate_dfs))

    starts = sequence(lit(0), F.size("words") - col("length"))
    phrases = transform(
        starts, lambda start: _extract_phrase(start, col("length"), window_words)
    )
    windows_df = materialize_and_free_shuffle(
        items_df.select("item_id", explode(array_distinct(phrases)).alias("phrase"))
    )
    # Join positions and item ids separately so that repeated boilerplate does not fan out per item.
    matches_df = lookup(
        candidates_df, windows_df.select("phrase").distinct(), "phrase", "left_semi"
    )
    matched_items_df = lookup(
        matches_df.select("row", "phrase").distinct(), windows_df, "phrase"
    )
    item_ids_df = matched_items_df.groupBy("row").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return materialize_and_free_shuffle(
        item_ids_df.join(corpus.merge_spans(matches_df, "row"), "row")
    )


def _extend_matches(
    words_df: DataFrame,
    items_df: DataFrame,
    span: int,
    gram_words: int,
    window_words: int,
) -> DataFrame:
    """Extend fingerprint matches with the items into candidate ``(row, start, end, phrase)`` rows.

    Each fingerprint includes the context words needed to extend it, so the text is not read again.
    """
    item_fingerprints = winnow(
        items_df.select("length", "words"), span, gram_words
    ).select("fingerprint", "length")
    max_shift = max(0, span - gram_words)
    max_length = min(2 * span - 1, window_words)
    shift, length = col("shift"), col("length")
    return (
        winnow(words_df, span, gram_words, context_words=max_shift + max_length)
        .join(corpus.materialize_join_keys(item_fingerprints.distinct()), "fingerprint")
        .withColumn("words", split("context", " "))
        .withColumn("shift", explode(lit(list(range(max_shift + 1)))))
        .where(shift + length <= F.size("words"))
        .select(
            "row",
            (col("first") + shift).alias("start"),
            (col("first") + shift + length).alias("end"),
            _extract_phrase(shift, length, max_length).alias("phrase"),
        )
    )
