"""Toxicity scoring by compression distance, with thresholds calibrated on all labelled documents.

Each window is scored by the bytes the toxic dictionary saves in excess of a margin. A document's
evidence is the maximum rolling average of those savings, so a long text does not dilute a toxic
passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    posexplode_outer,
    when,
    xxhash64,
)

from ledgersift.functions.columns import unique_column_name
from ledgersift.llm import corpus
from ledgersift.llm.corpus import materialize_and_free_shuffle
from ledgersift.llm.dictionaries import CompressionDictionaries, train_dictionaries
from ledgersift.runtime import create_small_dataframe

# Calibration selects a margin of 0 to 3 bytes.
_N_MARGINS = 4
_STRETCH_WINDOWS = 128
# Smooth the rolling average with this many zero-gain windows so that a single match in a very
# short text is not overweighted.
_PRIOR_WINDOWS = 8
# Evidence is measured in hundredths of a byte. A window cannot save more than its length, so the
# histogram collected during calibration has at most a few thousand rows.
_STEPS_PER_BYTE = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Classifies a text as toxic if its evidence at ``margin`` is at least ``threshold``.

    Each row is scored independently on its full text alone, regardless of id. Null and empty texts
    score 0. Empty input produces empty output.
    """

    dictionaries: CompressionDictionaries
    margin: int
    threshold: float

    def score(self, docs_df: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace a 0-1 score column that increases with evidence; 0.5 or more is toxic."""
        evidence_ratio = (
            _score_evidence(self.dictionaries)[self.margin] / self.threshold
        )
        return corpus.prepare_for_arrow(docs_df).withColumn(
            name, 1 - 1 / (1 + F.pow(evidence_ratio, 2))
        )

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that score below 0.5, preserving all columns."""
        score_col = unique_column_name("_score", docs_df)
        return (
            self.score(docs_df, score_col).where(col(score_col) < 0.5).drop(score_col)
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` value of 1 or 0 in ``labels``.

    The dictionaries are trained on a deterministic sample of full texts, limited to ``sample_docs``
    documents and ``sample_bytes`` bytes per class. The margin and threshold are chosen to minimize
    misclassifications over all labelled documents.

    Labels containing nulls are ignored, and a document with conflicting labels is treated as toxic.
    If either class has no examples, the model scores everything 0.
    """
    labels_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = corpus.materialize_join_keys(
        labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    texts_df = docs_df.select("doc_id", corpus.text().alias("text"))
    sample = _sample_texts_by_class(texts_df, labels_df, sample_docs, sample_bytes)
    dictionaries = train_dictionaries(sample[True], sample[False])
    labelled_df = corpus.prepare_for_arrow(texts_df.join(labels_df, "doc_id"))
    return ToxicityModel(dictionaries, *_calibrate(labelled_df, dictionaries))


def _sample_texts_by_class(
    texts_df: DataFrame, marks: DataFrame, n_docs: int, n_bytes: int
) -> dict[bool, list[bytes]]:
    """Sample distinct texts in id-hash order, up to ``n_docs`` and ``n_bytes`` per class."""
    id_hash = xxhash64("doc_id").alias("draw")
    class_dfs = [
        marks.where(condition).orderBy(id_hash).limit(n_docs)
        for condition in ("toxic", "NOT toxic")
    ]
    candidates_df = texts_df.join(broadcast(class_dfs[0].union(class_dfs[1])), "doc_id")
    examples_df = materialize_and_free_shuffle(
        candidates_df.groupBy(id_hash, "toxic").agg(F.min("text").alias("text"))
    )
    sizes_df = examples_df.select(
        "draw", "toxic", octet_length("text"), xxhash64("text")
    )
    remaining_bytes = {True: n_bytes, False: n_bytes}
    selected = {}
    for sample_key, is_toxic, size, text_hash in sorted(sizes_df.collect()):
        if size <= remaining_bytes[is_toxic] and text_hash not in selected:
            remaining_bytes[is_toxic] -= size
            selected[text_hash] = (sample_key,)
    sample_keys_df = broadcast(
        create_small_dataframe(
            texts_df.sparkSession, list(selected.values()), "draw bigint"
        )
    )
    sample_df = examples_df.join(sample_keys_df, "draw").select(
        "draw", "toxic", corpus.text_bytes()
    )
    sample = {True: [], False: []}
    for _, is_toxic, text in sorted(sample_df.collect()):
        sample[is_toxic].append(bytes(text))
    return sample


def _score_evidence(dictionaries: CompressionDictionaries) -> Column:
    """Return an array column with the text's evidence at each margin."""
    margins = np.arange(_N_MARGINS)[:, None]

    def compute_max_rolling_gain(gains: np.ndarray) -> np.ndarray:
        n_windows = min(len(gains), _STRETCH_WINDOWS)
        cumulative_gains = np.maximum(np.append(0, gains) - margins, 0).cumsum(axis=1)
        max_gains = (
            cumulative_gains[:, n_windows:] - cumulative_gains[:, :-n_windows]
        ).max(axis=1)
        return max_gains * _STEPS_PER_BYTE / (n_windows + _PRIOR_WINDOWS)

    @arrow_udf("array<double>")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure_gains = dictionaries.gain_meter()
        for texts in batches:
            yield pa.array(
                [
                    compute_max_rolling_gain(measure_gains(text.as_py()))
                    for text in texts
                ]
            )

    return evidence(corpus.text_bytes())


def _calibrate(
    labelled_df: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, float]:
    """Return the margin and threshold with the fewest misclassifications.

    Candidate thresholds are the midpoints between adjacent observed evidence levels.
    """
    evidence_df = labelled_df.select(
        "toxic", posexplode_outer(_score_evidence(dictionaries))
    )
    net_toxic = F.sum(when(col("toxic"), 1).otherwise(-1))
    histogram = sorted(
        evidence_df.groupBy("pos", F.round("col")).agg(net_toxic).collect()
    )
    candidates = [(0, 0, math.inf)]
    for margin in range(_N_MARGINS):
        bins = [
            (level, net_toxic)
            for bin_margin, level, net_toxic in histogram
            if bin_margin == margin
        ]
        error_reduction = 0
        for (lower_level, _), (level, net_toxic) in reversed(list(zip(bins, bins[1:]))):
            error_reduction += net_toxic
            candidates.append((error_reduction, margin, (lower_level + level) / 2))
    return max(candidates, key=lambda candidate: candidate[0])[1:]
