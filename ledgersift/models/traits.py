"""Categorical features for the fraud model.

Each feature maps a transaction to one of a few named levels. Features depend only on the
transaction itself and on stored profiles, never on its ID, its label or other rows being scored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ledgersift.functions import amounts
from ledgersift.functions.columns import band
from ledgersift.schema import ACCOUNT_TYPES, KYC_STATUSES, RISK_SEGMENTS


@dataclass(frozen=True)
class CategoricalFeature:
    """A feature whose value is one of ``known_levels``, or "unknown" when ``measure`` is null.

    If ``band_ends`` is set, the measure is binned by those upper bounds. Otherwise it is used
    directly as the level index.
    """

    name: str
    known_levels: Sequence[str]
    measure: Callable[[], Column]
    band_ends: Sequence[float] = ()

    @property
    def levels(self) -> list[str]:
        return [*self.known_levels, "unknown"]

    @property
    def column(self) -> str:
        return f"{self.name}_level"


def _binned_feature(
    name: str, measure: Callable[[], Column], bin_edges: Sequence[float], unit: str
) -> CategoricalFeature:
    inner_levels = [f"{low:g} to {high:g}{unit}" for low, high in pairwise(bin_edges)]
    levels = [
        f"up to {bin_edges[0]:g}{unit}",
        *inner_levels,
        f"above {bin_edges[-1]:g}{unit}",
    ]
    return CategoricalFeature(name, levels, measure, bin_edges)


FEATURES = (
    # Tiny amounts are typical of card testing, and 9000 to 10000 of structuring.
    _binned_feature(
        "amount",
        lambda: when(amounts.is_finite(), F.abs("amount")),
        (
            0,
            2,
            3,
            10,
            30,
            100,
            300,
            1_000,
            3_000,
            5_000,
            9_000,
            10_000,
            30_000,
            100_000,
        ),
        unit="",
    ),
    _binned_feature(
        "amount_against_usual",
        lambda: when(amounts.is_finite(), (F.abs("amount") + 1) / col("usual_size")),
        (0.02, 0.05, 0.1, 0.3, 1, 2, 3, 5, 8, 15, 50),
        unit=" times",
    ),
    CategoricalFeature("direction", ("inflow", "outflow"), lambda: col("amount") < 0),
    CategoricalFeature("day", ("weekday", "weekend"), lambda: col("on_weekend")),
    CategoricalFeature("risk_segment", RISK_SEGMENTS, lambda: col("segment_index")),
    CategoricalFeature("kyc_status", KYC_STATUSES, lambda: col("kyc_index")),
    CategoricalFeature("account_type", ACCOUNT_TYPES, lambda: col("type_index")),
    CategoricalFeature(
        "account_holder",
        ("the customer", "someone else"),
        lambda: col("holder_id") != col("customer_id"),
    ),
)


def with_feature_levels(df: DataFrame) -> DataFrame:
    """Add each feature's level index to transactions that have been joined to the profiles."""
    level_cols = {}
    for feature in FEATURES:
        measure = col(feature.column)
        index = (
            band(measure, feature.band_ends)
            if feature.band_ends
            else measure.cast("int")
        )
        level_cols[feature.column] = coalesce(index, lit(len(feature.known_levels)))
    return df.withColumns(
        {feature.column: feature.measure() for feature in FEATURES}
    ).withColumns(level_cols)
