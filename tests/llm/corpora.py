"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift.runtime import create_small_dataframe

# Names that collide with the operators' temporary and output columns.
CLASHING_NAMES = (
    *(
        "_salt",
        "_content",
        "_piece",
        "_rank",
        "_row",
        "_score",
        "_n_uses",
        "size",
        "words",
    ),
    *(
        "start",
        "count",
        "node",
        "row",
        "blob",
        "score",
        "shard",
        "slot",
        "n_tokens",
        "kept",
        "a.b",
    ),
)


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def generate_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, list(rows), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))
