"""Fuzzy matching of customer names within edit distance 1, without enumerating pairs.

Deleting one letter from a name gives a *deletion variant* (the ``stem`` column). Two names differ
by one substitution if and only if they share a variant at the same position, and by one insertion
if and only if one is a variant of the other. Counting customers per variant therefore counts each
similar customer once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lead,
    least,
    length,
    lit,
    lower,
    octet_length,
    overlay,
    regexp_replace,
    sequence,
    sha2,
    substring,
    when,
)

from ledgersift.operators.skew import lookup
from ledgersift.runtime import materialize, repartition_small_input

# Long names are processed in fixed-size blocks, and strings over the byte limit are shuffled as
# SHA-256 hashes. Otherwise every deletion variant would cost as much as the full name.
_BLOCK_LETTERS = 128
_MAX_UNHASHED_BYTES = 32


def similar_customer_names(customers: DataFrame, min_letters: int = 8) -> DataFrame:
    """Return the match count and smallest matching id for each customer with a similar name.

    Names are lowercased and stripped of non-letters before comparison.
    """
    normalized_name = regexp_replace(lower("name"), r"\P{L}+", "")
    normalized = customers.select("customer_id", normalized_name.alias("name"))
    candidates = materialize(normalized.where(length("name") >= min_letters))
    names = candidates.groupBy("name").agg(
        count("*").alias("n_customers"), F.min("customer_id").alias("first_id")
    )
    fuzzy_matches = _match_names_one_edit_apart(names)
    is_first = col("customer_id") == col("first_id")
    candidates_with_counts = lookup(candidates, names, "name").drop("name")
    next_id = F.min("customer_id").alias("next_id")
    exact_matches = (
        candidates_with_counts.where(~is_first).groupBy("first_id").agg(next_id)
    )
    matches = fuzzy_matches.join(exact_matches, "first_id", "full").fillna(
        {"n_near": 0}
    )
    first_exact_match_id = when(is_first, col("next_id")).otherwise(col("first_id"))
    return lookup(candidates_with_counts, matches, "first_id").select(
        "customer_id",
        (col("n_customers") - 1 + col("n_near")).alias("n_similar"),
        least(first_exact_match_id, col("near_id")).alias("first_similar_id"),
    )


def _hash_if_long(text: Column) -> Column:
    return when(octet_length(text) <= _MAX_UNHASHED_BYTES, text).otherwise(
        sha2(text, 256)
    )


def _split_name_blocks(names: DataFrame) -> DataFrame:
    """Return each block's ``letters``, plus one lookahead letter, and its surrounding context.

    A name missing one of the block's letters has the same context around a block one letter shorter.
    """
    start = col("start")

    def get_block_context(n_letters: int) -> Column:
        return _hash_if_long(overlay("name", lit("|"), start, n_letters))

    block_starts = sequence(lit(1), length("name") + 1, lit(_BLOCK_LETTERS))
    return names.withColumn("start", explode(block_starts)).select(
        "first_id",
        "n_customers",
        substring("name", start, _BLOCK_LETTERS + 1).alias("letters"),
        get_block_context(_BLOCK_LETTERS).alias("around_block"),
        get_block_context(_BLOCK_LETTERS - 1).alias("around_shorter"),
    )


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Generate each name's variants by block and deleted position; position 0 is the original."""
    position = col("position")
    positions = sequence(lit(0), least(length("letters"), lit(_BLOCK_LETTERS)))
    is_original = position == 0
    context = when(is_original, col("around_shorter")).otherwise(col("around_block"))
    remaining_letters = when(~is_original, overlay("letters", lit(""), position, 1))
    block_variant = substring(
        remaining_letters.otherwise(col("letters")), 1, _BLOCK_LETTERS - 1
    )
    # Deleting either of two identical adjacent letters gives the same variant; count it only once.
    is_repeated_letter = substring("letters", position, 1) == substring(
        "letters", position + 1, 1
    )
    return (
        _split_name_blocks(repartition_small_input(names))
        .withColumn("position", explode(positions))
        .withColumn("stem", concat_ws("/", context, block_variant))
        .select(
            "first_id",
            "n_customers",
            position,
            _hash_if_long(col("stem")).alias("stem"),
            (~is_original & ~is_repeated_letter).alias("is_distinct"),
        )
    )


def _match_names_one_edit_apart(names: DataFrame) -> DataFrame:
    """Return, per name, the count and smallest id of customers at edit distance 1.

    Names are distinct, so the number sharing a variant is bounded by the possible letter insertions.
    """
    n_customers = col("n_customers")
    first_id = col("first_id")
    is_original = col("position") == 0
    is_distinct = col("is_distinct")
    variant_window = Window.partitionBy("stem")

    def aggregate_insert_delete_matches(agg_func, value: Column) -> Column:
        longer = agg_func(when(is_distinct, value)).over(variant_window)
        shorter = agg_func(when(is_original, value)).over(variant_window)
        return when(is_original, longer).when(is_distinct, shorter)

    substitution_window = Window.partitionBy("stem", "position").orderBy(first_id)
    unbounded_window = substitution_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_id = F.min(first_id).over(unbounded_window)
    next_id = lead(first_id).over(substitution_window)
    min_other_id = when(min_id < first_id, min_id).otherwise(next_id)
    return (
        _generate_deletion_variants(names)
        .withColumn(
            "n_near",
            coalesce(aggregate_insert_delete_matches(F.sum, n_customers), lit(0)),
        )
        .withColumn("near_id", aggregate_insert_delete_matches(F.min, first_id))
        .withColumn(
            "n_near",
            col("n_near") + F.sum(n_customers).over(unbounded_window) - n_customers,
        )
        .withColumn("near_id", least("near_id", min_other_id))
        .where(col("n_near") > 0)
        .groupBy("first_id")
        .agg(F.sum("n_near").alias("n_near"), F.min("near_id").alias("near_id"))
    )
