"""Primary and foreign key checks, since Spark tables declare but do not enforce these constraints.

When a dimension is too large to broadcast, checks aggregate row counts by key first. Only the
violating key values, normally few, are joined back to the transactions.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from ledgersift.functions import amounts
from ledgersift.functions.columns import named, concat_matching_names
from ledgersift.operators.cleaning import is_complete
from ledgersift.operators.skew import (
    HotKeys,
    repartition_by_key,
    lookup,
    transform_with_skew_split,
)
from ledgersift.runtime import fits_broadcast, materialize, materialize_for_join
from ledgersift.schema import FACTS, REASONS, Dimensions, TableSpec

# The entity each foreign key references, as used in violation reasons and check names.
_ENTITY_BY_FOREIGN_KEY = {
    "customer_id": "customer",
    "account_id": "account",
    "date_key": "date",
}
_UNKNOWN_KEY_FLAGS = {
    key: f"unknown_{entity}" for key, entity in _ENTITY_BY_FOREIGN_KEY.items()
}


def _count_rows_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(count("*").alias("n_rows"))


def _find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null key values with their row counts.

    Only hot keys are pre-aggregated before the shuffle, because partial aggregation holds all of
    an input split's keys in memory.
    """
    keys = rows.select(key).dropna()
    count_by_key = partial(_count_rows_by_key, key=key)
    hot_keys = HotKeys(keys, key, gathered=True)
    key_counts = transform_with_skew_split(
        keys,
        hot_keys,
        ordinary=lambda df: count_by_key(repartition_by_key(df, key)),
        busy=count_by_key,
    )
    return key_counts.where(col("n_rows") > 1)


def find_unknown_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from the dimension, with their fact row counts."""
    return _count_rows_by_key(facts.dropna(subset=key), key).join(
        dimension, key, "left_anti"
    )


def primary_key_violations(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return null or duplicate primary key values with their row counts."""
    key = col(spec.primary_key)
    return (
        _count_rows_by_key(rows, spec.primary_key)
        .where(key.isNull() | (col("n_rows") > 1))
        .select(lit(spec.name).alias("table_name"), key.alias("key_value"), "n_rows")
    )


def _with_unknown_key_flags(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the `_UNKNOWN_KEY_FLAGS` columns, marking non-null keys missing from their dimension."""
    flagged = facts
    for spec, dimension in dimensions.with_specs():
        key = spec.primary_key
        flag = _UNKNOWN_KEY_FLAGS[spec.primary_key]
        if fits_broadcast(known_keys := dimension.select(key)):
            lookup_keys = known_keys
            is_unknown = col(flag).isNull() & col(key).isNotNull()
        else:
            lookup_keys = materialize_for_join(
                find_unknown_keys(facts, known_keys, key).select(key)
            )
            is_unknown = col(flag).isNotNull()
        key_markers = lookup_keys.withColumn(flag, lit(True))
        flagged = lookup(flagged, key_markers, key, "left", hot=HotKeys(facts, key))
        flagged = flagged.withColumn(flag, is_unknown)
    return flagged


def foreign_key_violations(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return one row per fact and foreign key missing from its dimension. Null keys are allowed."""
    return (
        _with_unknown_key_flags(
            facts.select("transaction_id", *_UNKNOWN_KEY_FLAGS), dimensions
        )
        .where(greatest(*_UNKNOWN_KEY_FLAGS.values()))
        .withColumns(
            {key: when(col(flag), col(key)) for key, flag in _UNKNOWN_KEY_FLAGS.items()}
        )
        .unpivot("transaction_id", list(_UNKNOWN_KEY_FLAGS), "fk_column", "fk_value")
        .dropna(subset="fk_value")
    )


def with_key_violations(
    rows: DataFrame, key: str, dimensions: Dimensions | None = None
) -> DataFrame:
    """Add a `REASONS` column listing each row's primary ``key`` and foreign key violations.

    All rows with a duplicate key are flagged, because there is no way to tell which is correct.
    """
    duplicate_keys = materialize_for_join(
        _find_duplicate_keys(rows, key).select(key, lit(True).alias("repeated_id"))
    )
    flagged = _with_unknown_key_flags(rows, dimensions) if dimensions else rows
    flags = ["repeated_id", *flagged.columns[len(rows.columns) :]]
    violations = {"null_id": col(key).isNull()} | {flag: col(flag) for flag in flags}
    return lookup(flagged, duplicate_keys, key, "left", hot=HotKeys(rows, key)).select(
        *map(named, rows.columns), concat_matching_names(violations).alias(REASONS)
    )


def count_quality_failures(facts: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return a single row with the table's ``n_rows`` and the failure count of each quality check.

    One scan of the facts finds duplicate ids. A second counts rows per value of all three foreign
    keys; row-level check failures are summed from its ``date_key`` groups.
    """
    key = FACTS.primary_key
    fk_column = col("subject")
    violations = {"id_filled": col(key).isNull(), "row_complete": ~is_complete(facts)}
    value_counts = (
        facts.withColumns(violations)
        .unpivot(list(violations), list(_ENTITY_BY_FOREIGN_KEY), "subject", "value")
        .groupBy("subject", "value")
        .agg(
            count("*").alias("n_rows"),
            *(count_if(name).alias(name) for name in violations),
        )
    )
    dimension_keys = (
        dimension.select(lit(spec.primary_key), spec.primary_key, lit(True))
        for spec, dimension in dimensions.with_specs()
    )
    known_keys = reduce(DataFrame.union, dimension_keys).toDF(
        "subject", "value", "is_known"
    )
    is_unknown = col("value").isNotNull() & col("is_known").isNull()
    counts = value_counts.join(known_keys, ["subject", "value"], "left").select(
        *(
            when(fk_column == "date_key", col(name)).alias(name)
            for name in ("n_rows", *violations)
        ),
        *(
            when(is_unknown & (fk_column == column), col("n_rows")).alias(
                f"{entity}_known"
            )
            for column, entity in _ENTITY_BY_FOREIGN_KEY.items()
        ),
    )
    duplicate_counts = _find_duplicate_keys(facts, key).select(
        col("n_rows").alias("id_unique")
    )
    counts = counts.unionByName(duplicate_counts, allowMissingColumns=True)
    return counts.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns)
    )


def deduplicate_and_flag_conflicts(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate rows, adding ``n_copies`` and ``has_conflict`` (distinct rows share the key)."""
    hot_keys = HotKeys(rows, key, gathered=True)

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*map(named, rows.columns)).agg(count("*").alias("n_copies"))

    def process_regular_keys(rows: DataFrame) -> DataFrame:
        n_versions = count(key).over(Window.partitionBy(key))
        return deduplicate(repartition_by_key(rows, key)).withColumn(
            "has_conflict", n_versions > 1
        )

    def process_hot_keys(rows: DataFrame) -> DataFrame:
        versions = materialize(deduplicate(rows))
        conflict_flags = versions.groupBy(key).agg(
            (count(key) > 1).alias("has_conflict")
        )
        return lookup(
            versions,
            materialize_for_join(conflict_flags),
            key,
            hot=hot_keys,
            match_nulls=True,
        )

    return transform_with_skew_split(
        rows, hot_keys, process_regular_keys, process_hot_keys
    )


def account_owner_mismatches(
    facts: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Summarize activity per account and customer where the customer is not the account holder."""
    known_customers = customers.select("customer_id", lit(True).alias("holder_known"))
    holders = accounts.select("account_id", "customer_id").where(
        col("customer_id").isNotNull()
    )
    holders = lookup(holders, known_customers, "customer_id", "left").fillna(
        {"holder_known": False}
    )
    activity = facts.groupBy("account_id", "customer_id").agg(
        amounts.total_txn(), amounts.fraud_txn()
    )
    activity_with_holders = lookup(
        activity,
        holders.withColumnRenamed("customer_id", "holder_id"),
        "account_id",
        hot=HotKeys(facts, "account_id"),
    )
    return activity_with_holders.where(col("customer_id") != col("holder_id")).select(
        "account_id",
        "customer_id",
        "holder_id",
        "holder_known",
        "total_txn",
        "fraud_txn",
    )
