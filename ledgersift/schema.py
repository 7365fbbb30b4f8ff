"""Schema definitions for the warehouse tables and their input datasets.

Table creation, casting, key validation and stream readers all use these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's name, column types and keys.

    ``dimensions`` lists the tables referenced by foreign keys. Each foreign key column has the
    same name as the referenced dimension's primary key.
    """

    name: str
    types: Mapping[str, str]
    primary_key: str | None = None
    dimensions: tuple[TableSpec, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return to_ddl(self.types)

    @property
    def foreign_keys(self) -> list[str]:
        return [dimension.primary_key for dimension in self.dimensions]

    def key_role(self, column: str) -> str:
        if column == self.primary_key:
            return "primary"
        return "foreign" if column in self.foreign_keys else "none"


CUSTOMERS = TableSpec(
    "dim_customers",
    {
        "customer_id": "bigint",
        "name": "string",
        "kyc_status": "string",
        "risk_segment": "string",
    },
    primary_key="customer_id",
)

ACCOUNTS = TableSpec(
    "dim_accounts",
    {
        "account_id": "bigint",
        "customer_id": "bigint",
        "account_type": "string",
        "balance_limit": "double",
    },
    primary_key="account_id",
)

DATES = TableSpec(
    "dim_date",
    {
        "date_key": "bigint",
        "full_date": "date",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
    primary_key="date_key",
)

FACTS = TableSpec(
    "fact_transactions",
    {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "account_id": "bigint",
        "date_key": "bigint",
        "amount": "double",
        "is_fraud": "boolean",
    },
    primary_key="transaction_id",
    dimensions=(CUSTOMERS, ACCOUNTS, DATES),
)

# In load order: dimensions must be populated before facts can be validated against them.
STAR_TABLES = (CUSTOMERS, ACCOUNTS, DATES, FACTS)

# Source system records: the fact columns plus a free-text memo.
SOURCE_RECORDS = TableSpec("source_records", {**FACTS.types, "memo": "string"})

SOURCE_LINES = TableSpec("transaction_lines", {"line_id": "bigint", "line": "string"})

STAGED = TableSpec(
    "staged_transactions", dict.fromkeys(SOURCE_RECORDS.columns, "string")
)

BRANCH_FILES = TableSpec(
    "branch_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
)

FEED = TableSpec(
    "transaction_feed",
    {
        "message_id": "bigint",
        "operation": "string",
        **FACTS.types,
        "booked_at": "timestamp_ntz",
        "published_at": "timestamp_ntz",
    },
)

CUSTOMER_RECORDS = TableSpec(
    "customer_records",
    {"record_id": "bigint", **CUSTOMERS.types, "effective_at": "timestamp_ntz"},
)

ACCOUNT_EXTRACT = TableSpec(
    "account_extract",
    dict.fromkeys(["account_no", "holder_no", "product", "limit_amount"], "string"),
)

# Maps the account system's column names to warehouse column names.
ACCOUNT_MAPPING = {
    "account_no": "account_id",
    "holder_no": "customer_id",
    "product": "account_type",
    "limit_amount": "balance_limit",
}

# Expected values for the categorical dimension columns.
RISK_SEGMENTS = ("LOW", "MEDIUM", "HIGH")
KYC_STATUSES = ("VERIFIED", "PENDING", "EXPIRED", "REJECTED")
ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "CREDIT", "BUSINESS", "PREPAID")

# Columns specific to rejected rows: the rejection reasons and the raw text of malformed records.
REASONS = "reject_reasons"
RECORD = "rejected_record"


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables of the star schema, each with one row per key."""

    customers: DataFrame
    accounts: DataFrame
    dates: DataFrame

    def with_specs(self) -> list[tuple[TableSpec, DataFrame]]:
        return list(zip(FACTS.dimensions, (self.customers, self.accounts, self.dates)))
