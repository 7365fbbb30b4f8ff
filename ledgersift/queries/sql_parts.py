"""SQL fragments shared by the DuckDB queries."""

from __future__ import annotations

from ledgersift.functions.values import MISSING_MARKERS
from ledgersift.schema import FACTS, SOURCE_RECORDS

FACT_COLUMNS = ", ".join(FACTS.columns)
NULL_MARKERS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)

FRAUD_TXN = "count(*) FILTER (is_fraud) AS fraud_txn"
HIGH_VALUE = "(amount > 10000 OR isnan(amount))"
HIGH_VALUE_TXN = f"count(*) FILTER {HIGH_VALUE} AS high_value_txn"
TOTAL_AMOUNT = (
    "round(coalesce(sum(amount) FILTER (isfinite(amount)), 0), 2) AS total_amount"
)
TURNOVER = "coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS turnover"
MONTH_START = "date_trunc('month', full_date)::DATE AS month_start"

DATED_FACTS = """(
    SELECT f.*, d.full_date FROM fact_transactions f JOIN dim_date d USING (date_key)
    WHERE d.full_date IS NOT NULL
)"""

DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM transaction_feed)"

LATEST_MESSAGES = """(
    SELECT * FROM transaction_feed WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1
)"""

LATEST_RECORDS = """(
    SELECT * FROM customer_records WHERE customer_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY effective_at DESC, record_id DESC) = 1
)"""


def present(text: str) -> str:
    return f"coalesce({text} NOT IN ({NULL_MARKERS}), false)"


def cast_text(text: str, sql_type: str) -> str:
    value = f"lower(trim({text}, ' '))"
    cast_rules = {
        "bigint": (
            r"[+-]?\d+(\.0+)?",
            f"try_cast(split_part({value}, '.', 1) AS BIGINT)",
        ),
        "double": (
            r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)",
            f"{value}::DOUBLE",
        ),
        "boolean": ("true|false|1|0", f"{value} IN ('true', '1')"),
    }
    if sql_type == "string":
        return f"CASE WHEN {present(text)} THEN {text} END"
    pattern, cast_expr = cast_rules[sql_type]
    return f"CASE WHEN regexp_full_match({value}, '{pattern}') THEN {cast_expr} END"


def unfit(text: str, sql_type: str) -> str:
    return f"({present(text)} AND {cast_text(text, sql_type)} IS NULL)"


ALL_PRESENT = " AND ".join(map(present, SOURCE_RECORDS.columns))
ANY_INVALID = "(" + " OR ".join(unfit(*column) for column in FACTS.types.items()) + ")"
TYPED_COLUMNS = ", ".join(
    f"{cast_text(name, sql_type)} AS {name}"
    for name, sql_type in SOURCE_RECORDS.types.items()
)
NULL_NORMALIZED_COLUMNS = ", ".join(
    f"{cast_text(name, 'string')} AS {name}" for name in SOURCE_RECORDS.columns
)


def select_valid_rows(relation: str) -> str:
    return f"(SELECT {TYPED_COLUMNS} FROM {relation} WHERE {ALL_PRESENT} AND NOT {ANY_INVALID})"


def fields(record: str) -> str:
    return f"""[
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({record} || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ]"""


_COLUMNS_BY_POSITION = ", ".join(
    f"fs[{i}] AS {name}" for i, name in enumerate(SOURCE_RECORDS.columns, 1)
)

RAW_SOURCE_RECORDS = f"""(
    SELECT {_COLUMNS_BY_POSITION}
    FROM (SELECT {fields("line")} AS fs FROM transaction_lines WHERE trim(line, ' ') <> '')
    WHERE len(fs) <= 7
)"""


def with_key_violations(fact_relation: str) -> str:
    return f"""(
        SELECT *, nullif(concat_ws(',',
            CASE WHEN transaction_id IS NULL THEN 'null_id'
                 WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'repeated_id' END,
            CASE WHEN customer_id NOT IN (SELECT customer_id FROM dim_customers)
                 AND customer_id IS NOT NULL THEN 'unknown_customer' END,
            CASE WHEN account_id NOT IN (SELECT account_id FROM dim_accounts)
                 AND account_id IS NOT NULL THEN 'unknown_account' END,
            CASE WHEN date_key NOT IN (SELECT date_key FROM dim_date)
                 AND date_key IS NOT NULL THEN 'unknown_date' END
        ), '') AS reasons
        FROM {fact_relation}
    )"""
