"""Queries for customer risk profiles, fraud incidents and customer network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import investigations, names, network, tracing
from ledgersift.queries import sql_parts as sql
from ledgersift.sources.tables import TableReader


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with account count, activity, cash flow and fraud history."""
    tables = TableReader(spark, data_dir)
    return investigations.customer_risk_profile(tables.facts, tables.dimensions)


CUSTOMER_RISK_PROFILE_SQL = f"""
SELECT c.customer_id, kyc_status, risk_segment,
    (SELECT count(*) FROM dim_accounts a WHERE a.customer_id = c.customer_id) AS n_accounts,
    count(f.customer_id) AS total_txn, {sql.FRAUD_TXN}, {sql.HIGH_VALUE_TXN},
    coalesce(sum(amount) FILTER (isfinite(amount) AND amount > 0), 0) AS money_in,
    coalesce(sum(-amount) FILTER (isfinite(amount) AND amount < 0), 0) AS money_out,
    count(DISTINCT full_date) AS active_days, min(full_date) AS first_day,
    max(full_date) AS last_day
FROM dim_customers c LEFT JOIN fact_transactions f USING (customer_id)
LEFT JOIN dim_date USING (date_key) GROUP BY 1, 2, 3
"""


def unverified_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and turnover for active customers who are not KYC-verified."""
    tables = TableReader(spark, data_dir)
    return investigations.unverified_customer_activity(tables.facts, tables.customers)


UNVERIFIED_CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, kyc_status, count(*) AS total_txn, {sql.FRAUD_TXN}, {sql.HIGH_VALUE_TXN},
    {sql.TURNOVER}
FROM dim_customers JOIN fact_transactions USING (customer_id)
WHERE NOT regexp_full_match(coalesce(kyc_status, ''), ' *verified *', 'i') GROUP BY ALL
"""


def kyc_reviews_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who transacted while their periodic KYC review was overdue."""
    tables = TableReader(spark, data_dir)
    return investigations.overdue_reviews(
        tables.facts, tables.customer_records, tables.dates
    )


KYC_REVIEWS_OVERDUE_SQL = f"""
WITH reviews AS (
    SELECT customer_id, risk_segment, effective_at::DATE AS reviewed_on,
        (reviewed_on + to_years(
            CASE upper(trim(risk_segment, ' ')) WHEN 'LOW' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END
        ))::DATE AS due_on
    FROM customer_records WHERE effective_at IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY customer_id, reviewed_on ORDER BY effective_at DESC, record_id DESC) = 1
)
SELECT r.*, max(full_date) AS last_day, count(*) AS total_txn, {sql.TURNOVER}
FROM {sql.DATED_FACTS} f
ASOF JOIN reviews r ON f.customer_id = r.customer_id AND full_date >= reviewed_on
WHERE full_date > due_on GROUP BY ALL
"""


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening balance, inflow, outflow and closing balance per account and month."""
    tables = TableReader(spark, data_dir)
    return investigations.account_statements(tables.facts, tables.dates)


ACCOUNT_MONTHLY_STATEMENTS_SQL = f"""
WITH moves AS (SELECT *, {sql.MONTH_START} FROM {sql.DATED_FACTS} WHERE isfinite(amount)),
months AS (
    SELECT account_id,
        unnest(generate_series(min(m.month_start), max(m.month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM moves m WHERE account_id IS NOT NULL GROUP BY 1
)
SELECT account_id, month_start, count(amount) AS total_txn,
    round(sum(sum(net)) OVER so_far - sum(net), 2) AS opening_balance,
    round(sum(greatest(net, 0)), 2) AS money_in,
    round(sum(greatest(-net, 0)), 2) AS money_out,
    round(sum(sum(net)) OVER so_far, 2) AS closing_balance
FROM (
    SELECT *, coalesce(amount, 0) AS net FROM months LEFT JOIN moves USING (account_id, month_start)
)
GROUP BY 1, 2 WINDOW so_far AS (PARTITION BY account_id ORDER BY month_start)
"""


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's fraud transactions into episodes with a maximum gap of 7 days."""
    tables = TableReader(spark, data_dir)
    return investigations.fraud_episodes(tables.facts, tables.dates)


FRAUD_EPISODES_SQL = f"""
WITH frauds AS (SELECT * FROM {sql.DATED_FACTS} WHERE is_fraud),
starts AS (
    SELECT DISTINCT customer_id, full_date AS first_day FROM frauds a ANTI JOIN frauds b
        ON a.customer_id = b.customer_id AND a.full_date - b.full_date BETWEEN 1 AND 7
)
SELECT f.customer_id, first_day, max(full_date) AS last_day, count(*) AS fraud_txn,
    count(DISTINCT account_id) AS n_accounts, {sql.TURNOVER}
FROM frauds f ASOF JOIN starts s ON f.customer_id = s.customer_id AND full_date >= first_day
GROUP BY ALL
"""


def fraud_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged transactions up to 30 days before a customer's fraud, for review."""
    tables = TableReader(spark, data_dir)
    return investigations.fraud_lookback(tables.facts, tables.dates)


FRAUD_LOOKBACK_SQL = f"""
WITH dated AS {sql.DATED_FACTS},
days AS (SELECT DISTINCT customer_id, full_date AS next_fraud_day FROM dated WHERE is_fraud)
SELECT f.* EXCLUDE full_date, next_fraud_day, (next_fraud_day - full_date)::INT AS days_before
FROM dated f ASOF JOIN days d ON f.customer_id = d.customer_id AND full_date <= next_fraud_day
WHERE is_fraud IS NOT TRUE AND days_before <= 30
"""


def fraud_funds_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fraudulent deposit to withdrawals in FIFO order and report any remainder."""
    tables = TableReader(spark, data_dir)
    return tracing.trace_fraud_funds(tables.facts, tables.dates)


FRAUD_FUNDS_TRACING_SQL = f"""
WITH moves AS (
    SELECT *, try_cast(round(amount, 2) AS DECIMAL(30, 2)) AS money FROM {sql.DATED_FACTS}
    WHERE account_id IS NOT NULL AND isfinite(amount) AND money <> 0 AND transaction_id IN (
        SELECT transaction_id FROM fact_transactions GROUP BY 1 HAVING count(*) = 1
    )
),
totals AS (
    SELECT *, sum(greatest(money, 0)) OVER w AS paid_in, sum(greatest(-money, 0)) OVER w AS asked
    FROM moves WINDOW w AS (PARTITION BY account_id ORDER BY full_date, transaction_id)
),
takings AS (
    SELECT *, asked - greatest(max(asked - paid_in) OVER v, 0) AS taken,
        asked + money - greatest(max(asked - paid_in) OVER earlier, 0) AS taken_before
    FROM totals WINDOW v AS (PARTITION BY account_id ORDER BY full_date, transaction_id),
        earlier AS (v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
takers AS (
    SELECT account_id, transaction_id, customer_id, full_date, taken_before, taken
    FROM takings WHERE money < 0
    UNION ALL SELECT account_id, NULL, NULL, NULL, max(taken), max(paid_in) FROM takings GROUP BY 1
)
SELECT account_id, d.transaction_id AS deposit_id, t.transaction_id AS withdrawal_id,
    t.customer_id AS withdrawn_by, (t.full_date - d.full_date)::INT AS days_held,
    (least(paid_in, t.taken) - greatest(paid_in - money, t.taken_before))::DOUBLE AS traced_amount
FROM takings d JOIN takers t USING (account_id) WHERE is_fraud AND money > 0 AND traced_amount > 0
"""


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers whose names are within an edit distance of 1."""
    return names.similar_customer_names(TableReader(spark, data_dir).customers)


# DuckDB's levenshtein counts bytes, so it is only a prefilter; matches are verified by character.
SIMILAR_CUSTOMER_NAMES_SQL = r"""
WITH reduced AS MATERIALIZED (
    SELECT customer_id, regexp_replace(lower(name), '\PL', '', 'g') AS s FROM dim_customers
    WHERE length(s) >= 8
),
near AS MATERIALIZED (
    SELECT a.customer_id, b.customer_id AS other_id, a.s AS x, b.s AS y
    FROM (SELECT *, length(s) + unnest([-1, 0, 1]) AS n FROM reduced) a
    JOIN reduced b ON a.n = length(b.s)
    WHERE a.customer_id <> b.customer_id AND levenshtein(a.s, b.s) <= 4
)
SELECT customer_id, count(*) AS n_similar, min(other_id) AS first_similar_id FROM near
WHERE list_bool_or([
    x[:i] = y[:i] AND (x[i + 2:] IN (y[i + 1:], y[i + 2:]) OR x[i + 1:] = y[i + 2:])
    FOR i IN range(length(x) + 1)
])
GROUP BY 1
"""

_NETWORK_CTES = """
uses AS MATERIALIZED (
    SELECT * FROM (
        SELECT customer_id, account_id FROM fact_transactions
        UNION SELECT customer_id, account_id FROM dim_accounts
    ) SEMI JOIN dim_customers USING (customer_id) SEMI JOIN dim_accounts USING (account_id)
),
links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id, b.customer_id AS other_id
    FROM uses a JOIN uses b USING (account_id) WHERE a.customer_id <> b.customer_id
)
"""


def shared_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers sharing accounts, with their size and fraud count."""
    tables = TableReader(spark, data_dir)
    return network.shared_account_rings(tables.facts, tables.customers, tables.accounts)


SHARED_ACCOUNT_RINGS_SQL = f"""
WITH RECURSIVE {_NETWORK_CTES},
reach AS (
    SELECT customer_id, customer_id AS origin FROM links
    UNION SELECT other_id, origin FROM reach JOIN links USING (customer_id) WHERE origin < other_id
),
members AS (
    SELECT customer_id, min(origin) AS ring_id,
        (SELECT count(*) FROM fact_transactions f WHERE f.customer_id = r.customer_id AND is_fraud)
            AS n
    FROM reach r GROUP BY 1
)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size,
    sum(n) OVER ring::BIGINT AS ring_fraud_txn
FROM members WINDOW ring AS (PARTITION BY ring_id)
"""


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-account hops from each customer to the nearest customer with fraud."""
    tables = TableReader(spark, data_dir)
    return network.fraud_proximity(tables.facts, tables.customers, tables.accounts)


FRAUD_PROXIMITY_SQL = f"""
WITH RECURSIVE {_NETWORK_CTES},
reached (customer_id, hops, nearest_source_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM fact_transactions JOIN dim_customers USING (customer_id) WHERE is_fraud
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_source_id)
    FROM reached JOIN links USING (customer_id)
    WHERE other_id NOT IN (SELECT customer_id FROM recurring.reached) GROUP BY 1
)
SELECT * FROM reached
"""


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's risk by propagating fraud rates through the shared-account graph."""
    tables = TableReader(spark, data_dir)
    return network.fraud_risk_propagation(
        tables.facts, tables.customers, tables.accounts
    )


_PROPAGATION_CTES = ",".join(f"""
    scores_{step + 1} AS MATERIALIZED (
        SELECT customer_id, own_rate, coalesce((own_rate + avg(v)) / 2, own_rate) AS risk_score
        FROM scores_0 LEFT JOIN uses USING (customer_id) LEFT JOIN (
            SELECT account_id, avg(risk_score) AS v
            FROM uses JOIN scores_{step} USING (customer_id) GROUP BY 1
        ) USING (account_id)
        GROUP BY 1, 2
    )""" for step in range(10))

FRAUD_RISK_PROPAGATION_SQL = f"""
WITH {_NETWORK_CTES},
scores_0 AS MATERIALIZED (
    SELECT customer_id, avg((is_fraud IS TRUE)::INT) AS own_rate, own_rate AS risk_score
    FROM dim_customers LEFT JOIN fact_transactions USING (customer_id) GROUP BY 1
),
{_PROPAGATION_CTES}
SELECT * FROM scores_10
"""
