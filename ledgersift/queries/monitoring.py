"""Transaction monitoring alerts and the AML case queue built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import monitoring
from ledgersift.operators.rule_mining import RULE_FEATURES, mine_fraud_rules
from ledgersift.plans.marts import build_case_queue
from ledgersift.queries import sql_parts as sql
from ledgersift.sources.tables import TableReader
from ledgersift.storage import new_scratch_folder


def daily_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose deposits of at most 10000 each total more than 10000 in a day."""
    tables = TableReader(spark, data_dir)
    return monitoring.daily_threshold_alerts(tables.facts, tables.dates)


DAILY_THRESHOLD_ALERTS_SQL = f"""
SELECT customer_id, full_date, count(*) AS total_txn, count(DISTINCT account_id) AS n_accounts,
    {sql.TOTAL_AMOUNT}
FROM {sql.DATED_FACTS} WHERE customer_id IS NOT NULL AND amount > 0 AND amount <= 10000
GROUP BY ALL HAVING total_amount > 10000
"""


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with three or more deposits of 9000 to 10000 in a rolling 7-day window."""
    tables = TableReader(spark, data_dir)
    return monitoring.structuring_alerts(tables.facts, tables.dates)


STRUCTURING_ALERTS_SQL = f"""
SELECT DISTINCT customer_id, full_date, min(full_date) OVER week AS first_day,
    count(*) OVER week AS total_txn, sum(amount) OVER week AS total_amount
FROM {sql.DATED_FACTS} WHERE customer_id IS NOT NULL AND amount BETWEEN 9000 AND 10000
WINDOW week AS (PARTITION BY customer_id ORDER BY full_date RANGE INTERVAL 6 DAY PRECEDING)
QUALIFY total_txn >= 3
"""


def velocity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a customer's transaction count exceeds 5x their prior 30-day average."""
    tables = TableReader(spark, data_dir)
    return monitoring.velocity_spikes(tables.facts, tables.dates)


VELOCITY_SPIKES_SQL = f"""
WITH daily AS (SELECT customer_id, full_date, count(*) AS n FROM {sql.DATED_FACTS} GROUP BY ALL)
SELECT a.customer_id, a.full_date, a.n AS day_txn, coalesce(sum(b.n), 0)::BIGINT AS prior_txn
FROM daily a LEFT JOIN daily b
    ON a.customer_id = b.customer_id AND a.full_date - b.full_date BETWEEN 1 AND 30
WHERE a.customer_id IS NOT NULL AND a.n >= 5 GROUP BY 1, 2, 3 HAVING 6 * a.n > prior_txn
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose absolute amount exceeds 10x the customer's median."""
    return monitoring.amount_outliers(TableReader(spark, data_dir).facts)


AMOUNT_OUTLIERS_SQL = """
WITH finite AS (SELECT * FROM fact_transactions WHERE isfinite(amount)),
usual AS (
    SELECT customer_id, list_sort(list(abs(amount)))[(count(*) + 1) // 2] AS usual_amount
    FROM finite GROUP BY 1 HAVING count(*) >= 20
)
SELECT * FROM finite JOIN usual USING (customer_id) WHERE abs(amount) > 10 * usual_amount
"""


def pass_through_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts that receive over 10000 in a day and pay out at least 90% within two days."""
    tables = TableReader(spark, data_dir)
    return monitoring.pass_through_accounts(tables.facts, tables.dates)


PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH moves AS (SELECT * FROM {sql.DATED_FACTS} WHERE isfinite(amount)),
inflows AS (
    SELECT account_id, full_date, round(sum(amount), 2) AS money_in FROM moves WHERE amount > 0
    GROUP BY ALL HAVING money_in > 10000
)
SELECT i.*, round(-sum(amount), 2) AS money_out
FROM inflows i JOIN moves o
    ON i.account_id = o.account_id AND o.full_date - i.full_date BETWEEN 0 AND 2 AND amount < 0
GROUP BY 1, 2, 3 HAVING money_out::DECIMAL(30, 2) >= 0.9 * money_in::DECIMAL(30, 2)
"""


def dormant_account_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts reactivated after at least 180 days of inactivity."""
    tables = TableReader(spark, data_dir)
    return monitoring.dormant_account_reactivation(tables.facts, tables.dates)


DORMANT_ACCOUNT_REACTIVATION_SQL = f"""
SELECT account_id, full_date,
    lag(full_date) OVER (PARTITION BY account_id ORDER BY full_date) AS previous_day,
    (full_date - previous_day)::INT AS idle_days, count(*) AS total_txn, {sql.TURNOVER}
FROM {sql.DATED_FACTS} WHERE account_id IS NOT NULL GROUP BY 1, 2 QUALIFY idle_days >= 180
"""


def balance_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when an account's running balance crosses above its limit."""
    tables = TableReader(spark, data_dir)
    return monitoring.balance_limit_breaches(
        tables.facts, tables.accounts, tables.dates
    )


BALANCE_LIMIT_BREACHES_SQL = f"""
WITH balances AS (
    SELECT account_id, full_date,
        round(sum(sum(amount)) OVER (PARTITION BY account_id ORDER BY full_date), 2) AS balance,
        balance_limit
    FROM {sql.DATED_FACTS} JOIN dim_accounts USING (account_id)
    WHERE isfinite(amount) AND isfinite(balance_limit) GROUP BY 1, 2, 4
)
SELECT * FROM balances
QUALIFY balance > balance_limit AND coalesce(
    lag(balance) OVER (PARTITION BY account_id ORDER BY full_date) <= balance_limit, true
)
"""


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate payments booked under different transaction IDs."""
    return monitoring.duplicate_payments(TableReader(spark, data_dir).facts)


DUPLICATE_PAYMENTS_SQL = """
SELECT customer_id, account_id, date_key, amount, count(DISTINCT transaction_id) AS n_payments,
    min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM fact_transactions
WHERE COLUMNS(* EXCLUDE is_fraud) IS NOT NULL AND isfinite(amount) AND amount <> 0
GROUP BY ALL HAVING n_payments > 1
"""


def first_digit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose amounts deviate from Benford's law and may be fabricated."""
    return monitoring.first_digit_alerts(TableReader(spark, data_dir).facts)


FIRST_DIGIT_ALERTS_SQL = """
WITH shares AS (
    SELECT customer_id, count(*) AS total_txn, log10(1 + 1 / digit) AS expected,
        avg((printf('%.14e', abs(amount))[1] = digit::VARCHAR)::INT) - expected AS gap
    FROM (SELECT *, unnest(range(1, 10)) AS digit FROM fact_transactions)
    WHERE customer_id IS NOT NULL AND isfinite(amount) AND amount <> 0
    GROUP BY customer_id, digit
)
SELECT customer_id, total_txn, total_txn * sum(gap * gap / expected) AS chi_square,
    avg(abs(gap)) AS mean_deviation
FROM shares GROUP BY 1, 2
HAVING total_txn >= 50 AND chi_square >= 26.12 AND mean_deviation >= 0.015
"""


def alert_rule_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's hit rate (fraud 1-30 days after an alert) and an any-activity baseline."""
    tables = TableReader(spark, data_dir)
    return monitoring.rule_precision(tables.facts, tables.dates)


ALERT_RULE_YIELD_SQL = f"""
WITH dated AS (SELECT * FROM {sql.DATED_FACTS} WHERE customer_id IS NOT NULL),
frauds AS (SELECT DISTINCT customer_id, full_date FROM dated WHERE is_fraud),
alerts AS (
    SELECT 'any_activity' AS rule_name, customer_id, full_date FROM dated
    UNION SELECT 'high_value', customer_id, full_date FROM dated WHERE {sql.HIGH_VALUE}
    UNION SELECT 'split', customer_id, full_date FROM ({DAILY_THRESHOLD_ALERTS_SQL})
    UNION SELECT 'structuring', customer_id, full_date FROM ({STRUCTURING_ALERTS_SQL})
    UNION SELECT 'velocity', customer_id, full_date FROM ({VELOCITY_SPIKES_SQL})
)
SELECT rule_name, count(*) AS n_alerts, count(s.full_date) AS n_on_fraud_day,
    count(*) FILTER (f.full_date - a.full_date <= 30) AS n_before_fraud,
    n_before_fraud / n_alerts AS hit_rate
FROM alerts a LEFT JOIN frauds s ON a.customer_id = s.customer_id AND a.full_date = s.full_date
ASOF LEFT JOIN frauds f ON a.customer_id = f.customer_id AND a.full_date < f.full_date
GROUP BY 1
"""


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature combinations with at least twice the overall fraud rate."""
    tables = TableReader(spark, data_dir)
    return mine_fraud_rules(tables.facts, tables.dimensions)


_FEATURE_COLUMNS = ", ".join(RULE_FEATURES)
_GROUPED_FEATURES_NOT_NULL = " AND ".join(
    f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in RULE_FEATURES
)
_IS_SUBSUMED = " AND ".join(
    f"(s.{name} IS NULL OR s.{name} = r.{name})" for name in RULE_FEATURES
)

FRAUD_RULE_MINING_SQL = f"""
WITH traits AS (
    SELECT is_fraud, risk_segment, kyc_status, account_type, is_weekend,
        f.customer_id = a.customer_id AS own_account, if(isfinite(amount), amount, NULL) AS x,
        x < 0 AS is_outflow,
        list_sum([(abs(x) > bound)::INT FOR bound IN [10, 100, 1000, 10000]])::INT AS size_band
    FROM fact_transactions f LEFT JOIN dim_customers USING (customer_id)
    LEFT JOIN dim_accounts a USING (account_id) LEFT JOIN dim_date USING (date_key)
    WHERE is_fraud IS NOT NULL
),
overall AS (SELECT count(*) AS n, count(*) FILTER (is_fraud) AS n_frauds FROM traits),
rules AS MATERIALIZED (
    SELECT {_FEATURE_COLUMNS}, count(*) AS total_txn, {sql.FRAUD_TXN}, grouping({_FEATURE_COLUMNS}) AS free
    FROM traits GROUP BY CUBE ({_FEATURE_COLUMNS}) HAVING fraud_txn >= 10 AND {_GROUPED_FEATURES_NOT_NULL}
)
SELECT r.* EXCLUDE free, (fraud_txn / total_txn) / (n_frauds / n) AS lift FROM rules r, overall
WHERE 200 * fraud_txn >= n_frauds AND fraud_txn * n >= 2 * n_frauds * total_txn AND NOT EXISTS (
    FROM rules s WHERE s.free <> r.free AND {_IS_SUBSUMED}
        AND s.fraud_txn * r.total_txn >= r.fraud_txn * s.total_txn
)
"""


def aml_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly customer case queue, ranked by descending alert count."""
    tables = TableReader(spark, data_dir)
    output_dir = new_scratch_folder(spark, "cases")
    return build_case_queue(tables.facts, tables.customers, tables.dates, output_dir)


AML_CASE_QUEUE_SQL = f"""
WITH dated AS {sql.DATED_FACTS},
alerts AS (
    SELECT customer_id, full_date, 'fraud' AS rule_name FROM dated WHERE is_fraud
    UNION SELECT customer_id, full_date, 'high_value' FROM dated WHERE {sql.HIGH_VALUE}
    UNION SELECT customer_id, full_date, 'split' FROM ({DAILY_THRESHOLD_ALERTS_SQL})
)
SELECT *,
    row_number() OVER (PARTITION BY month_start ORDER BY n_alerts DESC, customer_id) AS queue_no
FROM (
    SELECT customer_id, {sql.MONTH_START}, risk_segment, count(*) AS n_alerts,
        string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names
    FROM alerts JOIN dim_customers USING (customer_id) GROUP BY ALL
)
"""
