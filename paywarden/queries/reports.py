"""Reports on customers, accounts, merchants and devices."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import accounts, reports, scoring
from paywarden.queries import sql_parts as sql
from paywarden.sources.snapshot import read_table


def customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account with its owner's risk attributes."""
    return accounts.join_account_owners(
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "accounts"),
    )


CUSTOMER_ACCOUNTS_SQL = """
SELECT account_id, customer_id, registered_country, risk_tier, kyc_status, account_type,
    account_status, balance, currency
FROM accounts JOIN customers USING (customer_id)
"""


def customers_without_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with no account and count the raw payments that reference them."""
    return accounts.find_customers_without_account(
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "raw_transactions"),
    )


CUSTOMERS_WITHOUT_ACCOUNT_SQL = """
SELECT customer_id, full_name, kyc_status, account_open_date,
    (SELECT count(*) FROM raw_transactions r WHERE r.customer_id = c.customer_id) AS raw_rows
FROM customers c WHERE NOT EXISTS (FROM accounts a WHERE a.customer_id = c.customer_id)
"""


def account_misuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspended accounts with payments, and accounts used by someone other than the owner."""
    return accounts.detect_account_misuse(
        read_table(spark, data_dir, "processed_history"),
        read_table(spark, data_dir, "accounts"),
    )


ACCOUNT_MISUSE_SQL = """
SELECT account_id, a.customer_id AS owner_id,
    coalesce(upper(account_status) = 'SUSPENDED', false) AS suspended, count(*) AS payment_count,
    count(*) FILTER (p.customer_id <> a.customer_id) AS stranger_payments,
    count(DISTINCT p.customer_id) FILTER (p.customer_id <> a.customer_id) AS stranger_count,
    max(transaction_ts) AS last_ts
FROM processed_history p JOIN accounts a USING (account_id)
GROUP BY ALL HAVING suspended OR stranger_payments > 0
"""


def kyc_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate balances and fraud counts by owner KYC status, risk tier and account currency."""
    return accounts.compute_kyc_exposure(
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "processed_history"),
    )


KYC_EXPOSURE_SQL = """
WITH activity AS (
    SELECT account_id, count(*) AS payments, count(*) FILTER (is_fraud) AS frauds
    FROM processed_history GROUP BY ALL)
SELECT kyc_status, upper(c.risk_tier) AS risk_tier, currency, count(*) AS account_count,
    count(DISTINCT c.customer_id) AS customer_count,
    coalesce(round(sum(balance), 2), 0) AS total_balance,
    coalesce(sum(payments), 0)::BIGINT AS payment_count,
    coalesce(sum(frauds), 0)::BIGINT AS fraud_count
FROM accounts a LEFT JOIN customers c ON c.customer_id = a.customer_id
LEFT JOIN activity USING (account_id) GROUP BY ALL
"""


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one risk profile per customer from master data, accounts and scored payments."""
    return reports.build_customer_risk_profiles(
        read_table(spark, data_dir, "customers"),
        read_table(spark, data_dir, "accounts"),
        scoring.score(read_table(spark, data_dir, "processed_history")),
    )


CUSTOMER_RISK_PROFILE_SQL = f"""
WITH favourites AS (
    SELECT customer_id, first(merchant_category ORDER BY n DESC, merchant_category) AS top_category
    FROM (SELECT customer_id, merchant_category, count(*) AS n FROM {sql.TIMESTAMPED_PAYMENTS}
        WHERE merchant_category IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
held AS (SELECT customer_id, count(*) AS accounts FROM accounts GROUP BY ALL)
SELECT customer_id, risk_tier, kyc_status, coalesce(held.accounts, 0) AS account_count,
    count(transaction_id) AS payment_count, count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (fraud_risk_score >= 4) AS high_band_count, avg(fraud_risk_score) AS mean_score,
    count(DISTINCT merchant_id) AS merchant_count, count(DISTINCT country_code) AS country_count,
    max(transaction_ts) AS last_ts, top_category
FROM customers LEFT JOIN {sql.FEATURES} USING (customer_id)
LEFT JOIN held USING (customer_id) LEFT JOIN favourites USING (customer_id) GROUP BY ALL
"""


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by fraud rate within each category, alongside the category's overall rate."""
    return reports.rank_merchants_by_fraud_rate(
        read_table(spark, data_dir, "processed_history"),
        read_table(spark, data_dir, "merchants"),
    )


MERCHANT_RISK_RANKING_SQL = """
WITH rated AS (
    SELECT merchant_id, merchant_name, m.merchant_category, count(*) AS payment_count,
        count(*) FILTER (is_fraud) AS fraud_count,
        count(DISTINCT customer_id) FILTER (is_fraud) AS victim_count
    FROM processed_history JOIN merchants m USING (merchant_id)
    WHERE is_fraud IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT *, fraud_count / payment_count AS fraud_rate,
        sum(fraud_count) OVER peers / sum(payment_count) OVER peers AS category_rate
    FROM rated WINDOW peers AS (PARTITION BY merchant_category))
SELECT *, row_number() OVER (PARTITION BY merchant_category
    ORDER BY fraud_rate DESC, payment_count DESC, merchant_id)::INT AS category_rank
FROM compared WHERE payment_count >= 20
"""


def fraud_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fraud rate cube over category, registered country, payment country and device."""
    return reports.build_fraud_rate_cube(
        read_table(spark, data_dir, "processed_history")
    )


FRAUD_RATE_CUBE_SQL = """
SELECT grouping(merchant_category, registered_country, country_code, device_type)::INT AS rolled_up,
    merchant_category, registered_country, country_code, device_type, count(*) AS payment_count,
    count(DISTINCT customer_id) AS customer_count, count(*) FILTER (is_fraud) AS fraud_count,
    avg(is_fraud::INT) AS fraud_rate
FROM processed_history
GROUP BY CUBE (merchant_category, registered_country, country_code, device_type) HAVING count(*) > 0
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments and fraud by event date and currency, with a rolling 7-day fraud rate."""
    return reports.compute_daily_fraud_trend(
        read_table(spark, data_dir, "processed_history")
    )


DAILY_FRAUD_TREND_SQL = f"""
WITH days AS (
    SELECT currency, {sql.TRANSACTION_TS_UTC}::DATE AS event_date, count(*) AS payment_count,
        count(*) FILTER (is_fraud) AS fraud_count, round(sum(amount), 2) AS total_amount,
        coalesce(round(sum(amount) FILTER (is_fraud), 2), 0) AS fraud_amount
    FROM {sql.TIMESTAMPED_PAYMENTS} GROUP BY ALL)
SELECT *, sum(fraud_count) OVER week / sum(payment_count) OVER week AS fraud_rate_7d FROM days
WINDOW week AS (PARTITION BY currency ORDER BY event_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device fingerprints used by multiple customers, with their fraud counts."""
    return reports.shared_devices(read_table(spark, data_dir, "raw_transactions"))


SHARED_DEVICES_SQL = f"""
SELECT device_fingerprint, count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT transaction_id) AS payment_count,
    count(DISTINCT transaction_id) FILTER (is_fraud) AS fraud_count,
    count(DISTINCT customer_id) FILTER (is_fraud) AS victim_count,
    min({sql.ARRIVAL_DATE}) AS first_arrival, max({sql.ARRIVAL_DATE}) AS last_arrival
FROM raw_transactions
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND device_fingerprint <> ''
GROUP BY device_fingerprint HAVING customer_count >= 2
"""


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possibly compromised merchants, where several victims paid before their first fraud."""
    return reports.common_purchase_points(
        read_table(spark, data_dir, "processed_history")
    )


COMMON_PURCHASE_POINTS_SQL = f"""
WITH marked AS (
    SELECT *, min(transaction_ts) FILTER (is_fraud) OVER (PARTITION BY customer_id) AS first_fraud
    FROM {sql.TIMESTAMPED_PAYMENTS})
SELECT merchant_id,
    count(DISTINCT customer_id) FILTER (transaction_ts < first_fraud
        AND transaction_ts >= first_fraud - INTERVAL 336 HOURS) AS exposed_victims,
    count(DISTINCT customer_id) AS customer_count, exposed_victims / customer_count AS exposed_share
FROM marked WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING exposed_victims >= 2
"""
