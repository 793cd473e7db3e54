"""Graph queries over customers, devices and merchants."""

from pyspark.sql import DataFrame, SparkSession

from paywarden.operators import graphs
from paywarden.sources.snapshot import read_table

_DEVICE_LINKS_CTE = f"""
users AS (
    SELECT DISTINCT customer_id, device_fingerprint FROM processed_history
    WHERE device_fingerprint NOT IN ('', '{graphs.PLACEHOLDER_DEVICE}')),
links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS partner
    FROM users a JOIN users b USING (device_fingerprint))"""


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of customers sharing devices, with ring sizes and fraud counts."""
    return graphs.find_device_rings(read_table(spark, data_dir, "processed_history"))


DEVICE_RINGS_SQL = f"""
WITH RECURSIVE {_DEVICE_LINKS_CTE},
reach AS (
    SELECT DISTINCT customer_id, customer_id AS origin FROM processed_history
    UNION SELECT partner, origin FROM reach JOIN links USING (customer_id)),
members AS (SELECT customer_id, min(origin) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS ring_size, count(*) AS ring_payments,
        count(*) FILTER (is_fraud) AS ring_fraud
    FROM processed_history JOIN members USING (customer_id) GROUP BY ALL)
SELECT * FROM members JOIN rings USING (ring_id)
"""


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-device hops from each customer to the nearest customer with known fraud."""
    return graphs.compute_fraud_link_distance(
        read_table(spark, data_dir, "processed_history")
    )


FRAUD_LINK_DISTANCE_SQL = f"""
WITH RECURSIVE {_DEVICE_LINKS_CTE},
found (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM processed_history WHERE is_fraud
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_source) FROM found JOIN links USING (customer_id)
    WHERE partner NOT IN (SELECT customer_id FROM recurring.found) GROUP BY partner)
FROM (SELECT DISTINCT customer_id FROM processed_history) LEFT JOIN found USING (customer_id)
"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customer and merchant risk with personalised PageRank seeded by known fraud."""
    return graphs.propagate_risk(read_table(spark, data_dir, "processed_history"))


RISK_PROPAGATION_SQL = """
WITH RECURSIVE edges AS (
    SELECT unnest([
        {'node_type': 'customer', 'node_id': customer_id, 'other': merchant_id, 'fraud': is_fraud},
        {'node_type': 'merchant', 'node_id': merchant_id, 'other': customer_id, 'fraud': false}
    ], recursive := true)
    FROM processed_history WHERE merchant_id IS NOT NULL),
nodes AS (
    SELECT node_type, node_id, count(*) AS strength,
        if(bool_or(fraud), 1 / count(*) FILTER (bool_or(fraud)) OVER (), 0) AS base
    FROM edges GROUP BY node_type, node_id),
spread AS (
    SELECT node_type, node_id, strength, base AS risk, 0 AS step FROM nodes
    UNION ALL
    SELECT n.node_type, n.node_id, n.strength,
        0.15 * n.base + 0.85 * sum(risk / s.strength), step + 1
    FROM spread s JOIN edges e USING (node_type, node_id)
    JOIN nodes n ON n.node_id = e.other AND n.node_type <> e.node_type
    WHERE step < 20 GROUP BY n.node_type, n.node_id, n.strength, n.base, step)
SELECT node_type, node_id, risk FROM spread WHERE step = 20
"""


def collusion_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 2-core of the graph linking customers and merchants by fraudulent payments."""
    return graphs.collusion_core(read_table(spark, data_dir, "processed_history"))


COLLUSION_CORE_SQL = """
WITH RECURSIVE peeled AS (
    SELECT customer_id, merchant_id, count(*) AS frauds, false AS is_core FROM processed_history
    WHERE is_fraud AND merchant_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT customer_id, merchant_id, frauds, bool_and(holds) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY customer_id) >= 2
            AND count(*) OVER (PARTITION BY merchant_id) >= 2 AS holds
        FROM peeled WHERE NOT is_core)
    QUALIFY holds)
SELECT 'customer' AS node_type, customer_id AS node_id, count(*) AS core_partners,
    sum(frauds)::BIGINT AS core_fraud
FROM peeled WHERE is_core GROUP BY customer_id
UNION ALL SELECT 'merchant', merchant_id, count(*), sum(frauds)::BIGINT
FROM peeled WHERE is_core GROUP BY merchant_id
"""
