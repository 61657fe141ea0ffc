"""Fraud rings: accounts linked by risky or fraudulent money flows, any number of hops.

The one-hop mule view finds receivers with several risky senders; rings extend it to
whole connected groups. An edge joins sender and receiver of every transaction that is
labelled fraud or scores at least the high-risk threshold, with direction ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.components import connected_components, with_component_size
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.warehouse import HIGH_RISK_THRESHOLD


def risky_flows(fact: DataFrame, threshold: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    return fact.filter(F.col("is_fraud") | (F.col("risk_score") >= threshold)).select(
        F.col("sender_account").alias("src"), F.col("receiver_account").alias("dst"))


def fraud_ring_components(fact: DataFrame, threshold: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    """One row per account on a risky edge: its ring id (least account name in the
    ring) and the ring's size."""
    labels = connected_components(risky_flows(fact, threshold))
    return with_component_size(labels).select(
        F.col("node").alias("account"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))


# ---------------------------------------------------------------- the same result as one SQL statement
# Reachability by recursion: quadratic in ring size, so only for checking small data.
FRAUD_RING_COMPONENTS_SQL = WAREHOUSE_CTES + """
, e AS (SELECT sender_account AS s, receiver_account AS r FROM fact WHERE is_fraud OR risk_score >= 60),
u AS (SELECT s AS x, r AS y FROM e UNION SELECT r, s FROM e),
reach(node, label) AS (
  SELECT x, x FROM u
  UNION
  SELECT u.y, reach.label FROM reach JOIN u ON u.x = reach.node
), lab AS (SELECT node, min(label) AS component_id FROM reach GROUP BY node)
SELECT node AS account, component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM lab"""
