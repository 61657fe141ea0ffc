"""Investigation reports over the current cases and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.views import priority_cases
from ledgerwatch.plans.warehouse import HIGH_RISK_THRESHOLD, PENDING


def active_case_queue(cases: DataFrame, cust: DataFrame) -> DataFrame:
    """Pending Critical and High cases, Critical first, then by amount; the score comes
    from the case row."""
    q = priority_cases(cases, cust, extra=("risk_score",))
    return q.select(
        "transaction_id", "customer_id", "amount", "priority", "risk_score",
        "sender_historic_fraud_rate", "sender_prior_drains",
    ).orderBy(F.when(F.col("priority") == "Critical", 0).otherwise(1), F.desc("amount"), "transaction_id")


def high_value_cases(cases: DataFrame, above: float = 441000) -> DataFrame:
    return (
        cases.filter((F.col("investigation_status") == PENDING) & (F.col("amount") > above))
        .select("transaction_id", "customer_id", "amount", "transaction_type", "priority", "risk_score")
        .orderBy(F.desc("amount"), "transaction_id")
    )


def mule_accounts(fact: DataFrame, threshold: int = HIGH_RISK_THRESHOLD, min_senders: int = 2) -> DataFrame:
    """Receivers of risky money from at least ``min_senders`` distinct senders.

    The distinct count is planned as two aggregations, by (receiver, sender) and then by
    receiver, both with partial aggregation before each shuffle, so a hot receiver sends
    one row per distinct sender and task rather than one per transaction.
    """
    risky = fact.filter((F.col("risk_score") >= threshold) | F.col("is_fraud"))
    g = risky.groupBy("receiver_account").agg(
        F.count_distinct("sender_account").alias("distinct_victims"),
        F.sum("amount").cast("decimal(20,2)").alias("total_stolen_amount"),
        F.count(F.lit(1)).alias("total_incoming_transfers"),
    )
    return g.filter(F.col("distinct_victims") >= min_senders).orderBy(
        F.desc("distinct_victims"), F.desc("total_stolen_amount"), "receiver_account"
    )


def large_cashout_cases(cases: DataFrame, above: float = 100000) -> DataFrame:
    return (
        cases.filter(
            (F.col("investigation_status") == PENDING)
            & (F.col("transaction_type") == "CASH_OUT")
            & (F.col("amount") > above)
        )
        .select("transaction_id", "customer_id", "amount", "account_drained", "risk_score")
        .orderBy(F.desc("amount"), "transaction_id")
    )


def top_fraud_receivers(fact: DataFrame, k: int = 50) -> DataFrame:
    return (
        fact.filter("is_fraud")
        .groupBy("receiver_account")
        .agg(
            F.count(F.lit(1)).alias("incoming_fraud_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_fraud_received"),
        )
        .orderBy(F.desc("incoming_fraud_count"), F.desc("total_fraud_received"), "receiver_account")
        .limit(k)
    )


def analyst_workload(cases: DataFrame) -> DataFrame:
    return (
        cases.groupBy("priority", "investigation_status")
        .agg(
            F.count(F.lit(1)).alias("case_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_exposure"),
        )
        .orderBy("priority", "investigation_status")
    )


# ---------------------------------------------------------------- the same result as one SQL statement

ACTIVE_CASE_QUEUE_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, amount, priority, risk_score, sender_historic_fraud_rate, sender_prior_drains
FROM priority_cases
ORDER BY CASE WHEN priority = 'Critical' THEN 0 ELSE 1 END, amount DESC, transaction_id"""

HIGH_VALUE_CASES_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, amount, transaction_type, priority, risk_score FROM merged
WHERE investigation_status = 'Pending Review' AND amount > 441000 ORDER BY amount DESC, transaction_id"""

MULE_ACCOUNTS_SQL = WAREHOUSE_CTES + """
SELECT receiver_account, CAST(count(DISTINCT sender_account) AS BIGINT) AS distinct_victims,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_stolen_amount, CAST(count(*) AS BIGINT) AS total_incoming_transfers
FROM fact WHERE risk_score >= 60 OR is_fraud
GROUP BY receiver_account HAVING count(DISTINCT sender_account) >= 2
ORDER BY distinct_victims DESC, total_stolen_amount DESC, receiver_account"""

LARGE_CASHOUT_CASES_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, amount, account_drained, risk_score FROM merged
WHERE investigation_status = 'Pending Review' AND transaction_type = 'CASH_OUT' AND amount > 100000
ORDER BY amount DESC, transaction_id"""

TOP_FRAUD_RECEIVERS_SQL = WAREHOUSE_CTES + """
SELECT receiver_account, CAST(count(*) AS BIGINT) AS incoming_fraud_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_fraud_received
FROM fact WHERE is_fraud GROUP BY receiver_account
ORDER BY incoming_fraud_count DESC, total_fraud_received DESC, receiver_account LIMIT 50"""

ANALYST_WORKLOAD_SQL = WAREHOUSE_CTES + """
SELECT priority, investigation_status, CAST(count(*) AS BIGINT) AS case_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_exposure
FROM merged GROUP BY priority, investigation_status ORDER BY priority, investigation_status"""
