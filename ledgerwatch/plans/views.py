"""The warehouse's seven views, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.warehouse import HIGH_RISK_THRESHOLD, PENDING

PRIORITY_QUEUE = ("Critical", "High")


def vw_high_risk_transactions(fact: DataFrame, threshold: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    return fact.filter(F.col("risk_score") >= threshold).select(
        "transaction_id", "sender_account", "receiver_account", "amount", "risk_score", "priority", "type"
    )


def vw_high_risk_customers(cust: DataFrame) -> DataFrame:
    return cust.filter("high_risk_customer_flag").select(
        "customer_id", "total_transactions", "fraud_transactions", "average_risk_score", "account_drained_count"
    )


def vw_daily_fraud(daily: DataFrame) -> DataFrame:
    return daily.orderBy("day")


def vw_hourly_fraud(hourly: DataFrame) -> DataFrame:
    return hourly.orderBy("hour")


def vw_cashout_fraud(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_fraud") & (F.col("type") == "CASH_OUT")).select(
        "transaction_id", "sender_account", "amount", "account_drained"
    )


def vw_transfer_fraud(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("is_fraud") & (F.col("type") == "TRANSFER")).select(
        "transaction_id", "sender_account", "receiver_account", "amount", "account_drained"
    )


def queued_cases(cases: DataFrame) -> DataFrame:
    """Pending Critical and High cases."""
    return cases.filter((F.col("investigation_status") == PENDING) & F.col("priority").isin(*PRIORITY_QUEUE))


def priority_cases(cases: DataFrame, cust: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pending Critical and High cases joined to their sender's lifetime summary.

    The customer summary grows with the data, so no broadcast is forced: adaptive
    execution picks a broadcast only when the runtime size allows it.
    """
    sender = cust.select(
        "customer_id",
        F.col("fraud_percentage").alias("sender_historic_fraud_rate"),
        F.col("account_drained_count").alias("sender_prior_drains"),
    )
    return queued_cases(cases).join(sender, "customer_id", "inner").select(
        "transaction_id", "customer_id", "amount", "priority", "investigation_status",
        "sender_historic_fraud_rate", "sender_prior_drains", *extra,
    )


def vw_priority_cases(cases: DataFrame, cust: DataFrame) -> DataFrame:
    return priority_cases(cases, cust)


# ---------------------------------------------------------------- the same result as one SQL statement

VW_HIGH_RISK_TRANSACTIONS_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, sender_account, receiver_account, amount, risk_score, priority, type
FROM fact WHERE risk_score >= 60"""
VW_HIGH_RISK_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT customer_id, total_transactions, fraud_transactions, average_risk_score, account_drained_count
FROM cust WHERE high_risk_customer_flag"""
VW_DAILY_FRAUD_SQL = WAREHOUSE_CTES + "SELECT * FROM daily ORDER BY day"
VW_HOURLY_FRAUD_SQL = WAREHOUSE_CTES + "SELECT * FROM hourly ORDER BY hour"
VW_CASHOUT_FRAUD_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, sender_account, amount, account_drained FROM fact WHERE is_fraud AND type = 'CASH_OUT'"""
VW_TRANSFER_FRAUD_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, sender_account, receiver_account, amount, account_drained
FROM fact WHERE is_fraud AND type = 'TRANSFER'"""
VW_PRIORITY_CASES_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, amount, priority, investigation_status, sender_historic_fraud_rate,
       sender_prior_drains
FROM priority_cases"""
