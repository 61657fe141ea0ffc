"""Parameterised analyst questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.views import priority_cases
from ledgerwatch.plans.warehouse import HIGH_RISK_THRESHOLD, PENDING


def fraud_drivers_for_day(fact: DataFrame, day: int = 14) -> DataFrame:
    return (
        fact.filter((F.col("day") == day) & F.col("is_fraud"))
        .groupBy("type", "transaction_size")
        .agg(F.count(F.lit(1)).alias("fraud_count"), F.sum("amount").cast("decimal(20,2)").alias("fraud_amount"))
        .orderBy(F.desc("fraud_amount"), "type", "transaction_size")
    )


def top_critical_cases(cases: DataFrame, cust: DataFrame, k: int = 10) -> DataFrame:
    return (
        priority_cases(cases, cust)
        .filter(F.col("priority") == "Critical")
        .orderBy(F.desc("amount"), "transaction_id")
        .limit(k)
        .select("transaction_id", "customer_id", "amount", "sender_prior_drains")
    )


def most_urgent_customer(cust: DataFrame) -> DataFrame:
    return (
        cust.filter("high_risk_customer_flag")
        .orderBy(F.desc("average_risk_score"), F.desc("account_drained_count"), "customer_id")
        .limit(1)
        .select("customer_id", "total_transactions", "fraud_transactions", "account_drained_count",
                "average_risk_score")
    )


def riskiest_pending_transaction(fact: DataFrame, cases: DataFrame) -> DataFrame:
    pending = cases.filter(F.col("investigation_status") == PENDING).select("transaction_id")
    # Only transactions that make a case can match, so the join need not move the others.
    able = fact.filter(F.col("is_fraud") | (F.col("risk_score") >= HIGH_RISK_THRESHOLD))
    return (
        able.join(pending, "transaction_id", "left_semi")
        .orderBy(F.desc("risk_score"), F.desc("amount"), "transaction_id")
        .limit(1)
        .select("transaction_id", "type", "amount", "sender_account", "receiver_account", "risk_score",
                "account_drained", "balance_change")
    )


def period_summary(daily: DataFrame, first_day: int = 1, last_day: int = 7) -> DataFrame:
    return daily.filter(F.col("day").between(first_day, last_day)).agg(
        F.sum("total_transactions").cast("bigint").alias("weekly_volume"),
        F.sum("fraud_transactions").cast("bigint").alias("weekly_fraud_volume"),
        F.sum("fraud_amount").cast("decimal(20,2)").alias("weekly_fraud_exposure"),
        F.max("highest_fraud_amount").cast("decimal(15,2)").alias("peak_fraud_event"),
    )


# ---------------------------------------------------------------- the same result as one SQL statement

FRAUD_DRIVERS_FOR_DAY_SQL = WAREHOUSE_CTES + """
SELECT type, transaction_size, CAST(count(*) AS BIGINT) AS fraud_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS fraud_amount
FROM fact WHERE day = 14 AND is_fraud GROUP BY type, transaction_size
ORDER BY fraud_amount DESC, type, transaction_size"""

TOP_CRITICAL_CASES_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, customer_id, amount, sender_prior_drains FROM priority_cases WHERE priority = 'Critical'
ORDER BY amount DESC, transaction_id LIMIT 10"""

MOST_URGENT_CUSTOMER_SQL = WAREHOUSE_CTES + """
SELECT customer_id, total_transactions, fraud_transactions, account_drained_count, average_risk_score
FROM cust WHERE high_risk_customer_flag
ORDER BY average_risk_score DESC, account_drained_count DESC, customer_id LIMIT 1"""

RISKIEST_PENDING_TRANSACTION_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, type, amount, sender_account, receiver_account, risk_score, account_drained, balance_change
FROM fact
WHERE transaction_id IN (SELECT transaction_id FROM merged WHERE investigation_status = 'Pending Review')
ORDER BY risk_score DESC, amount DESC, transaction_id LIMIT 1"""

PERIOD_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT CAST(sum(total_transactions) AS BIGINT) AS weekly_volume,
       CAST(sum(fraud_transactions) AS BIGINT) AS weekly_fraud_volume,
       CAST(sum(fraud_amount) AS DECIMAL(20,2)) AS weekly_fraud_exposure,
       CAST(max(highest_fraud_amount) AS DECIMAL(15,2)) AS peak_fraud_event
FROM daily WHERE day BETWEEN 1 AND 7"""
