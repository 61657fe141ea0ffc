"""Customer reports over the customer summary and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import pct_of_counts, round_half_up
from ledgerwatch.operators.ranking import approx_percent_rank, percent_rank
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES, pct, scaled_ratio

# Transaction-count tiers: (upper bound inclusive, label); above the last is the top tier.
VOLUME_TIERS = (
    (1, "Single Transaction (New/Burner)"),
    (10, "Occasional (2-10)"),
    (50, "Regular (11-50)"),
)
TOP_VOLUME_TIER = "High Volume (50+)"


def top_risk_customers(cust: DataFrame, k: int = 100) -> DataFrame:
    return (
        cust.filter("high_risk_customer_flag")
        .orderBy(F.desc("average_risk_score"), F.desc("fraud_transactions"), "customer_id")
        .limit(k)
        .select("customer_id", "total_transactions", "fraud_transactions", "fraud_percentage",
                "average_risk_score")
    )


def customer_risk_history(fact: DataFrame) -> DataFrame:
    """Per sender and active day, the counts of that day and all earlier ones: features as they
    stood at the time. A sender has at most one row a day, so the running sums stay small."""
    days = fact.groupBy(F.col("sender_account").alias("customer_id"), "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_fraud").alias("frauds"), F.count_if("account_drained").alias("drains"))
    to_date = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.select("customer_id", "day", F.sum("rows").over(to_date).alias("transactions_to_date"),
                          F.sum("frauds").over(to_date).alias("frauds_to_date"),
                          F.sum("drains").over(to_date).alias("drains_to_date"))
    return running.withColumn("fraud_percentage_to_date", pct_of_counts("frauds_to_date", "transactions_to_date"))


def repeat_fraud_customers(cust: DataFrame) -> DataFrame:
    return (
        cust.filter(F.col("fraud_transactions") > 1)
        .select("customer_id", "fraud_transactions", "total_transactions")
        .orderBy(F.desc("fraud_transactions"), "customer_id")
    )


def customer_lifetime_value(fact: DataFrame, k: int = 50) -> DataFrame:
    """Senders moving the most money in non-fraud rows (all types count)."""
    return (
        fact.filter(~F.col("is_fraud"))
        .groupBy(F.col("sender_account").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("lifetime_transaction_count"),
            F.sum("amount").cast("decimal(20,2)").alias("lifetime_spent_amount"),
        )
        .orderBy(F.desc("lifetime_spent_amount"), "customer_id")
        .limit(k)
    )


def _spend_base(cust: DataFrame, more_than: int) -> DataFrame:
    return cust.filter(F.col("total_transactions") > more_than).select("customer_id", "average_amount")


def customer_spend_percentile(cust: DataFrame, more_than: int = 5) -> DataFrame:
    """Exact percent rank of the stored average amount, distributed (no global window)."""
    ranked = percent_rank(_spend_base(cust, more_than), "average_amount")
    return ranked.select(
        "customer_id", "average_amount",
        round_half_up(F.col("percent_rank") * F.lit(100).cast("decimal(3,0)"), 2, "decimal(5,2)")
        .alias("spend_percentile"),
    ).orderBy(F.desc("spend_percentile"), "customer_id")


def customer_spend_percentile_approx(cust: DataFrame, more_than: int = 5) -> DataFrame:
    """Percent rank read off a quantile sketch: one aggregate, then a map-side lookup."""
    ranked = approx_percent_rank(_spend_base(cust, more_than), "average_amount")
    return ranked.select(
        "customer_id", "average_amount",
        round_half_up(F.col("percent_rank") * F.lit(100).cast("decimal(3,0)"), 2, "decimal(5,2)")
        .alias("spend_percentile"),
    ).orderBy(F.desc("spend_percentile"), "customer_id")


def multi_drain_customers(cust: DataFrame, at_least: int = 2) -> DataFrame:
    return (
        cust.filter(F.col("account_drained_count") >= at_least)
        .select("customer_id", "account_drained_count", "total_transactions")
        .orderBy(F.desc("account_drained_count"), "customer_id")
    )


def fraud_loss_ranking(fact: DataFrame, k: int = 100) -> DataFrame:
    """Top-k senders by fraud loss, with dense ranks. Ranks within a sorted prefix do not
    change, so the dense rank is taken over the k kept rows only."""
    top = (
        fact.filter("is_fraud")
        .groupBy(F.col("sender_account").alias("customer_id"))
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_fraud_loss"))
        .orderBy(F.desc("total_fraud_loss"), "customer_id")
        .limit(k)
    )
    w = Window.orderBy(F.desc("total_fraud_loss"))
    return top.select(
        F.dense_rank().over(w).cast("int").alias("loss_rank"), "customer_id", "total_fraud_loss"
    ).orderBy("loss_rank", "customer_id")


def volume_tier(count_col: str = "total_transactions"):
    expr = None
    for upper, label in VOLUME_TIERS:
        cond = F.col(count_col) <= upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TOP_VOLUME_TIER)


def fraud_by_volume_tier(cust: DataFrame) -> DataFrame:
    g = cust.groupBy(volume_tier().alias("customer_volume_tier")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.count_if(F.col("fraud_transactions") > 0).alias("customers_with_fraud"),
    )
    return g.select(
        "customer_volume_tier", "customer_count", "customers_with_fraud",
        pct_of_counts("customers_with_fraud", "customer_count").alias("fraud_rate"),
    ).orderBy(F.desc("fraud_rate"), "customer_volume_tier")


# ---------------------------------------------------------------- the same result as one SQL statement

TOP_RISK_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT customer_id, total_transactions, fraud_transactions, fraud_percentage, average_risk_score
FROM cust WHERE high_risk_customer_flag
ORDER BY average_risk_score DESC, fraud_transactions DESC, customer_id LIMIT 100"""

REPEAT_FRAUD_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT customer_id, fraud_transactions, total_transactions FROM cust WHERE fraud_transactions > 1
ORDER BY fraud_transactions DESC, customer_id"""

CUSTOMER_LIFETIME_VALUE_SQL = WAREHOUSE_CTES + """
SELECT sender_account AS customer_id, CAST(count(*) AS BIGINT) AS lifetime_transaction_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS lifetime_spent_amount
FROM fact WHERE NOT is_fraud GROUP BY sender_account
ORDER BY lifetime_spent_amount DESC, customer_id LIMIT 50"""

CUSTOMER_SPEND_PERCENTILE_SQL = WAREHOUSE_CTES + f"""
, r AS (SELECT customer_id, average_amount, rank() OVER (ORDER BY average_amount) - 1 AS below,
               count(*) OVER () AS n
        FROM cust WHERE total_transactions > 5)
SELECT customer_id, average_amount,
       CASE WHEN n = 1 THEN CAST(0 AS DECIMAL(5,2))
            ELSE {scaled_ratio('100 * below', 'n - 1', 2, 'DECIMAL(5,2)')} END AS spend_percentile
FROM r ORDER BY spend_percentile DESC, customer_id"""

MULTI_DRAIN_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT customer_id, account_drained_count, total_transactions FROM cust WHERE account_drained_count >= 2
ORDER BY account_drained_count DESC, customer_id"""

FRAUD_LOSS_RANKING_SQL = WAREHOUSE_CTES + """
, l AS (SELECT sender_account AS customer_id, CAST(sum(amount) AS DECIMAL(20,2)) AS total_fraud_loss
        FROM fact WHERE is_fraud GROUP BY sender_account
        ORDER BY total_fraud_loss DESC, customer_id LIMIT 100)
SELECT CAST(dense_rank() OVER (ORDER BY total_fraud_loss DESC) AS INTEGER) AS loss_rank, customer_id,
       total_fraud_loss
FROM l ORDER BY loss_rank, customer_id"""

FRAUD_BY_VOLUME_TIER_SQL = WAREHOUSE_CTES + f"""
, t AS (SELECT CASE WHEN total_transactions = 1 THEN 'Single Transaction (New/Burner)'
                    WHEN total_transactions <= 10 THEN 'Occasional (2-10)'
                    WHEN total_transactions <= 50 THEN 'Regular (11-50)'
                    ELSE 'High Volume (50+)' END AS customer_volume_tier,
               count(*) AS n, count(*) FILTER (WHERE fraud_transactions > 0) AS f
        FROM cust GROUP BY 1)
SELECT customer_volume_tier, CAST(n AS BIGINT) AS customer_count, CAST(f AS BIGINT) AS customers_with_fraud,
       {pct('f', 'n')} AS fraud_rate
FROM t ORDER BY fraud_rate DESC, customer_volume_tier"""
