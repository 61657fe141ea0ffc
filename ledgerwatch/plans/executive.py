"""Executive reports: headline exposure, severity, trends, growth and type shares.

Most read the daily or hourly summary, which has one row per day or hour; windows over
those unpartitioned tables are cheap because the tables stay tiny at any data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.numeric import pct_of_amounts, pct_of_counts, round_half_up, sum_or_zero
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES, cents, pct, scaled_ratio


def fraud_exposure_overview(daily: DataFrame) -> DataFrame:
    g = daily.agg(
        F.sum("total_transactions").alias("overall_volume"),
        F.sum("fraud_transactions").alias("overall_fraud_volume"),
        F.sum("fraud_amount").alias("_exposure"),
    )
    return g.select(
        F.col("overall_volume").cast("bigint"),
        F.col("overall_fraud_volume").cast("bigint"),
        pct_of_counts("overall_fraud_volume", "overall_volume", 4, "decimal(7,4)").alias("fraud_rate_percentage"),
        F.col("_exposure").cast("decimal(20,2)").alias("total_fraud_exposure_usd"),
    )


def fraud_severity(daily: DataFrame) -> DataFrame:
    g = daily.agg(
        F.sum("fraud_amount").alias("_amount"),
        F.sum("fraud_transactions").alias("_count"),
        F.max("highest_fraud_amount").alias("all_time_highest_fraud_amount"),
    )
    avg = F.try_divide(F.col("_amount"), F.col("_count").cast("decimal(19,0)"))
    return g.select(
        round_half_up(avg, 6, "decimal(21,6)").alias("true_average_fraud_amount"),
        F.col("all_time_highest_fraud_amount").cast("decimal(15,2)"),
    )


def daily_fraud_trend(daily: DataFrame) -> DataFrame:
    return daily.select("day", "total_transactions", "fraud_transactions", "fraud_amount").orderBy("day")


def daily_type_fraud_trend(fact: DataFrame) -> DataFrame:
    """Volume, fraud count and fraud amount of every day and transaction type that occurs;
    types are told apart exactly as stored."""
    return fact.groupBy("day", "type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        sum_or_zero(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    ).orderBy("day", "type")


def hourly_fraud_trend(hourly: DataFrame) -> DataFrame:
    return hourly.select("hour", "fraud_count", "fraud_amount").orderBy("hour")


def daily_fraud_growth(daily: DataFrame) -> DataFrame:
    """Growth against the previous present day; NULL first and after a zero day."""
    w = Window.orderBy("day")
    prev = F.lag("fraud_amount").over(w)
    df = daily.select("day", "fraud_amount", prev.alias("previous_day_amount"))
    growth = F.try_divide(
        (F.col("fraud_amount") - F.col("previous_day_amount")).cast("decimal(22,2)")
        * F.lit(100).cast("decimal(3,0)"),
        F.col("previous_day_amount"),
    )
    return df.select(
        "day", "fraud_amount", "previous_day_amount",
        round_half_up(growth, 2, "decimal(38,2)").alias("dod_growth_rate"),
    ).orderBy("day")


def cumulative_fraud(daily: DataFrame) -> DataFrame:
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.col("fraud_amount").alias("daily_fraud"),
        F.sum("fraud_amount").over(w).cast("decimal(20,2)").alias("cumulative_fraud"),
    ).orderBy("day")


def fraud_share_by_type(fact: DataFrame) -> DataFrame:
    """Per type, its fraud total and share of all fraud. The per-type totals are a
    handful of rows, so the grand total is a window over that small result."""
    by_type = fact.filter("is_fraud").groupBy("type").agg(
        F.sum("amount").cast("decimal(20,2)").alias("type_fraud_amount")
    )
    total = F.sum("type_fraud_amount").over(Window.partitionBy())
    return by_type.select(
        "type", "type_fraud_amount",
        pct_of_amounts(F.col("type_fraud_amount"), total).alias("percentage_of_total_fraud"),
    ).orderBy(F.desc("type_fraud_amount"), "type")


def volume_by_type(fact: DataFrame) -> DataFrame:
    return fact.groupBy("type").agg(F.count(F.lit(1)).alias("transaction_count")).orderBy(
        F.desc("transaction_count"), "type"
    )


# ---------------------------------------------------------------- the same result as one SQL statement

FRAUD_EXPOSURE_OVERVIEW_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(sum(total_transactions) AS BIGINT) AS overall_volume,
       CAST(sum(fraud_transactions) AS BIGINT) AS overall_fraud_volume,
       {pct('sum(fraud_transactions)', 'sum(total_transactions)', 4, 'DECIMAL(7,4)')} AS fraud_rate_percentage,
       CAST(sum(fraud_amount) AS DECIMAL(20,2)) AS total_fraud_exposure_usd
FROM daily"""

FRAUD_SEVERITY_SQL = WAREHOUSE_CTES + f"""
SELECT {scaled_ratio(cents('sum(fraud_amount)'), '100 * sum(fraud_transactions)', 6, 'DECIMAL(21,6)')}
         AS true_average_fraud_amount,
       CAST(max(highest_fraud_amount) AS DECIMAL(15,2)) AS all_time_highest_fraud_amount
FROM daily"""

DAILY_FRAUD_TREND_SQL = WAREHOUSE_CTES + """
SELECT day, total_transactions, fraud_transactions, fraud_amount FROM daily ORDER BY day"""

HOURLY_FRAUD_TREND_SQL = WAREHOUSE_CTES + "SELECT hour, fraud_count, fraud_amount FROM hourly ORDER BY hour"

DAILY_FRAUD_GROWTH_SQL = WAREHOUSE_CTES + f"""
, g AS (SELECT day, fraud_amount, lag(fraud_amount) OVER (ORDER BY day) AS previous_day_amount FROM daily)
SELECT day, fraud_amount, previous_day_amount,
       {scaled_ratio(cents('fraud_amount - previous_day_amount') + ' * 100', cents('previous_day_amount'), 2,
                     'DECIMAL(38,2)')} AS dod_growth_rate
FROM g ORDER BY day"""

CUMULATIVE_FRAUD_SQL = WAREHOUSE_CTES + """
SELECT day, fraud_amount AS daily_fraud,
       CAST(sum(fraud_amount) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS cumulative_fraud
FROM daily ORDER BY day"""

FRAUD_SHARE_BY_TYPE_SQL = WAREHOUSE_CTES + f"""
, t AS (SELECT type, CAST(sum(amount) AS DECIMAL(20,2)) AS type_fraud_amount FROM fact WHERE is_fraud GROUP BY type)
SELECT type, type_fraud_amount,
       {scaled_ratio(cents('type_fraud_amount') + ' * 100', cents('sum(type_fraud_amount) OVER ()'), 2,
                     'DECIMAL(7,2)')} AS percentage_of_total_fraud
FROM t ORDER BY type_fraud_amount DESC, type"""

VOLUME_BY_TYPE_SQL = WAREHOUSE_CTES + """
SELECT type, CAST(count(*) AS BIGINT) AS transaction_count FROM fact GROUP BY type
ORDER BY transaction_count DESC, type"""
