"""Risk reports over the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.features import priority_rank
from ledgerwatch.functions.numeric import mean_half_up, pct_of_counts
from ledgerwatch.operators.ranking import approx_ntile_ranges, ntile_ranges
from ledgerwatch.plans.features import EXTENDED_FEATURE_RUN_SQL, engineer_extended, engineer_standard
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES, pct, scaled_ratio
from ledgerwatch.plans.warehouse import raw_complete


def risk_score_distribution(fact: DataFrame) -> DataFrame:
    return fact.groupBy("risk_score").agg(F.count(F.lit(1)).alias("transaction_count")).orderBy(
        F.desc("risk_score")
    )


def priority_distribution(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("priority").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount_at_risk"),
    )
    return g.orderBy(priority_rank("priority"), "priority")


def average_risk_by_type(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("type").agg(F.sum("risk_score").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return g.select(
        "type", mean_half_up(F.col("_s").cast("decimal(19,0)"), "_n", 2, "decimal(5,2)").alias("average_risk_score")
    ).orderBy(F.desc("average_risk_score"), "type")


def high_risk_unflagged(fact: DataFrame, threshold: int = 80, k: int = 50) -> DataFrame:
    return (
        fact.filter((F.col("risk_score") >= threshold) & ~F.col("is_flagged_fraud"))
        .orderBy(F.desc("risk_score"), F.desc("amount"), "transaction_id")
        .limit(k)
        .select("transaction_id", "risk_score", "amount", "type", "priority")
    )


def drained_typology(fact: DataFrame) -> DataFrame:
    """Share of labelled fraud that empties the sender; (0, NULL, NULL) without fraud."""
    g = fact.filter("is_fraud").agg(
        F.count(F.lit(1)).alias("total_fraud_cases"),
        F.sum(F.col("account_drained").cast("bigint")).alias("cases_with_account_drained"),
    )
    return g.select(
        "total_fraud_cases", "cases_with_account_drained",
        pct_of_counts("cases_with_account_drained", "total_fraud_cases").alias("drained_percentage"),
    )


def legacy_flag_miss_rate(fact: DataFrame) -> DataFrame:
    """Share of labelled fraud the legacy rule missed; (0, NULL, NULL) without fraud."""
    g = fact.filter("is_fraud").agg(
        F.count(F.lit(1)).alias("total_actual_fraud"),
        F.sum((~F.col("is_flagged_fraud")).cast("bigint")).alias("missed_by_legacy"),
    )
    return g.select(
        "total_actual_fraud", "missed_by_legacy",
        pct_of_counts("missed_by_legacy", "total_actual_fraud").alias("legacy_failure_rate"),
    )


def fraud_detector_comparison(feed: DataFrame) -> DataFrame:
    """Standard score, extended score and legacy flag (0 or 1) at every threshold: alerts, fraud caught
    and its amount, precision and recall.

    One scan counts the transactions for each combination of the three, a few hundred at most; the
    figures of a threshold are running sums from the highest score down.
    """
    loaded = engineer_standard(feed).filter(raw_complete()).withColumnRenamed("Risk_Score", "standard")
    scored = engineer_extended(loaded, keep=("standard",)).select(
        "standard", F.col("Risk_Score").alias("extended"), (F.col("isFlaggedFraud") == 1).cast("int").alias("legacy"),
        (F.col("isFraud") == 1).alias("fraud"), "amount")
    detectors = ("standard", "extended", "legacy")
    counts = scored.groupBy(*detectors).agg(F.count(F.lit(1)).alias("rows"), F.count_if("fraud").alias("frauds"),
                                            F.coalesce(F.sum(F.when(F.col("fraud"), F.col("amount"))), F.lit(0)).alias("money"))
    each = counts.select(F.explode(F.array(*[F.struct(F.lit(d).alias("detector"), F.col(d).alias("threshold")) for d in detectors]))
                         .alias("by"), "rows", "frauds", "money")
    steps = each.groupBy("by").agg(*[F.sum(c).alias(c) for c in ("rows", "frauds", "money")]).select("by.*", "rows", "frauds", "money")
    whole = Window.partitionBy("detector")
    above = whole.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, 0)
    sums = steps.select("detector", "threshold", F.sum("rows").over(above).alias("alerts"), F.sum("frauds").over(above).alias("caught_fraud"),
                        F.sum("money").over(above).cast("decimal(20,2)").alias("caught_amount"), F.sum("frauds").over(whole).alias("all_fraud"))
    return sums.select("detector", "threshold", "alerts", "caught_fraud", "caught_amount",
                       pct_of_counts("caught_fraud", "alerts").alias("alert_precision"),
                       pct_of_counts("caught_fraud", "all_fraud").alias("fraud_recall"))


def _percentile_frame(r: DataFrame) -> DataFrame:
    return r.select(
        F.col("bucket").cast("int").alias("risk_percentile"),
        F.col("min_value").cast("int").alias("min_score_in_percentile"),
        F.col("max_value").cast("int").alias("max_score_in_percentile"),
    ).orderBy(F.desc("risk_percentile"))


def risk_percentiles(fact: DataFrame, n: int = 100) -> DataFrame:
    """``NTILE(n)`` score ranges from the score histogram (at most 101 distinct scores)."""
    return _percentile_frame(ntile_ranges(fact, "risk_score", n))


def risk_percentiles_approx(fact: DataFrame, n: int = 100) -> DataFrame:
    """``NTILE(n)`` score ranges read off a quantile summary, for any score type."""
    return _percentile_frame(approx_ntile_ranges(fact, "risk_score", n))


# ---------------------------------------------------------------- the same result as one SQL statement

RISK_SCORE_DISTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT risk_score, CAST(count(*) AS BIGINT) AS transaction_count FROM fact GROUP BY risk_score
ORDER BY risk_score DESC"""

PRIORITY_DISTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT priority, CAST(count(*) AS BIGINT) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount_at_risk
FROM fact GROUP BY priority
ORDER BY CASE priority WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END, priority"""

AVERAGE_RISK_BY_TYPE_SQL = WAREHOUSE_CTES + f"""
SELECT type, {scaled_ratio('sum(risk_score)', 'count(*)', 2, 'DECIMAL(5,2)')} AS average_risk_score
FROM fact GROUP BY type ORDER BY average_risk_score DESC, type"""

HIGH_RISK_UNFLAGGED_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, risk_score, amount, type, priority FROM fact
WHERE risk_score >= 80 AND NOT is_flagged_fraud
ORDER BY risk_score DESC, amount DESC, transaction_id LIMIT 50"""

DRAINED_TYPOLOGY_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS total_fraud_cases,
       CAST(sum(CASE WHEN account_drained THEN 1 ELSE 0 END) AS BIGINT) AS cases_with_account_drained,
       {pct('sum(CASE WHEN account_drained THEN 1 ELSE 0 END)', 'count(*)')} AS drained_percentage
FROM fact WHERE is_fraud"""

LEGACY_FLAG_MISS_RATE_SQL = WAREHOUSE_CTES + f"""
SELECT CAST(count(*) AS BIGINT) AS total_actual_fraud,
       CAST(sum(CASE WHEN NOT is_flagged_fraud THEN 1 ELSE 0 END) AS BIGINT) AS missed_by_legacy,
       {pct('sum(CASE WHEN NOT is_flagged_fraud THEN 1 ELSE 0 END)', 'count(*)')} AS legacy_failure_rate
FROM fact WHERE is_fraud"""

RISK_PERCENTILES_SQL = WAREHOUSE_CTES + """
, b AS (SELECT risk_score, ntile(100) OVER (ORDER BY risk_score) AS bucket FROM fact)
SELECT CAST(bucket AS INTEGER) AS risk_percentile, CAST(min(risk_score) AS INTEGER) AS min_score_in_percentile,
       CAST(max(risk_score) AS INTEGER) AS max_score_in_percentile
FROM b GROUP BY bucket ORDER BY risk_percentile DESC"""

FRAUD_DETECTOR_COMPARISON_SQL = WAREHOUSE_CTES + f"""
, extended AS ({EXTENDED_FEATURE_RUN_SQL}
), scored AS (
  SELECT unnest([{{'d': 'standard', 's': f.risk_score}}, {{'d': 'extended', 's': e.Risk_Score}},
                 {{'d': 'legacy', 's': CAST(f.is_flagged_fraud AS INTEGER)}}]) AS x, f.is_fraud, f.amount
  FROM fact f JOIN extended e ON e.Transaction_ID = 'TXN_' || (CAST(substr(f.transaction_id, 4) AS BIGINT) - 1)
), thresholds AS (SELECT DISTINCT x.d AS d, x.s AS s FROM scored)
SELECT t.d AS detector, t.s AS threshold, count(*) AS alerts, count(*) FILTER (WHERE is_fraud) AS caught_fraud,
       CAST(COALESCE(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(20,2)) AS caught_amount,
       {pct('count(*) FILTER (WHERE is_fraud)', 'count(*)')} AS alert_precision,
       {pct('count(*) FILTER (WHERE is_fraud)', '(SELECT count(*) FROM fact WHERE is_fraud)')} AS fraud_recall
FROM thresholds t JOIN scored c ON c.x.d = t.d AND c.x.s >= t.s GROUP BY t.d, t.s"""
