"""Warehouse tables derived from the engineered feed.

``fact_transactions`` keeps every engineered row whose raw fields are all present; the
others are quarantined with their ``line_no``. The four summaries are single grouped
aggregations over the fact table: Spark aggregates partially inside each task before
the shuffle, so a hot sender, day or hour costs one row per task, not one row per
transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.numeric import mean_half_up, pct_of_counts
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES

PENDING = "Pending Review"
HIGH_RISK_THRESHOLD = 60

# The standard transaction-type rows: (type, risk_level, business_category).
STANDARD_TYPES = [
    ("TRANSFER", "High", "Outgoing Funds Transfer"),
    ("CASH_OUT", "High", "Withdrawal"),
    ("CASH_IN", "Low", "Deposit"),
    ("PAYMENT", "Low", "Merchant Payment"),
    ("DEBIT", "Low", "Direct Debit"),
]

FACT_COLUMNS = [f.name for f in schemas.FACT_SCHEMA.fields]


def raw_complete(prefix: str = "") -> "F.Column":
    """True when all eleven raw columns are non-NULL."""
    cond = None
    for c in schemas.RAW_COLUMNS:
        part = F.col(prefix + c).isNotNull()
        cond = part if cond is None else cond & part
    return cond


def fact_transactions(eng: DataFrame) -> DataFrame:
    """Loadable standard-profile rows under warehouse names and types."""
    return eng.filter(raw_complete()).select(
        F.col("Transaction_ID").alias("transaction_id"),
        "step",
        F.col("Hour").alias("hour"),
        F.col("Day").alias("day"),
        "type",
        "amount",
        F.col("Transaction_Size").alias("transaction_size"),
        F.col("nameOrig").alias("sender_account"),
        F.col("nameDest").alias("receiver_account"),
        "oldbalanceOrg",
        "newbalanceOrig",
        F.col("Balance_Change").alias("balance_change"),
        F.col("Account_Drained").alias("account_drained"),
        "oldbalanceDest",
        "newbalanceDest",
        (F.col("isFraud") == 1).alias("is_fraud"),
        (F.col("isFlaggedFraud") == 1).alias("is_flagged_fraud"),
        F.col("Risk_Score").alias("risk_score"),
        F.col("Priority").alias("priority"),
    )


def quarantined_rows(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot load: ``line_no``, the raw row, and the NULL raw fields."""
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.RAW_COLUMNS])
    return feed.filter(~raw_complete()).select(
        "*", F.filter(missing, lambda x: x.isNotNull()).alias("null_fields")
    )


def dim_transaction_type(existing: DataFrame) -> DataFrame:
    """The type dimension: existing rows unchanged, plus each standard row whose type is
    not there yet (exact, case-sensitive). The seed has five rows, so it is broadcast."""
    spark = existing.sparkSession
    seed = spark.createDataFrame(STANDARD_TYPES, schemas.TYPE_DIM_SCHEMA)
    current = existing.select("type", "risk_level", "business_category")
    new_rows = seed.join(current.select("type"), "type", "left_anti")
    return current.unionByName(new_rows)


def customer_summary(fact: DataFrame) -> DataFrame:
    """Per sender: counts, fraud share, mean and largest amount, mean score, drains and a
    high-risk flag (any fraud, or an unrounded mean score of at least 60)."""
    g = fact.groupBy(F.col("sender_account").alias("customer_id")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        F.sum("amount").alias("_amount"),
        F.max("amount").alias("highest_transaction"),
        F.sum("risk_score").alias("_score"),
        F.count_if("account_drained").alias("account_drained_count"),
    )
    return g.select(
        "customer_id",
        "total_transactions",
        "fraud_transactions",
        pct_of_counts("fraud_transactions", "total_transactions").alias("fraud_percentage"),
        mean_half_up("_amount", "total_transactions", 2, "decimal(15,2)").alias("average_amount"),
        "highest_transaction",
        mean_half_up(F.col("_score").cast("decimal(19,0)"), "total_transactions", 0, "int")
        .alias("average_risk_score"),
        "account_drained_count",
        ((F.col("fraud_transactions") > 0)
         | (F.col("_score") >= F.col("total_transactions") * HIGH_RISK_THRESHOLD))
        .alias("high_risk_customer_flag"),
    )


def fraud_investigation(fact: DataFrame, threshold: int = HIGH_RISK_THRESHOLD) -> DataFrame:
    """A pending case for every labelled-fraud or high-score transaction."""
    return fact.filter(F.col("is_fraud") | (F.col("risk_score") >= threshold)).select(
        "transaction_id",
        F.col("sender_account").alias("customer_id"),
        F.col("receiver_account").alias("receiver_id"),
        "amount",
        "risk_score",
        "priority",
        F.col("type").alias("transaction_type"),
        "account_drained",
        "is_flagged_fraud",
        F.lit(PENDING).alias("investigation_status"),
        F.lit(None).cast("string").alias("analyst_notes"),
        F.lit(None).cast("string").alias("recommendation"),
    )


def _fraud_amount():
    return F.when(F.col("is_fraud"), F.col("amount"))


def daily_fraud_summary(fact: DataFrame) -> DataFrame:
    """Per day: volume, fraud count and share, fraud total, mean and largest fraud."""
    g = fact.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        F.sum(_fraud_amount()).alias("_fraud_sum"),
        F.max(_fraud_amount()).alias("_fraud_max"),
    )
    return daily_from_totals(g)


def daily_from_totals(g: DataFrame) -> DataFrame:
    """Finish the daily summary from per-day counts, fraud sum and fraud maximum."""
    return g.select(
        "day",
        "total_transactions",
        "fraud_transactions",
        pct_of_counts("fraud_transactions", "total_transactions").alias("fraud_percentage"),
        F.coalesce(F.col("_fraud_sum"), F.lit(0)).cast("decimal(20,2)").alias("fraud_amount"),
        mean_half_up("_fraud_sum", "fraud_transactions", 2, "decimal(15,2)").alias("average_fraud_amount"),
        F.coalesce(F.col("_fraud_max"), F.lit(0)).cast("decimal(15,2)").alias("highest_fraud_amount"),
    )


def hourly_fraud_summary(fact: DataFrame) -> DataFrame:
    """Per hour of day, all days pooled: fraud count, fraud total and fraud rate."""
    g = fact.groupBy("hour").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if("is_fraud").alias("fraud_count"),
        F.sum(_fraud_amount()).alias("_fraud_sum"),
    )
    return g.select(
        "hour",
        "fraud_count",
        F.coalesce(F.col("_fraud_sum"), F.lit(0)).cast("decimal(20,2)").alias("fraud_amount"),
        pct_of_counts("fraud_count", "_rows").alias("fraud_rate"),
    )


CASE_EDIT_FIELDS = ("investigation_status", "analyst_notes", "recommendation")


# Order of edits within a case: the analyst's sequence number; two edits can share a
# number (parallel edit threads on one case), and then the later one, then the higher
# update id, wins. The order depends only on the edits, never on their arrival.
EDIT_ORDER = ("update_seq", "updated_at", "update_id")


def edit_order():
    return F.struct(*[F.col(c) for c in EDIT_ORDER])


def latest_case_edits(updates: DataFrame) -> DataFrame:
    """Per case id, each editable field's value from the latest edit (by
    :data:`EDIT_ORDER`) that sets it. Redelivered copies of an edit carry the same
    order key and values, so they cannot change the result and need no separate
    de-duplication pass."""
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), edit_order())).alias(c)
        for c in CASE_EDIT_FIELDS
    ]
    return updates.groupBy("transaction_id").agg(*aggs)


def apply_case_edits(cases: DataFrame, edits: DataFrame) -> DataFrame:
    """Overlay per-case latest edits on the cases; a missing edit keeps the case value."""
    e = edits.select("transaction_id", *[F.col(c).alias(f"_new_{c}") for c in CASE_EDIT_FIELDS])
    merged = cases.join(e, "transaction_id", "left")
    return merged.select(
        *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in CASE_EDIT_FIELDS else F.col(c)
          for c in cases.columns]
    )


def merge_case_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Current cases after all analyst edits (exact id match; others ignored)."""
    return apply_case_edits(cases, latest_case_edits(updates))


def unmatched_case_updates(cases: DataFrame, updates: DataFrame) -> DataFrame:
    """Edits whose ``transaction_id`` names no case."""
    return updates.join(cases.select("transaction_id"), "transaction_id", "left_anti")


# ---------------------------------------------------------------- the same result as one SQL statement

FACT_TRANSACTIONS_SQL = WAREHOUSE_CTES + "SELECT * FROM fact"
CUSTOMER_SUMMARY_SQL = WAREHOUSE_CTES + "SELECT * FROM cust"
FRAUD_INVESTIGATION_SQL = WAREHOUSE_CTES + "SELECT * FROM cases"
DAILY_FRAUD_SUMMARY_SQL = WAREHOUSE_CTES + "SELECT * FROM daily"
HOURLY_FRAUD_SUMMARY_SQL = WAREHOUSE_CTES + "SELECT * FROM hourly"
CASE_UPDATE_MERGE_SQL = WAREHOUSE_CTES + "SELECT * FROM merged"
DIM_TRANSACTION_TYPE_SQL = """
SELECT type, risk_level, business_category FROM type_dim
UNION ALL
SELECT s.type, s.risk_level, s.business_category
FROM (VALUES ('TRANSFER', 'High', 'Outgoing Funds Transfer'), ('CASH_OUT', 'High', 'Withdrawal'),
             ('CASH_IN', 'Low', 'Deposit'), ('PAYMENT', 'Low', 'Merchant Payment'),
             ('DEBIT', 'Low', 'Direct Debit')) AS s(type, risk_level, business_category)
WHERE s.type NOT IN (SELECT type FROM type_dim)
"""
WAREHOUSE_REFRESH_SQL = WAREHOUSE_CTES + """
SELECT 'FACT_TRANSACTIONS' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact
UNION ALL SELECT 'CUSTOMER_SUMMARY', CAST(count(*) AS BIGINT) FROM cust
UNION ALL SELECT 'FRAUD_INVESTIGATION', CAST(count(*) AS BIGINT) FROM cases
UNION ALL SELECT 'DAILY_FRAUD_SUMMARY', CAST(count(*) AS BIGINT) FROM daily
"""

QUARANTINED_FEED_ROWS_SQL = """
SELECT *, list_filter([CASE WHEN step IS NULL THEN 'step' END, CASE WHEN type IS NULL THEN 'type' END,
  CASE WHEN amount IS NULL THEN 'amount' END, CASE WHEN nameOrig IS NULL THEN 'nameOrig' END,
  CASE WHEN oldbalanceOrg IS NULL THEN 'oldbalanceOrg' END, CASE WHEN newbalanceOrig IS NULL THEN 'newbalanceOrig' END,
  CASE WHEN nameDest IS NULL THEN 'nameDest' END, CASE WHEN oldbalanceDest IS NULL THEN 'oldbalanceDest' END,
  CASE WHEN newbalanceDest IS NULL THEN 'newbalanceDest' END, CASE WHEN isFraud IS NULL THEN 'isFraud' END,
  CASE WHEN isFlaggedFraud IS NULL THEN 'isFlaggedFraud' END], lambda x: x IS NOT NULL) AS null_fields
FROM txn_feed
WHERE step IS NULL OR type IS NULL OR amount IS NULL OR nameOrig IS NULL OR oldbalanceOrg IS NULL
   OR newbalanceOrig IS NULL OR nameDest IS NULL OR oldbalanceDest IS NULL OR newbalanceDest IS NULL
   OR isFraud IS NULL OR isFlaggedFraud IS NULL"""

UNMATCHED_CASE_UPDATES_SQL = WAREHOUSE_CTES + """
SELECT transaction_id, update_id, update_seq, updated_at, analyst_id, investigation_status, analyst_notes,
       recommendation
FROM case_updates u WHERE NOT EXISTS (SELECT 1 FROM cases c WHERE c.transaction_id = u.transaction_id)"""
