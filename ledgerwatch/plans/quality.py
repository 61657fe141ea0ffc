"""Warehouse constraint checks, reported as violation counts instead of enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES

# Table name -> (key column, columns that may be NULL).
TABLE_RULES = {
    "fact_transactions": ("transaction_id", ()),
    "dim_transaction_type": ("type", ()),
    "customer_summary": ("customer_id", ()),
    "fraud_investigation": ("transaction_id", ("investigation_status", "analyst_notes", "recommendation")),
    "daily_fraud_summary": ("day", ("average_fraud_amount",)),
    "hourly_fraud_summary": ("hour", ()),
}


def _row(table: str, check: str, count_col):
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check"),
            F.coalesce(count_col, F.lit(0)).cast("bigint").alias("violations")]


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key value occurs more than once (NULL keys count as a value)."""
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    return g.agg(F.sum(F.when(F.col("_c") > 1, F.col("_c"))).alias("_v")).select(*_row(table, "primary_key", F.col("_v")))


def not_null_violations(df: DataFrame, table: str, nullable=()) -> DataFrame:
    cols = [c for c in df.columns if c not in nullable]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(F.count_if(any_null).alias("_v")).select(*_row(table, "not_null", F.col("_v")))


def foreign_key_violations(child: DataFrame, parent: DataFrame, table: str, check: str, child_key: str,
                         parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent key exactly."""
    orphans = child.join(parent.select(F.col(parent_key).alias(child_key)), child_key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("_v")).select(*_row(table, check, F.col("_v")))


def table_violations(df: DataFrame, table: str, key: str, nullable=()) -> DataFrame:
    """Key and not-NULL violations of one table in a single grouped pass: rows whose key
    occurs more than once, and rows with a NULL in a required column."""
    cols = [c for c in df.columns if c not in nullable]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"), F.count_if(any_null).alias("_n"))
    totals = per_key.agg(F.sum(F.when(F.col("_c") > 1, F.col("_c"))).alias("_pk"), F.sum("_n").alias("_nn"))
    checks = F.array(
        F.struct(F.lit("primary_key").alias("check"), F.coalesce(F.col("_pk"), F.lit(0)).cast("bigint").alias("v")),
        F.struct(F.lit("not_null").alias("check"), F.coalesce(F.col("_nn"), F.lit(0)).cast("bigint").alias("v")),
    )
    return totals.select(F.explode(checks).alias("c")).select(
        F.lit(table).alias("table_name"), F.col("c.check").alias("check"), F.col("c.v").alias("violations"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, check) with the number of violating rows."""
    parts = [table_violations(tables[name], name, key, nullable) for name, (key, nullable) in TABLE_RULES.items()]
    parts.append(foreign_key_violations(tables["fact_transactions"], tables["dim_transaction_type"],
                                      "fact_transactions", "type_in_dim", "type", "type"))
    parts.append(foreign_key_violations(tables["fraud_investigation"], tables["fact_transactions"],
                                      "fraud_investigation", "case_in_fact", "transaction_id", "transaction_id"))
    return reduce(DataFrame.unionByName, parts)


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the loaded tables (the hourly summary is not part of the check)."""
    names = [("FACT_TRANSACTIONS", "fact_transactions"), ("CUSTOMER_SUMMARY", "customer_summary"),
             ("FRAUD_INVESTIGATION", "fraud_investigation"), ("DAILY_FRAUD_SUMMARY", "daily_fraud_summary")]
    parts = [tables[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias("table_name"),
                                                                         "row_count")
             for label, t in names]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- the same result as one SQL statement

def _checks_sql() -> str:
    sources = {
        "fact_transactions": "fact",
        "dim_transaction_type": "dim",
        "customer_summary": "cust",
        "fraud_investigation": "cases",
        "daily_fraud_summary": "daily",
        "hourly_fraud_summary": "hourly",
    }
    columns = {
        "fact": [f.name for f in schemas.FACT_SCHEMA.fields],
        "dim": ["type", "risk_level", "business_category"],
        "cust": ["customer_id", "total_transactions", "fraud_transactions", "fraud_percentage", "average_amount",
                 "highest_transaction", "average_risk_score", "account_drained_count", "high_risk_customer_flag"],
        "cases": ["transaction_id", "customer_id", "receiver_id", "amount", "risk_score", "priority",
                  "transaction_type", "account_drained", "is_flagged_fraud", "investigation_status",
                  "analyst_notes", "recommendation"],
        "daily": ["day", "total_transactions", "fraud_transactions", "fraud_percentage", "fraud_amount",
                  "average_fraud_amount", "highest_fraud_amount"],
        "hourly": ["hour", "fraud_count", "fraud_amount", "fraud_rate"],
    }
    parts = []
    for name, src in sources.items():
        key, nullable = TABLE_RULES[name]
        cols = [c for c in columns[src] if c not in nullable]
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(f"SELECT '{name}' AS table_name, 'primary_key' AS \"check\", CAST(COALESCE(sum(n), 0) AS BIGINT)"
                     f" AS violations FROM (SELECT count(*) AS n FROM {src} GROUP BY {key} HAVING count(*) > 1)")
        parts.append(f"SELECT '{name}', 'not_null', CAST(count(*) FILTER (WHERE {any_null}) AS BIGINT) FROM {src}")
    parts.append("SELECT 'fact_transactions', 'type_in_dim', CAST(count(*) AS BIGINT) FROM fact f "
                 "WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.type = f.type)")
    parts.append("SELECT 'fraud_investigation', 'case_in_fact', CAST(count(*) AS BIGINT) FROM cases c "
                 "WHERE NOT EXISTS (SELECT 1 FROM fact f WHERE f.transaction_id = c.transaction_id)")
    dim = """, dim AS (
  SELECT type, risk_level, business_category FROM type_dim
  UNION ALL
  SELECT s.type, s.risk_level, s.business_category
  FROM (VALUES ('TRANSFER', 'High', 'Outgoing Funds Transfer'), ('CASH_OUT', 'High', 'Withdrawal'),
               ('CASH_IN', 'Low', 'Deposit'), ('PAYMENT', 'Low', 'Merchant Payment'),
               ('DEBIT', 'Low', 'Direct Debit')) AS s(type, risk_level, business_category)
  WHERE s.type NOT IN (SELECT type FROM type_dim)
)
"""
    return WAREHOUSE_CTES + dim + "\nUNION ALL\n".join(parts)


CHECK_CONSTRAINTS_SQL = _checks_sql()
