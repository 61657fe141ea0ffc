"""Explicit schemas of the inputs and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
MONEY_TOTAL = T.DecimalType(20, 2)
PERCENT = T.DecimalType(5, 2)

# The eleven raw columns of the transaction feed, in feed order.
RAW_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", MONEY),
        T.StructField("newbalanceOrig", MONEY),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", MONEY),
        T.StructField("newbalanceDest", MONEY),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

# The feed as exported: the raw columns plus the 1-based export line number.
FEED_SCHEMA = T.StructType([T.StructField("line_no", T.LongType())] + RAW_SCHEMA.fields)

NUMERIC_RAW_COLUMNS = [
    "step",
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

BALANCE_COLUMNS = ["amount", "oldbalanceOrg", "oldbalanceDest", "newbalanceOrig", "newbalanceDest"]

# Engineered columns of the standard profile, in output order.
STANDARD_FEATURES = [
    "Transaction_ID",
    "Hour",
    "Day",
    "Priority",
    "Risk_Score",
    "Account_Drained",
    "Transaction_Size",
    "Transaction_Risk",
    "Balance_Change",
]

STANDARD_SCHEMA = T.StructType(
    [
        T.StructField("Transaction_ID", T.StringType()),
        T.StructField("Hour", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Priority", T.StringType()),
        T.StructField("Risk_Score", T.IntegerType()),
        T.StructField("Account_Drained", T.BooleanType()),
        T.StructField("Transaction_Size", T.StringType()),
        T.StructField("Transaction_Risk", T.StringType()),
        T.StructField("Balance_Change", MONEY),
    ]
    + FEED_SCHEMA.fields
)

EXTENDED_SCHEMA = T.StructType(
    [T.StructField("Transaction_ID", T.StringType())]
    + RAW_SCHEMA.fields
    + [
        T.StructField("Hour", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Transaction_Size", T.StringType()),
        T.StructField("Transaction_Risk", T.StringType()),
        T.StructField("Orig_Balance_Error", MONEY),
        T.StructField("Balance_Inconsistency_Flag", T.IntegerType()),
        T.StructField("Account_Drained", T.IntegerType()),
        T.StructField("Risk_Score", T.IntegerType()),
        T.StructField("Priority", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("transaction_size", T.StringType()),
        T.StructField("sender_account", T.StringType()),
        T.StructField("receiver_account", T.StringType()),
        T.StructField("oldbalanceOrg", MONEY),
        T.StructField("newbalanceOrig", MONEY),
        T.StructField("balance_change", MONEY),
        T.StructField("account_drained", T.BooleanType()),
        T.StructField("oldbalanceDest", MONEY),
        T.StructField("newbalanceDest", MONEY),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("is_flagged_fraud", T.BooleanType()),
        T.StructField("risk_score", T.IntegerType()),
        T.StructField("priority", T.StringType()),
    ]
)

CASE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("update_seq", T.LongType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("analyst_id", T.StringType()),
        T.StructField("investigation_status", T.StringType()),
        T.StructField("analyst_notes", T.StringType()),
        T.StructField("recommendation", T.StringType()),
    ]
)

INSIGHT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("route", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("kpi_payload", T.StringType()),
    ]
)

TYPE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("business_category", T.StringType()),
    ]
)
