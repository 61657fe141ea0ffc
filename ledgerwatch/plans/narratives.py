"""Narrative jobs: gather each request's context, render a prompt, narrate it.

Requests arrive in ``insight_requests``; each route names its key column. Lookups are
joins against the warehouse (exact key match; an unknown key gives no row and is
reported separately), the prompt is a JVM-side string expression, and only the
completion call crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import prompts as P
from ledgerwatch.functions.payloads import check_payload
from ledgerwatch.operators import ship_by_value

ship_by_value(__name__)

INVESTIGATE = "/api/investigate"
EXECUTIVE = "/api/executive-summary"
CUSTOMER = "/api/customer-summary"
DASHBOARD = "/api/dashboard-insights"


def _route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(F.col("route") == route)


def transaction_context(requests: DataFrame, fact: DataFrame, cust: DataFrame) -> DataFrame:
    """Investigation requests joined to their transaction and the sender's fraud rate."""
    req = _route(requests, INVESTIGATE).select("request_id", "transaction_id")
    txn = fact.select("transaction_id", "amount", "risk_score", "priority", "type", "account_drained",
                      "sender_account")
    sender = cust.select(F.col("customer_id").alias("sender_account"),
                         F.col("fraud_percentage").alias("sender_fraud_percentage"))
    ctx = req.join(txn, "transaction_id", "inner").join(sender, "sender_account", "left")
    return ctx.select("request_id", "transaction_id", "amount", "risk_score", "priority", "type",
                      "account_drained", "sender_fraud_percentage")


def unmatched_transaction_requests(requests: DataFrame, fact: DataFrame) -> DataFrame:
    req = _route(requests, INVESTIGATE)
    return req.join(fact.select("transaction_id"), "transaction_id", "left_anti")


def executive_context(requests: DataFrame, daily: DataFrame) -> DataFrame:
    req = _route(requests, EXECUTIVE).select("request_id", "day")
    d = daily.select("day", "total_transactions", "fraud_transactions", "fraud_percentage", "fraud_amount",
                     "highest_fraud_amount")
    return req.join(d, "day", "inner").select("request_id", "day", "total_transactions", "fraud_transactions",
                                              "fraud_percentage", "fraud_amount", "highest_fraud_amount")


def customer_context(requests: DataFrame, cust: DataFrame) -> DataFrame:
    req = _route(requests, CUSTOMER).select("request_id", "customer_id")
    c = cust.select("customer_id", "total_transactions", "fraud_transactions", "fraud_percentage", "average_amount",
                    "account_drained_count", "high_risk_customer_flag")
    return req.join(c, "customer_id", "inner").select(
        "request_id", "customer_id", "total_transactions", "fraud_transactions", "fraud_percentage",
        "average_amount", "account_drained_count", "high_risk_customer_flag")


@F.pandas_udf("rejection string, kpi_json string")
def _checked(payloads):
    import pandas as pd

    return pd.DataFrame([check_payload(p) for p in payloads], columns=["rejection", "kpi_json"], dtype=object)


def _payload_checks(requests: DataFrame) -> DataFrame:
    return (_route(requests, DASHBOARD).select("request_id", "kpi_payload", _checked("kpi_payload").alias("_c"))
            .select("request_id", "kpi_payload", "_c.rejection", "_c.kpi_json"))


def rejected_payloads(requests: DataFrame) -> DataFrame:
    """Dashboard requests whose payload is not a non-empty JSON object, with the reason."""
    return _payload_checks(requests).filter(F.col("rejection").isNotNull()).drop("kpi_json")


def dashboard_context(requests: DataFrame) -> DataFrame:
    ok = _payload_checks(requests).filter(F.col("rejection").isNull())
    return ok.select("request_id", "kpi_json")


def with_prompt(ctx: DataFrame, prompt) -> DataFrame:
    return ctx.withColumn("prompt", prompt)


def transaction_prompts(ctx: DataFrame) -> DataFrame:
    return with_prompt(ctx, P.transaction_prompt())


def executive_prompts(ctx: DataFrame) -> DataFrame:
    return with_prompt(ctx, P.executive_prompt())


def customer_prompts(ctx: DataFrame) -> DataFrame:
    return with_prompt(ctx, P.customer_prompt())


def dashboard_prompts(ctx: DataFrame) -> DataFrame:
    return with_prompt(ctx, P.dashboard_prompt())
