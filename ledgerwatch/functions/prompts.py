"""Prompt text for the narrative jobs, built as Spark column expressions.

The wording is this library's own. Each prompt carries the row's values and asks for a
fixed set of section headings, so replies can be filed and compared across requests.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSACTION_HEADINGS = ("Summary", "Risk Analysis", "Business Impact", "Recommendation", "Next Action")
EXECUTIVE_HEADINGS = ("Executive Summary", "Key Observations", "Financial Exposure", "Recommended Actions")
CUSTOMER_HEADINGS = ("Behavior Summary", "Risk Assessment", "Suspicious Patterns", "Recommendation")
DASHBOARD_HEADINGS = ("Emerging Patterns", "Top Risks", "Business Recommendations")


def _headings(headings) -> str:
    return "\n".join(f"{i}. {h}" for i, h in enumerate(headings, start=1))


def _text(c) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("unknown"))


def _flag(c) -> Column:
    return F.when(F.col(c), F.lit("1")).otherwise(F.lit("0"))


def transaction_prompt() -> Column:
    template = (
        "Act as a payment-fraud investigator. Assess the transaction below for an analyst.\n\n"
        "Transaction: %s\nType: %s\nAmount: %s\nRisk score (0-100): %s\nPriority: %s\n"
        "Sender account emptied (1 = yes): %s\nSender's lifetime fraud rate: %s%%\n\n"
        "Reply in plain prose under these headings:\n" + _headings(TRANSACTION_HEADINGS)
    )
    return F.format_string(
        template, _text("transaction_id"), _text("type"), _text("amount"), _text("risk_score"), _text("priority"),
        _flag("account_drained"),
        F.coalesce(F.col("sender_fraud_percentage"), F.lit(0).cast("decimal(5,2)")).cast("string"),
    )


def executive_prompt() -> Column:
    template = (
        "Brief the leadership team on fraud for day %s of the month.\n\n"
        "Transactions: %s\nLabelled fraud: %s\nFraud share of transactions: %s%%\n"
        "Fraud amount: %s\nLargest single fraud: %s\n\n"
        "Reply in plain prose under these headings:\n" + _headings(EXECUTIVE_HEADINGS)
    )
    return F.format_string(
        template, _text("day"), _text("total_transactions"), _text("fraud_transactions"), _text("fraud_percentage"),
        _text("fraud_amount"), _text("highest_fraud_amount"),
    )


def customer_prompt() -> Column:
    template = (
        "Profile the sending customer below for a risk review.\n\n"
        "Customer: %s\nTransactions: %s\nLabelled fraud: %s\nFraud share: %s%%\nAverage amount: %s\n"
        "Times the account was emptied: %s\nFlagged high risk (1 = yes): %s\n\n"
        "Reply in plain prose under these headings:\n" + _headings(CUSTOMER_HEADINGS)
    )
    return F.format_string(
        template, _text("customer_id"), _text("total_transactions"), _text("fraud_transactions"),
        _text("fraud_percentage"), _text("average_amount"), _text("account_drained_count"),
        _flag("high_risk_customer_flag"),
    )


def dashboard_prompt() -> Column:
    template = (
        "Read the fraud dashboard figures below (JSON) and point out what matters.\n\n%s\n\n"
        "Reply in plain prose under these headings:\n" + _headings(DASHBOARD_HEADINGS)
    )
    return F.format_string(template, F.col("kpi_json"))
