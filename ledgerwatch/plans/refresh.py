"""Full warehouse refresh and versioned case-edit merges.

A refresh writes a new version of every table from the feed and then makes all of them current
at once, so running it twice, or again after a stop part-way, leaves the same current tables as
one run, and a refresh that fails changes nothing. The summaries are computed from the fact table as
written, so the features are derived once per refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwatch.plans import quality, views, warehouse
from ledgerwatch.sources.tables import TableSet


def refresh_warehouse(t, folder: str) -> DataFrame:
    """Write quarantine, fact, dimension, the four derived tables and the cases with all analyst
    edits as one new set under ``folder``, and return the load counts. Fails if the fact is empty."""
    tables = TableSet(t.spark, folder)
    fact = tables.write("fact_transactions", t.fact)
    if fact.isEmpty():
        raise RuntimeError("the fact table is empty: nothing in the feed could be loaded")
    tables.write("quarantine", warehouse.quarantined_rows(t.feed))
    derived = {
        "dim_transaction_type": t.dim,
        "customer_summary": warehouse.customer_summary(fact),
        "fraud_investigation": warehouse.fraud_investigation(fact),
        "daily_fraud_summary": warehouse.daily_fraud_summary(fact),
        "hourly_fraud_summary": warehouse.hourly_fraud_summary(fact),
    }
    written = {name: tables.write(name, df) for name, df in derived.items()}
    _merge(tables, written["fraud_investigation"], t.updates)
    tables.publish()
    return quality.load_counts({"fact_transactions": fact, **written})


def register_warehouse_views(tables: dict[str, DataFrame], current_cases: DataFrame) -> None:
    """Register the tables and the seven views as temporary views. The priority view is over
    ``current_cases``, the cases with all analyst edits applied."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    fact, cust = tables["fact_transactions"], tables["customer_summary"]
    views.vw_high_risk_transactions(fact).createOrReplaceTempView("vw_high_risk_transactions")
    views.vw_high_risk_customers(cust).createOrReplaceTempView("vw_high_risk_customers")
    views.vw_daily_fraud(tables["daily_fraud_summary"]).createOrReplaceTempView("vw_daily_fraud")
    views.vw_hourly_fraud(tables["hourly_fraud_summary"]).createOrReplaceTempView("vw_hourly_fraud")
    views.vw_cashout_fraud(fact).createOrReplaceTempView("vw_cashout_fraud")
    views.vw_transfer_fraud(fact).createOrReplaceTempView("vw_transfer_fraud")
    views.vw_priority_cases(current_cases, cust).createOrReplaceTempView("vw_priority_cases")


def _merge(tables: TableSet, cases: DataFrame, updates: DataFrame) -> DataFrame:
    tables.write("unmatched_updates", warehouse.unmatched_case_updates(cases, updates))
    return tables.write("current_cases", warehouse.merge_case_updates(cases, updates))


def write_merged_cases(cases: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Make the cases with all edits applied the current ``current_cases`` of the set under
    ``folder`` (earlier versions are kept), beside the edits that match no case, and return them."""
    tables = TableSet(cases.sparkSession, folder)
    merged = _merge(tables, cases, updates)
    tables.publish()
    return merged
