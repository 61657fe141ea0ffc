"""Physical-plan checks: Python stays out of the hot path and scans are pruned."""

from __future__ import annotations

import os

import pytest

from ledgerwatch import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

LAZY_JOBS = [
    "fraud_exposure_overview", "customer_summary_plan", "mule_accounts", "risk_percentiles", "dashboard_summary",
    "active_case_queue", "customer_spend_percentile", "numeric_summary", "value_counts", "high_risk_unflagged",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in LAZY_JOBS if n != "customer_summary_plan"])
def test_no_python_in_report_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    checks = _formatted(jobs.amount_checks(spark, tables_dir))
    assert "ReadSchema: struct<amount:decimal(15,2)>" in checks
    receivers = _formatted(jobs.top_fraud_receivers(spark, tables_dir))
    assert "EqualTo(isFraud,1)" in receivers and "IsNotNull(nameDest)" in receivers
    read_schema = [ln for ln in receivers.splitlines() if "ReadSchema" in ln][0]
    assert "line_no" not in read_schema


def test_risk_percentiles_never_sort_the_fact_table(spark, data_root):
    plan = _plan(jobs.risk_percentiles(spark, os.path.join(data_root, "sf0.001")))
    # The only sort-based window runs over the aggregated score histogram.
    assert "HashAggregate" in plan and "ntile(" not in plan.lower()
