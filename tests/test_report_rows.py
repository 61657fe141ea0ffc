"""Reports over a few made-up transactions, with the expected rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from ledgerwatch import schemas
from ledgerwatch.plans import executive, investigation, questions, risk, views, warehouse

#: Made-up: id, day, hour, type, amount, sender, receiver, drained, fraud, flagged, score, priority.
#: Day 2 has no fraud, day 3 is missing; amounts, scores and totals tie on purpose.
ROWS = [
    ("T01", 1, 0, "TRANSFER", 600000, "A", "M", True, True, False, 70, "High"),
    ("T02", 1, 0, "CASH_OUT", 441000, "A", "M", True, True, True, 85, "Critical"),
    ("T03", 1, 1, "PAYMENT", 100, "B", "S", False, False, False, 0, "Low"),
    ("T04", 2, 5, "CASH_OUT", 100000, "B", "M", False, False, False, 60, "High"),
    ("T05", 2, 5, "PAYMENT", 100, "C", "S", False, False, False, 0, "Low"),
    ("T06", 4, 23, "TRANSFER", 441000, "C", "M", True, True, False, 80, "Critical"),
    ("T07", 4, 23, "CASH_OUT", 600000, "D", "N", False, True, False, 45, "Medium"),
    ("T08", 4, 1, "PAYMENT", 50, "A", "S", False, False, False, 0, "Low"),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(i, 1, hour, day, kind, D(amount), "Routine", sender, receiver, D(0), D(0), D(0), drained, D(0), D(0),
             fraud, flagged, score, priority)
            for i, day, hour, kind, amount, sender, receiver, drained, fraud, flagged, score, priority in ROWS]
    return spark.createDataFrame(rows, schemas.FACT_SCHEMA)


@pytest.fixture(scope="module")
def tables(fact):
    return {"fact": fact, "cust": warehouse.customer_summary(fact), "cases": warehouse.fraud_investigation(fact),
            "daily": warehouse.daily_fraud_summary(fact), "hourly": warehouse.hourly_fraud_summary(fact)}


def test_questions_about_days(tables):
    drivers = [tuple(r) for r in questions.fraud_drivers_for_day(tables["fact"], day=4).collect()]
    assert drivers == [("CASH_OUT", "Routine", 1, D(600000)), ("TRANSFER", "Routine", 1, D(441000))]
    assert questions.fraud_drivers_for_day(tables["fact"], day=2).isEmpty()
    assert tuple(questions.period_summary(tables["daily"], 2, 4).first())[:4] == (5, 2, D(1041000), D(600000))


def test_reports_on_an_empty_fact_table(fact):
    none = fact.limit(0)
    assert tuple(risk.drained_typology(none).first()) == (0, None, None)
    assert tuple(executive.fraud_exposure_overview(warehouse.daily_fraud_summary(none)).first()) == (None,) * 4
    assert executive.fraud_share_by_type(none).isEmpty() and investigation.mule_accounts(none).isEmpty()


def test_a_sender_with_most_cases_is_split_over_tasks(spark, tmp_path):
    """With both tables stored, adaptive execution splits the join for the hot sender."""
    cases = spark.range(60_000).selectExpr(
        "concat('T', id) AS transaction_id", "IF(id % 10 < 9, 'hot', concat('C', id)) AS customer_id",
        "CAST(id AS decimal(15,2)) AS amount", "'High' AS priority", "'Pending Review' AS investigation_status")
    cust = cases.selectExpr("customer_id", "CAST(1 AS decimal(5,2)) AS fraud_percentage", "1L AS account_drained_count").distinct()
    for name, df in (("cases", cases), ("cust", cust)):
        df.repartition(8).write.parquet(str(tmp_path / name))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    before = {key: spark.conf.get(key, None) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        joined = views.vw_priority_cases(spark.read.parquet(str(tmp_path / "cases")), spark.read.parquet(str(tmp_path / "cust")))
        assert len({r.transaction_id for r in joined.collect()}) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
