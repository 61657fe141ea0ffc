"""Streams over tables stored as folders, narration runs, payload checks and risk histories."""

from __future__ import annotations

import os
import shutil
import tempfile
from decimal import Decimal

import pytest

from ledgerwatch import jobs
from ledgerwatch.functions.payloads import check_payload
from ledgerwatch.operators.narrate import narrate
from tests.conftest import rows_of

STREAMS = [("stream_fact_ingest", "fact_transactions"), ("stream_daily_fraud_summary", "daily_fraud_summary"),
           ("stream_case_updates", "case_update_merge")]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    """The small tables with the feed and the edits as folders of parts, one of them years old."""
    source, target = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("txn_feed", "case_updates"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
        parts = sorted(f for f in os.listdir(f"{target}/{name}.parquet") if f.startswith("part-"))
        os.utime(f"{target}/{name}.parquet/{parts[0]}", (1.5e9, 1.5e9))
    shutil.copy(f"{source}/type_dim.parquet", target)
    return target


@pytest.mark.parametrize("stream,batch", STREAMS)
def test_streams_equal_their_batch_tables(spark, folder_tables, data_root, stream, batch):
    for tables in (folder_tables, os.path.join(data_root, "sf0.001")):
        got, expected = getattr(jobs, stream)(spark, tables), getattr(jobs, batch)(spark, tables)
        assert rows_of(got.select(*expected.columns).collect()) == rows_of(expected.collect())


@pytest.mark.parametrize("text,rejection", [
    (None, "missing"), ("", "invalid_json"), ('{"a": 1} more', "invalid_json"), ('{"a": NaN}', "invalid_json"), ("[1]", "not_an_object"),
    ("{ }", "empty_object"), ("[" * 100_000, "invalid_json")])
def test_rejected_payloads(text, rejection):
    assert check_payload(text) == (rejection, None)


def test_payloads_keep_their_content():
    text = '{"n":0.12345678901234567890,"big":1e400,"s":"a, {b}: \\ud800","list":[1,{"x":[]}],"n":{}}'
    assert check_payload(text) == (None, """{
  "n": 0.12345678901234567890,
  "big": 1e400,
  "s": "a, {b}: \\ud800",
  "list": [
    1,
    {
      "x": []
    }
  ],
  "n": {}
}""")


def test_a_timed_out_call_is_ended(spark):
    marks = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def slow(prompt, temperature, max_tokens):
        import time

        time.sleep(1.5)
        open(os.path.join(marks, "finished"), "w").close()
        return "late"

    prompts = spark.createDataFrame([(1, "x")], "request_id long, prompt string")
    assert narrate(prompts, slow, tempfile.mkdtemp(prefix="run-", dir="/tmp"), timeout_s=0.3).first().error == "timeout"
    narrate(prompts, lambda *a, **k: __import__("time").sleep(2) or "done", tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert not os.listdir(marks)


def test_each_narration_run_asks_its_own_function(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for route in (jobs.executive_narratives, jobs.customer_narratives):
        for reply in ("first", "second"):
            got = route(spark, tables, complete=lambda *a, reply=reply, **k: reply)
            assert {r.narrative for r in got.collect()} <= {reply}


def test_risk_history_counts_only_the_past(spark):
    # Made-up transactions: sender, day, fraud, drained.
    rows = [("a", 2, True, True), ("a", 1, False, False), ("a", 2, False, False), ("a ", 1, True, False), ("a", 5, False, True)]
    fact = spark.createDataFrame(rows, "sender_account string, day int, is_fraud boolean, account_drained boolean")
    from ledgerwatch.plans.customers import customer_risk_history

    assert sorted(map(tuple, customer_risk_history(fact).collect())) == [
        ("a", 1, 1, 0, 0, Decimal("0.00")), ("a", 2, 3, 1, 1, Decimal("33.33")), ("a", 5, 4, 1, 2, Decimal("25.00")),
        ("a ", 1, 1, 1, 0, Decimal("100.00"))]


def test_type_trend_and_pattern_profiles_add_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    by_day = {}
    for r in jobs.daily_type_fraud_trend(spark, tables).collect():
        day = by_day.setdefault(r.day, [0, 0, 0])
        by_day[r.day] = [day[0] + r.total_transactions, day[1] + r.fraud_transactions, day[2] + r.fraud_amount]
    daily = jobs.daily_fraud_summary(spark, tables).collect()
    assert by_day == {r.day: [r.total_transactions, r.fraud_transactions, r.fraud_amount] for r in daily}
    patterns = jobs.fraud_pattern_profiles(spark, tables).collect()
    assert sum(r.total_transactions for r in patterns) == sum(r.total_transactions for r in daily)
    mean = sum(r.mean_amount * r.total_transactions for r in patterns) / sum(r.total_transactions for r in patterns)
    assert mean == pytest.approx(float(jobs.Tables(spark, tables).fact.selectExpr("avg(amount)").first()[0]))
    clusters = jobs.fraud_pattern_clusters(spark, tables)
    assert clusters.count() == jobs.customer_summary(spark, tables).count()
