"""Streaming jobs survive restarts; narration classifies failures and never calls twice."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq

from ledgerwatch import jobs
from ledgerwatch.plans import warehouse
from ledgerwatch.streaming.case_updates import current_cases, stream_case_edits
from ledgerwatch.streaming.daily_summary import maintain_daily_summary
from ledgerwatch.streaming.fact_ingest import ingest_fact
from tests.conftest import rows_of, same_rows


def _land_in_chunks(src: str, landing: str, parts: int, reverse: bool = False) -> list[str]:
    """Split one parquet table into several files in a landing folder."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    order = list(range(parts))[::-1] if reverse else range(parts)
    for i in order:
        chunk = table.slice(i * step, step)
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def test_fact_ingest_and_daily_summary_survive_restart(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _land_in_chunks(os.path.join(tables_dir, "txn_feed.parquet"), landing, 4, reverse=True)
    for path, chunk in chunks[:2]:
        pq.write_table(chunk, path)
    ingest_fact(spark, landing, f"{out}/fact")
    maintain_daily_summary(spark, landing, f"{out}/daily")
    for path, chunk in chunks[2:]:
        pq.write_table(chunk, path)
    fact = ingest_fact(spark, landing, f"{out}/fact")            # restart on the same checkpoint
    daily = maintain_daily_summary(spark, landing, f"{out}/daily")
    fact_again = ingest_fact(spark, landing, f"{out}/fact")      # nothing new: nothing repeated
    t = jobs.Tables(spark, tables_dir)
    assert same_rows(fact.collect(), t.fact.collect())
    assert same_rows(fact_again.collect(), t.fact.collect())
    assert same_rows(daily.collect(), t.daily.collect())


def test_case_updates_stream_matches_batch_merge(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = jobs.Tables(spark, tables_dir)
    base = t.cases.checkpoint(eager=True)
    chunks = _land_in_chunks(os.path.join(tables_dir, "case_updates.parquet"), landing, 3, reverse=True)
    for path, chunk in chunks[:1]:
        pq.write_table(chunk, path)
    stream_case_edits(spark, landing, base, out)
    # The stored table holds the first edits already.
    first = warehouse.merge_case_updates(t.cases, spark.read.schema(t.updates.schema).parquet(landing))
    assert same_rows(current_cases(spark, out, base.schema).collect(), first.collect())
    for path, chunk in chunks[1:]:
        pq.write_table(chunk, path)
    current = stream_case_edits(spark, landing, base, out)
    expected = warehouse.merge_case_updates(t.cases, t.updates)
    assert same_rows(current.collect(), expected.collect())


def test_case_merge_rules(spark):
    cases = spark.createDataFrame(
        [("T1", "Pending Review", None, None), ("T2", "Pending Review", None, None)],
        "transaction_id string, investigation_status string, analyst_notes string, recommendation string")
    upd = spark.createDataFrame(
        [
            (3, "T1", 2, "2026-01-03 00:00:00", "closed", None, None),
            (1, "T1", 1, "2026-01-01 00:00:00", "reviewing", "first note", "Monitor"),
            (3, "T1", 2, "2026-01-03 00:00:00", "closed", None, None),        # redelivered copy
            (4, "t2", 1, "2026-01-01 00:00:00", "Flagged", None, None),       # wrong case: ignored
            (5, "T2", 1, "2026-01-02 00:00:00", None, "  spaced\nnote ", None),
        ],
        "update_id long, transaction_id string, update_seq long, updated_at string, investigation_status string, "
        "analyst_notes string, recommendation string")
    merged = {r.transaction_id: r for r in warehouse.merge_case_updates(cases, upd).collect()}
    assert (merged["T1"].investigation_status, merged["T1"].analyst_notes, merged["T1"].recommendation) == (
        "closed", "first note", "Monitor")
    assert (merged["T2"].investigation_status, merged["T2"].analyst_notes) == ("Pending Review", "  spaced\nnote ")
    assert [r.update_id for r in warehouse.unmatched_case_updates(cases, upd).collect()] == [4]


def make_stub(calls_dir: str):
    """Made-up completion behaviour keyed on the prompt, for exercising every outcome;
    every call leaves a marker file in ``calls_dir``."""

    def complete(prompt, temperature=0.2, max_tokens=1000):
        import os as _os
        import time as _time

        with open(_os.path.join(calls_dir, f"{prompt}-{_time.time_ns()}"), "w") as f:
            f.write("called")
        if "slow" in prompt:
            _time.sleep(3)
            return "late reply"
        if "boom" in prompt:
            raise ConnectionError("service unavailable")
        if "empty" in prompt:
            return "   "
        return "Summary: fine"

    return complete


def test_narrate_classifies_failures_and_persists(spark):
    from ledgerwatch.operators.narrate import narrate

    calls = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stub = make_stub(calls)
    prompts = spark.createDataFrame([(1, "ok"), (2, "slow"), (3, "boom"), (4, "empty")], "request_id long, prompt string")
    cache = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.request_id: (r.narrative, r.error) for r in narrate(prompts, stub, cache_dir=cache, timeout_s=1.0).collect()}
    assert first == {1: ("Summary: fine", None), 2: (None, "timeout"), 3: (None, "request_failed"),
                     4: (None, "malformed_reply")}
    before = len(os.listdir(calls))
    assert before == 4
    again = {r.request_id: (r.narrative, r.error) for r in narrate(prompts, stub, cache_dir=cache, timeout_s=1.0).collect()}
    assert again == first
    assert len(os.listdir(calls)) == before


def test_dashboard_payloads_are_validated(spark):
    from ledgerwatch.plans import narratives as N

    # Made-up requests: valid, empty, cut off, a list, missing, non-ASCII.
    req = spark.createDataFrame(
        [(1, "/api/dashboard-insights", '{"week": 3, "open_cases": 17}'),
         (2, "/api/dashboard-insights", "{}"),
         (3, "/api/dashboard-insights", '{"current_day": 1'),
         (4, "/api/dashboard-insights", "[1, 2]"),
         (5, "/api/dashboard-insights", None),
         (6, "/api/dashboard-insights", '{"région": "Zürich", "n": 1.5}'),
         (7, "/api/investigate", '{"a": 1}')],
        "request_id long, route string, kpi_payload string")
    ok = {r.request_id: r.kpi_json for r in N.dashboard_context(req).collect()}
    assert sorted(ok) == [1, 6]
    import json

    assert json.loads(ok[6]) == {"région": "Zürich", "n": 1.5} and "\n  " in ok[6]
    rejected = {r.request_id: r.rejection for r in N.rejected_payloads(req).collect()}
    assert rejected == {2: "empty_object", 3: "invalid_json", 4: "not_an_object", 5: "missing"}


def test_narrative_jobs_run_on_the_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    t = jobs.Tables(spark, tables_dir)
    out = jobs.transaction_narratives(spark, tables_dir)
    requests = t.requests.filter("route = '/api/investigate'").join(t.fact.select("transaction_id"), "transaction_id")
    assert out.count() == requests.count()
    assert out.filter("error IS NOT NULL OR narrative IS NULL").count() == 0
    assert rows_of(out.select("request_id").collect()) == rows_of(requests.select("request_id").collect())
