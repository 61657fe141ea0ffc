"""Case history and dossiers with groups cut into many chunks, and reports published as one set."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest

from ledgerwatch import jobs, schemas
from ledgerwatch.plans import publishing
from ledgerwatch.plans.case_history import case_history
from ledgerwatch.plans.dossiers import case_dossiers
from ledgerwatch.plans.warehouse import merge_case_updates
from tests.conftest import rows_of, same_rows


def made_up_edits(cases):
    """Edits of which one case has a third, delivered twice and out of order, some with equal numbers."""
    rng = random.Random(6)
    start = datetime(2026, 1, 1)
    edits = [(i, cases[0] if i % 3 == 0 else rng.choice([*cases, "TXN-none"]), rng.randint(1, 60), start + timedelta(hours=rng.randint(0, 50)),
              "A1", *[rng.choice([None, None, f"{field}{i}", ""]) for field in ("s", "n", "r")]) for i in range(600)]
    repeated = edits + edits[:50]
    rng.shuffle(repeated)
    return edits, repeated


@pytest.mark.parametrize("chunks", [1, 9])
def test_history_carries_values_over_chunks(spark, data_root, chunks):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    ids = [r[0] for r in t.cases.select("transaction_id").orderBy("transaction_id").limit(8).collect()]
    cases = t.cases.filter(t.cases.transaction_id.isin(ids))
    edits, repeated = made_up_edits(ids[:-1])
    updates = spark.createDataFrame(repeated, schemas.CASE_UPDATES_SCHEMA)
    expected = []
    for case in ids:
        state, mine = ["Pending Review", None, None], sorted((e for e in edits if e[1] == case), key=lambda e: (e[2], e[3], e[0]))
        expected.append((case, 0, None, None, None, *state, not mine))
        for version, e in enumerate(mine, 1):
            state = [new if new is not None else old for new, old in zip(e[5:], state)]
            expected.append((case, version, e[0], e[3], e[4], *state, version == len(mine)))
    history = case_history(cases, updates, chunks)
    assert same_rows(history.collect(), expected)
    fields = ("transaction_id", "investigation_status", "analyst_notes", "recommendation")
    assert same_rows(history.filter("is_current").select(*fields).collect(), merge_case_updates(cases, updates).select(*fields).collect())


def test_dossiers_do_not_depend_on_chunks(spark, data_root):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    busy = t.fact.groupBy("sender_account").count().orderBy("count", ascending=False).first()[0]
    # One sender makes half of all transactions.
    fact = t.fact.selectExpr(f"* except (sender_account)", f"IF(CAST(right(transaction_id, 1) AS INT) < 5, '{busy}', sender_account) AS sender_account")
    cases = jobs.warehouse.fraud_investigation(fact)
    one, many = (rows_of(case_dossiers(fact, cases, k=4, chunks=n).collect()) for n in (1, 12))
    assert one == many and max(len(row[11]) for row in many) == 4


def test_reports_are_published_as_one_set(spark, data_root, tmp_path, monkeypatch):
    tables_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    broken = dict(publishing.REPORTS)

    def fail(*_, **__):
        raise RuntimeError("made to fail")

    monkeypatch.setitem(publishing.REPORTS, "period_summary", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        jobs.publish_reports(spark, tables_dir, out)
    folder = jobs.output_folder(spark, tables_dir, "reports", out)
    assert jobs.io.TableSet(spark, folder).manifests() == {}
    # Taken up again, the run works out only what is missing.
    asked = []
    for name, report in broken.items():
        monkeypatch.setitem(publishing.REPORTS, name, lambda *a, name=name, report=report, **o: (asked.append(name), report(*a, **o))[1])
    counts = {r.report_name: r.row_count for r in jobs.publish_reports(spark, tables_dir, out, refresh=False).collect()}
    assert asked == ["period_summary"] and len(counts) == 39
    (paths,) = jobs.io.TableSet(spark, folder).manifests().values()
    for name in ("period_summary", "active_case_queue", "peak_fraud_hours", "customer_spend_percentile"):
        stored, direct = spark.read.parquet(paths[name]).collect(), broken[name](spark, tables_dir).collect()
        assert same_rows(stored, direct) and len(stored) == counts[name]
    days = jobs.publish_reports(spark, tables_dir, out, {"period_summary": {"first_day": 3, "last_day": 3}}, refresh=False)
    assert days.count() == 39 and asked == ["period_summary"] * 2
