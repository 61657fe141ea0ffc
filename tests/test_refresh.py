"""Warehouse refresh and written files: versions, stored reports, empty loads, exact text."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest

from ledgerwatch import jobs, schemas
from ledgerwatch.plans.refresh import write_merged_cases
from ledgerwatch.sources import tables as io
from tests.conftest import same_rows


def test_refresh_twice_leaves_the_same_tables(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.warehouse_refresh(spark, tables_dir, output_dir=out).collect()
    once = jobs.StoredTables(spark, tables_dir, out)
    fact1 = once.fact.collect()
    second = jobs.warehouse_refresh(spark, tables_dir, output_dir=out).collect()
    fact2 = jobs.StoredTables(spark, tables_dir, out).fact.collect()
    assert same_rows(first, second) and same_rows(fact1, fact2)
    assert same_rows(once.fact.collect(), fact1)  # the earlier version is still there
    quarantine = once.stored("quarantine")
    assert quarantine.count() + len(fact2) == once.feed.count()
    assert same_rows(spark.table("vw_priority_cases").collect(), jobs.vw_priority_cases(spark, tables_dir).collect())


def test_new_edits_make_a_new_current_case_table(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.warehouse_refresh(spark, tables_dir, output_dir=out)
    before = jobs.StoredTables(spark, tables_dir, out)
    case = before.merged_cases.filter("investigation_status = 'Pending Review'").first()
    # A made-up edit that closes one case.
    edit = spark.createDataFrame([(10**9, case.transaction_id, 10**9, None, "A1", "Closed", None, None)], schemas.CASE_UPDATES_SCHEMA)
    write_merged_cases(before.cases, before.updates.unionByName(edit), before.folder)
    status = f"transaction_id = '{case.transaction_id}'"
    after = jobs.StoredTables(spark, tables_dir, out).merged_cases
    assert after.filter(status).first().investigation_status == "Closed"
    assert before.merged_cases.filter(status).first().investigation_status == "Pending Review"
    jobs.register_views(spark, tables_dir, out)
    assert spark.table("vw_priority_cases").filter(status).isEmpty()


def test_reports_read_the_stored_summaries(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.warehouse_refresh(spark, tables_dir, output_dir=out)
    stored = jobs.StoredTables(spark, tables_dir, out)
    overview = jobs.fraud_exposure_overview(spark, stored)
    files = overview.inputFiles()
    assert files and all("/daily_fraud_summary/" in f for f in files)
    assert same_rows(overview.collect(), jobs.fraud_exposure_overview(spark, tables_dir).collect())
    for report in (jobs.active_case_queue, jobs.top_risk_customers, jobs.peak_fraud_hours):
        assert same_rows(report(spark, stored).collect(), report(spark, tables_dir).collect())
    day = jobs.fraud_drivers_for_day(spark, stored, day=3).agg({"fraud_count": "sum"}).first()[0]
    assert (day or 0) == stored.fact.filter("day = 3 AND is_fraud").count()


def test_a_stopped_write_is_never_current(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    io.write_table(spark.range(3), path)
    failing = spark.range(5).selectExpr("IF(id = 4, raise_error('made to fail'), id) AS id")
    with pytest.raises(Exception, match="made to fail"):
        io.write_table(failing, path)
    assert io.read_table(spark, path).count() == 3


def test_refresh_fails_when_nothing_loads(spark):
    from ledgerwatch.plans.refresh import refresh_warehouse

    class Bare:
        pass

    t = Bare()
    t.spark = spark
    feed = spark.createDataFrame([(1, None, "PAYMENT", Decimal("1.00"), "C1", None, None, "M1", None, None, 0, None)],
                                 schemas.FEED_SCHEMA)
    t.feed = feed
    t.fact = jobs.warehouse.fact_transactions(jobs.features.engineer_standard(feed))
    t.dim = jobs.warehouse.dim_transaction_type(spark.createDataFrame([], schemas.TYPE_DIM_SCHEMA))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    earlier = io.TableSet(spark, folder)
    earlier.write("fact_transactions", spark.range(5))
    earlier.publish()
    with pytest.raises(RuntimeError):
        refresh_warehouse(t, folder)
    (current,) = io.TableSet(spark, folder).manifests().values()  # the failed refresh changed nothing
    assert spark.read.parquet(current["fact_transactions"]).count() == 5


def test_tables_of_a_set_change_together(spark, tmp_path):
    tables = io.TableSet(spark, str(tmp_path))
    assert tables.manifests() == {}
    for name in ("a", "b"):
        tables.write(name, spark.range(1))
    first = tables.publish()
    tables.write("a", spark.range(2))
    assert list(tables.manifests()) == [first]  # written, not yet current
    second = tables.publish()
    sizes = {m: {name: spark.read.parquet(path).count() for name, path in t.items()} for m, t in tables.manifests().items()}
    assert sizes == {first: {"a": 1, "b": 1}, second: {"a": 2, "b": 1}} and max(sizes) == second


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up rows with padded, empty, multi-line and missing text.
    rows = [(1, " C1\t", "", "two\nlines", None), (2, "C2 ", None, 'quote " inside', "x")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    io.write_csv(df, path)
    io.write_csv(df, path)
    back = io.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_missing_input_is_an_error(spark):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        io.read_input(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "txn_feed")
