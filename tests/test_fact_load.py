"""The fact table loaded from CSV: good records load, others are set aside, and a failure changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from ledgerwatch import jobs
from ledgerwatch.plans.fact_load import load_fact_table
from ledgerwatch.sources import tables as io
from tests.conftest import same_rows


def test_records_load_or_are_set_aside(spark, data_root, tmp_path):
    t = jobs.Tables(spark, os.path.join(data_root, "odd"))
    source = io.write_csv(t.eng.limit(1500), str(tmp_path / "csv"))
    # Records made up for the test: too short, and with a word for a number.
    with open(os.path.join(source, "zz-more.csv"), "w") as f:
        f.write("header\nTXN1,2\n" + ",".join(["TXN00000009", "one", *["1"] * 19]) + "\n")
    folder = str(tmp_path / "warehouse")
    fact = load_fact_table(spark, source, folder)
    assert same_rows(load_fact_table(spark, source, folder).collect(), fact.collect())
    ids = {r.transaction_id for r in fact.collect()}
    assert same_rows(fact.collect(), t.fact.join(fact.select("transaction_id"), "transaction_id", "left_semi").select(*fact.columns).collect())
    current = io.TableSet(spark, folder).manifests()
    tables = current[max(current)]
    rejected = spark.read.parquet(tables["rejected_records"]).collect()
    report = spark.read.parquet(tables["load_report"]).first()
    assert (report.loaded, report.rejected) == (len(ids), len(rejected)) and report.loaded + report.rejected == 1502
    assert {"2 fields instead of 21", "no value of its type: Hour, Account_Drained"} <= {r.reason for r in rejected}

    os.mkdir(tmp_path / "bad")
    (tmp_path / "bad" / "t.csv").write_text("header\nx,y\n")
    with pytest.raises(RuntimeError):
        load_fact_table(spark, str(tmp_path / "bad"), folder)
    with pytest.raises(AnalysisException):
        load_fact_table(spark, str(tmp_path / "none"), folder)
    assert io.TableSet(spark, folder).manifests() == current
