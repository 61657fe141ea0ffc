"""Every standing report over the stored warehouse, published as one set of tables.

A run keeps to one manifest of the warehouse, so that all reports tell of the same data. Its
ledger notes each report as soon as it is written. A run that stopped is taken up where it ended
by the next one without a refresh: reports in the ledger are not worked out again. Readers see the new
reports only when all of them are there.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import jobs
from ledgerwatch.sources.tables import TableSet

REPORTS = {report.__name__: report for report in (
    jobs.fraud_exposure_overview, jobs.fraud_severity, jobs.daily_fraud_trend, jobs.hourly_fraud_trend, jobs.daily_fraud_growth,
    jobs.cumulative_fraud, jobs.fraud_share_by_type, jobs.volume_by_type,
    jobs.top_risk_customers, jobs.repeat_fraud_customers, jobs.customer_lifetime_value, jobs.customer_spend_percentile,
    jobs.multi_drain_customers, jobs.fraud_loss_ranking, jobs.fraud_by_volume_tier,
    jobs.risk_score_distribution, jobs.priority_distribution, jobs.average_risk_by_type, jobs.high_risk_unflagged,
    jobs.drained_typology, jobs.legacy_flag_miss_rate, jobs.risk_percentiles,
    jobs.active_case_queue, jobs.high_value_cases, jobs.mule_accounts, jobs.large_cashout_cases, jobs.top_fraud_receivers,
    jobs.analyst_workload,
    jobs.largest_transactions, jobs.size_distribution, jobs.fraud_moving_average, jobs.peak_fraud_hours, jobs.dashboard_summary,
    jobs.priority_case_feed,
    jobs.fraud_drivers_for_day, jobs.top_critical_cases, jobs.most_urgent_customer, jobs.riskiest_pending_transaction,
    jobs.period_summary,
)}

_LEDGER = "report_name string, options string, path string, row_count long"

#: Reports worked out at a time: most are too small to keep a cluster busy.
TOGETHER = 4


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_LEDGER).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException:  # no report has been written in this run
        return spark.createDataFrame([], _LEDGER)


def publish(spark: SparkSession, tables_dir: str, output_dir: str | None, options: dict[str, dict], refresh: bool) -> DataFrame:
    """Store all reports and return ``report_name`` and ``row_count`` of each. Without ``refresh``, the
    warehouse is taken as it is stored. ``options`` holds keyword arguments by report name."""
    if unknown := options.keys() - REPORTS.keys():
        raise ValueError(f"no such reports: {sorted(unknown)}")
    if refresh:
        jobs.warehouse_refresh(spark, tables_dir, output_dir)
    tables = jobs.StoredTables(spark, tables_dir, output_dir)
    folder = jobs.output_folder(spark, tables_dir, "reports", output_dir)
    reports, ledger = TableSet(spark, folder), f"{folder}/runs/{tables.manifest}"
    wanted = {name: json.dumps(options.get(name, {}), sort_keys=True, default=str) for name in REPORTS}
    done = {r.report_name: r.path for r in _ledger(spark, ledger).collect() if wanted.get(r.report_name) == r.options}

    def write(name: str) -> None:
        rows = reports.write(name, REPORTS[name](spark, tables, **options.get(name, {}))).count()
        entry = (name, wanted[name], reports.written[name], rows)
        spark.createDataFrame([entry], _LEDGER).coalesce(1).write.parquet(f"{ledger}/{entry[2]}")

    with ThreadPoolExecutor(TOGETHER) as pool:
        for result in [pool.submit(write, name) for name in REPORTS if name not in done]:
            result.result()
    reports.written |= done
    current = spark.createDataFrame(sorted(reports.written.items()), "report_name string, path string")
    reports.publish()
    return _ledger(spark, ledger).join(current, ["report_name", "path"]).select("report_name", "row_count")
