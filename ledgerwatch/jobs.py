"""One function per query, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of input tables (``txn_feed``, ``case_updates``,
``insight_requests``, ``type_dim``, each ``<name>.parquet``). Everything else is derived
from them with Spark. Reports also take a :class:`StoredTables` in its place, to read a refreshed
warehouse, and pass keyword arguments (a day, a period, a threshold, ``k``) to the plan function
of the same name. Jobs that write tables put them under the warehouse folder (see
:func:`ledgerwatch.sources.tables.warehouse_dir`), in a sub-folder per input folder and
job, and return the table as written.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.plans import customers, dashboard, executive, features, investigation, profiling, quality
from ledgerwatch.plans import questions, risk, views, warehouse
from ledgerwatch.sources import tables as io


class Tables:
    """Lazy DataFrames over one tables folder: the inputs and the warehouse derived
    from them. Nothing is computed until an action runs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @cached_property
    def feed(self) -> DataFrame:
        return io.read_input(self.spark, self.tables_dir, "txn_feed")

    @cached_property
    def updates(self) -> DataFrame:
        return io.read_input(self.spark, self.tables_dir, "case_updates")

    @cached_property
    def requests(self) -> DataFrame:
        return io.read_input(self.spark, self.tables_dir, "insight_requests")

    @cached_property
    def type_dim(self) -> DataFrame:
        return io.read_input(self.spark, self.tables_dir, "type_dim")

    @cached_property
    def eng(self) -> DataFrame:
        return features.engineer_standard(self.feed)

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_transactions(self.eng)

    @cached_property
    def dim(self) -> DataFrame:
        return warehouse.dim_transaction_type(self.type_dim)

    @cached_property
    def cust(self) -> DataFrame:
        return warehouse.customer_summary(self.fact)

    @cached_property
    def cases(self) -> DataFrame:
        return warehouse.fraud_investigation(self.fact)

    @cached_property
    def merged_cases(self) -> DataFrame:
        return warehouse.merge_case_updates(self.cases, self.updates)

    @cached_property
    def daily(self) -> DataFrame:
        return warehouse.daily_fraud_summary(self.fact)

    @cached_property
    def hourly(self) -> DataFrame:
        return warehouse.hourly_fraud_summary(self.fact)

    def warehouse_tables(self) -> dict[str, DataFrame]:
        return {
            "fact_transactions": self.fact,
            "dim_transaction_type": self.dim,
            "customer_summary": self.cust,
            "fraud_investigation": self.cases,
            "daily_fraud_summary": self.daily,
            "hourly_fraud_summary": self.hourly,
        }


def output_folder(spark: SparkSession, tables_dir: str, job: str, output_dir: str | None = None) -> str:
    """Where a job writes: ``<warehouse>/<input folder key>/<job>``."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{io.warehouse_dir(spark, output_dir)}/{key}/{job}"


class StoredTables(Tables):
    """The tables as a :func:`warehouse_refresh` and later case merges wrote them: the newest set, or
    that of a given manifest, whatever is published meanwhile. Reports given this instead of a
    folder read the stored summaries and never touch the feed."""

    def __init__(self, spark: SparkSession, tables_dir: str, output_dir: str | None = None, manifest: str | None = None):
        super().__init__(spark, tables_dir)
        self.folder = output_folder(spark, tables_dir, "warehouse", output_dir)
        manifests = io.TableSet(spark, self.folder).manifests()
        if not manifests:
            raise FileNotFoundError(f"no warehouse has been stored under {self.folder}")
        self.manifest = manifest or max(manifests)
        self.versions = manifests[self.manifest]

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.versions[name])

    fact = cached_property(lambda self: self.stored("fact_transactions"))
    dim = cached_property(lambda self: self.stored("dim_transaction_type"))
    cust = cached_property(lambda self: self.stored("customer_summary"))
    cases = cached_property(lambda self: self.stored("fraud_investigation"))
    merged_cases = cached_property(lambda self: self.stored("current_cases"))
    daily = cached_property(lambda self: self.stored("daily_fraud_summary"))
    hourly = cached_property(lambda self: self.stored("hourly_fraud_summary"))


def open_tables(spark: SparkSession, tables: str | Tables) -> Tables:
    """The tables of a folder, derived from its feed, or those already opened."""
    return tables if isinstance(tables, Tables) else Tables(spark, tables)


def _cases_and_customers(spark: SparkSession, tables: str | Tables) -> tuple[DataFrame, DataFrame]:
    """Current cases and the summary of customers with a case in the priority queue. Where no
    summary is stored, only the transactions of those customers are grouped."""
    t = open_tables(spark, tables)
    if isinstance(t, StoredTables):
        return t.merged_cases, t.cust
    senders = views.queued_cases(t.merged_cases).select(F.col("customer_id").alias("sender_account"))
    return t.merged_cases, warehouse.customer_summary(t.fact.join(senders, "sender_account", "left_semi"))


# ---------------------------------------------------------------- feature runs

def feature_engineering_run(spark, tables_dir, output_dir=None) -> DataFrame:
    """Standard profile over the feed; writes the engineered CSV and its validation."""
    from ledgerwatch.plans.feature_runs import run_standard

    return run_standard(Tables(spark, tables_dir), output_folder(spark, tables_dir, "feature_engineering_run",
                                                                 output_dir))


def extended_feature_run(spark, tables_dir, output_dir=None) -> DataFrame:
    from ledgerwatch.plans.feature_runs import run_extended

    return run_extended(Tables(spark, tables_dir), output_folder(spark, tables_dir, "extended_feature_run",
                                                                 output_dir))


def preview_feature_run(spark, tables_dir) -> DataFrame:
    return features.preview_features(Tables(spark, tables_dir).feed)


def feature_validation_report(spark, tables_dir) -> DataFrame:
    return features.validation_report(Tables(spark, tables_dir).eng)


# ---------------------------------------------------------------- warehouse

def _write(spark, tables_dir, job, name, df, output_dir=None) -> DataFrame:
    return io.write_table(df, f"{output_folder(spark, tables_dir, job, output_dir)}/{name}")


def fact_transactions(spark, tables_dir, output_dir=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    _write(spark, tables_dir, "fact_transactions", "quarantine", warehouse.quarantined_rows(t.feed), output_dir)
    return _write(spark, tables_dir, "fact_transactions", "fact_transactions", t.fact, output_dir)


def dim_transaction_type(spark, tables_dir, output_dir=None) -> DataFrame:
    return _write(spark, tables_dir, "dim_transaction_type", "dim_transaction_type",
                  Tables(spark, tables_dir).dim, output_dir)


def customer_summary(spark, tables_dir, output_dir=None) -> DataFrame:
    return _write(spark, tables_dir, "customer_summary", "customer_summary", Tables(spark, tables_dir).cust,
                  output_dir)


def fraud_investigation(spark, tables_dir, output_dir=None) -> DataFrame:
    return _write(spark, tables_dir, "fraud_investigation", "fraud_investigation",
                  Tables(spark, tables_dir).cases, output_dir)


def daily_fraud_summary(spark, tables_dir, output_dir=None) -> DataFrame:
    return _write(spark, tables_dir, "daily_fraud_summary", "daily_fraud_summary",
                  Tables(spark, tables_dir).daily, output_dir)


def hourly_fraud_summary(spark, tables_dir, output_dir=None) -> DataFrame:
    return _write(spark, tables_dir, "hourly_fraud_summary", "hourly_fraud_summary",
                  Tables(spark, tables_dir).hourly, output_dir)


def warehouse_refresh(spark, tables_dir, output_dir=None) -> DataFrame:
    """Full refresh: six tables and the quarantine, then the analyst edits on the new cases,
    the seven views over all of them, and the load counts."""
    from ledgerwatch.plans.refresh import refresh_warehouse

    counts = refresh_warehouse(Tables(spark, tables_dir), output_folder(spark, tables_dir, "warehouse", output_dir))
    register_views(spark, tables_dir, output_dir)
    return counts


def register_views(spark, tables_dir, output_dir=None) -> None:
    """Register the stored warehouse and its seven views in this session."""
    from ledgerwatch.plans.refresh import register_warehouse_views

    t = StoredTables(spark, tables_dir, output_dir)
    register_warehouse_views(t.warehouse_tables(), t.merged_cases)


def case_update_merge(spark, tables, output_dir=None) -> DataFrame:
    """Apply analyst edits to the cases and write the result as a new version of the current case
    table: that of the warehouse if ``tables`` is a :class:`StoredTables`, else one of its own, with
    cases from the feed, so that no refresh need precede."""
    from ledgerwatch.plans.refresh import write_merged_cases

    t = open_tables(spark, tables)
    stored = isinstance(t, StoredTables)
    return write_merged_cases(t.cases, t.updates,
                              t.folder if stored else output_folder(spark, t.tables_dir, "case_update_merge", output_dir))


def case_history(spark, tables_dir, output_dir=None) -> DataFrame:
    """The state of every case after each analyst edit, written as a table."""
    from ledgerwatch.plans.case_history import case_history as history

    t = Tables(spark, tables_dir)
    return _write(spark, tables_dir, "case_history", "case_history", history(t.cases, t.updates), output_dir)


def case_dossiers(spark, tables, **options) -> DataFrame:
    """Why each pending case scored, its sender's past and its receiver's reach."""
    from ledgerwatch.plans.dossiers import case_dossiers as dossiers

    t = open_tables(spark, tables)
    return dossiers(t.fact, t.merged_cases, **options)


def publish_reports(spark, tables_dir, output_dir=None, options=None, refresh=True) -> DataFrame:
    """Refresh the warehouse and store every report on it; returns the rows of each. ``options``
    holds keyword arguments by report name. See :mod:`ledgerwatch.plans.publishing`."""
    from ledgerwatch.plans.publishing import publish

    return publish(spark, tables_dir, output_dir, options or {}, refresh)


def check_constraints(spark, tables_dir) -> DataFrame:
    """Violations per table and rule. The tables are stored once and then checked."""
    t = Tables(spark, tables_dir)
    t.fact = io.stored(t.fact, "fact")
    t.cust, t.cases = io.stored(t.cust, "customers"), io.stored(t.cases, "cases")
    return quality.check_constraints(t.warehouse_tables())


# ---------------------------------------------------------------- views

def vw_high_risk_transactions(spark, tables) -> DataFrame:
    return views.vw_high_risk_transactions(open_tables(spark, tables).fact)


def vw_high_risk_customers(spark, tables) -> DataFrame:
    return views.vw_high_risk_customers(open_tables(spark, tables).cust)


def vw_daily_fraud(spark, tables) -> DataFrame:
    return views.vw_daily_fraud(open_tables(spark, tables).daily)


def vw_hourly_fraud(spark, tables) -> DataFrame:
    return views.vw_hourly_fraud(open_tables(spark, tables).hourly)


def vw_cashout_fraud(spark, tables) -> DataFrame:
    return views.vw_cashout_fraud(open_tables(spark, tables).fact)


def vw_transfer_fraud(spark, tables) -> DataFrame:
    return views.vw_transfer_fraud(open_tables(spark, tables).fact)


def vw_priority_cases(spark, tables) -> DataFrame:
    return views.vw_priority_cases(*_cases_and_customers(spark, tables))


# ---------------------------------------------------------------- profiling

def dataset_overview(spark, tables) -> DataFrame:
    return profiling.dataset_overview(open_tables(spark, tables).feed)


def null_counts(spark, tables) -> DataFrame:
    return profiling.null_counts(open_tables(spark, tables).feed)


def duplicate_rows(spark, tables) -> DataFrame:
    return profiling.duplicate_rows(open_tables(spark, tables).feed)


def value_counts(spark, tables) -> DataFrame:
    return profiling.value_counts(open_tables(spark, tables).feed)


def numeric_summary(spark, tables) -> DataFrame:
    return profiling.numeric_summary(open_tables(spark, tables).feed)


def numeric_summary_approx(spark, tables) -> DataFrame:
    return profiling.numeric_summary(open_tables(spark, tables).feed, exact=False)


def amount_checks(spark, tables) -> DataFrame:
    return profiling.amount_checks(open_tables(spark, tables).feed)


def fraud_type_crosstab(spark, tables) -> DataFrame:
    return profiling.fraud_type_crosstab(open_tables(spark, tables).feed)


def fraud_amount_stats(spark, tables) -> DataFrame:
    return profiling.fraud_amount_stats(open_tables(spark, tables).feed)


def fraud_pattern_stats(spark, tables) -> DataFrame:
    return profiling.fraud_pattern_stats(open_tables(spark, tables).feed)


def fraud_rate_by_type(spark, tables) -> DataFrame:
    return profiling.fraud_rate_by_type(open_tables(spark, tables).feed)


def risk_score_summary(spark, tables) -> DataFrame:
    return profiling.risk_score_summary(open_tables(spark, tables).eng)


def priority_share(spark, tables) -> DataFrame:
    return profiling.priority_share(open_tables(spark, tables).eng)


# ---------------------------------------------------------------- executive

def fraud_exposure_overview(spark, tables) -> DataFrame:
    return executive.fraud_exposure_overview(open_tables(spark, tables).daily)


def fraud_severity(spark, tables) -> DataFrame:
    return executive.fraud_severity(open_tables(spark, tables).daily)


def daily_fraud_trend(spark, tables) -> DataFrame:
    return executive.daily_fraud_trend(open_tables(spark, tables).daily)


def daily_type_fraud_trend(spark, tables) -> DataFrame:
    """The daily fraud trend split by transaction type."""
    return executive.daily_type_fraud_trend(open_tables(spark, tables).fact)


def hourly_fraud_trend(spark, tables) -> DataFrame:
    return executive.hourly_fraud_trend(open_tables(spark, tables).hourly)


def daily_fraud_growth(spark, tables) -> DataFrame:
    return executive.daily_fraud_growth(open_tables(spark, tables).daily)


def cumulative_fraud(spark, tables) -> DataFrame:
    return executive.cumulative_fraud(open_tables(spark, tables).daily)


def fraud_share_by_type(spark, tables) -> DataFrame:
    return executive.fraud_share_by_type(open_tables(spark, tables).fact)


def volume_by_type(spark, tables) -> DataFrame:
    return executive.volume_by_type(open_tables(spark, tables).fact)


# ---------------------------------------------------------------- customers

def top_risk_customers(spark, tables, **options) -> DataFrame:
    return customers.top_risk_customers(open_tables(spark, tables).cust, **options)


def customer_risk_history(spark, tables) -> DataFrame:
    """Each sender's counts up to every day on which it was active."""
    return customers.customer_risk_history(open_tables(spark, tables).fact)


def repeat_fraud_customers(spark, tables) -> DataFrame:
    return customers.repeat_fraud_customers(open_tables(spark, tables).cust)


def customer_lifetime_value(spark, tables, **options) -> DataFrame:
    return customers.customer_lifetime_value(open_tables(spark, tables).fact, **options)


def customer_spend_percentile(spark, tables, **options) -> DataFrame:
    """The customer summary is read twice, once to cut it into ranges, so it is stored first."""
    t = open_tables(spark, tables)
    cust = t.cust if isinstance(t, StoredTables) else io.stored(t.cust, "customers")
    return customers.customer_spend_percentile(cust, **options)


def customer_spend_percentile_approx(spark, tables, **options) -> DataFrame:
    return customers.customer_spend_percentile_approx(open_tables(spark, tables).cust, **options)


def multi_drain_customers(spark, tables, **options) -> DataFrame:
    return customers.multi_drain_customers(open_tables(spark, tables).cust, **options)


def fraud_loss_ranking(spark, tables, **options) -> DataFrame:
    return customers.fraud_loss_ranking(open_tables(spark, tables).fact, **options)


def fraud_by_volume_tier(spark, tables) -> DataFrame:
    return customers.fraud_by_volume_tier(open_tables(spark, tables).cust)


# ---------------------------------------------------------------- risk

def risk_score_distribution(spark, tables) -> DataFrame:
    return risk.risk_score_distribution(open_tables(spark, tables).fact)


def priority_distribution(spark, tables) -> DataFrame:
    return risk.priority_distribution(open_tables(spark, tables).fact)


def average_risk_by_type(spark, tables) -> DataFrame:
    return risk.average_risk_by_type(open_tables(spark, tables).fact)


def high_risk_unflagged(spark, tables, **options) -> DataFrame:
    return risk.high_risk_unflagged(open_tables(spark, tables).fact, **options)


def drained_typology(spark, tables) -> DataFrame:
    return risk.drained_typology(open_tables(spark, tables).fact)


def legacy_flag_miss_rate(spark, tables) -> DataFrame:
    return risk.legacy_flag_miss_rate(open_tables(spark, tables).fact)


def fraud_detector_comparison(spark, tables) -> DataFrame:
    """Alerts and fraud caught at every threshold of the two scores and the legacy flag."""
    return risk.fraud_detector_comparison(open_tables(spark, tables).feed)


def risk_percentiles(spark, tables, **options) -> DataFrame:
    return risk.risk_percentiles(open_tables(spark, tables).fact, **options)


def risk_percentiles_approx(spark, tables, **options) -> DataFrame:
    return risk.risk_percentiles_approx(open_tables(spark, tables).fact, **options)


# ---------------------------------------------------------------- investigation

def active_case_queue(spark, tables) -> DataFrame:
    return investigation.active_case_queue(*_cases_and_customers(spark, tables))


def high_value_cases(spark, tables, **options) -> DataFrame:
    return investigation.high_value_cases(open_tables(spark, tables).merged_cases, **options)


def mule_accounts(spark, tables, **options) -> DataFrame:
    return investigation.mule_accounts(open_tables(spark, tables).fact, **options)


def large_cashout_cases(spark, tables, **options) -> DataFrame:
    return investigation.large_cashout_cases(open_tables(spark, tables).merged_cases, **options)


def top_fraud_receivers(spark, tables, **options) -> DataFrame:
    return investigation.top_fraud_receivers(open_tables(spark, tables).fact, **options)


def analyst_workload(spark, tables) -> DataFrame:
    return investigation.analyst_workload(open_tables(spark, tables).merged_cases)


# ---------------------------------------------------------------- dashboard

def largest_transactions(spark, tables, **options) -> DataFrame:
    return dashboard.largest_transactions(open_tables(spark, tables).fact, **options)


def size_distribution(spark, tables) -> DataFrame:
    return dashboard.size_distribution(open_tables(spark, tables).fact)


def fraud_moving_average(spark, tables, **options) -> DataFrame:
    return dashboard.fraud_moving_average(open_tables(spark, tables).daily, **options)


def peak_fraud_hours(spark, tables, **options) -> DataFrame:
    return dashboard.peak_fraud_hours(open_tables(spark, tables).hourly, **options)


def dashboard_summary(spark, tables) -> DataFrame:
    return dashboard.dashboard_summary(open_tables(spark, tables).fact)


def priority_case_feed(spark, tables, **options) -> DataFrame:
    return dashboard.priority_case_feed(*_cases_and_customers(spark, tables), **options)


# ---------------------------------------------------------------- analyst questions

def fraud_drivers_for_day(spark, tables, **options) -> DataFrame:
    return questions.fraud_drivers_for_day(open_tables(spark, tables).fact, **options)


def top_critical_cases(spark, tables, **options) -> DataFrame:
    return questions.top_critical_cases(*_cases_and_customers(spark, tables), **options)


def most_urgent_customer(spark, tables) -> DataFrame:
    return questions.most_urgent_customer(open_tables(spark, tables).cust)


def riskiest_pending_transaction(spark, tables) -> DataFrame:
    t = open_tables(spark, tables)
    return questions.riskiest_pending_transaction(t.fact, t.merged_cases)


def period_summary(spark, tables, **options) -> DataFrame:
    return questions.period_summary(open_tables(spark, tables).daily, **options)


# ---------------------------------------------------------------- narratives

def _narrate(spark, tables_dir, job, prompts, complete, output_dir, rejects=None):
    from ledgerwatch.operators.narrate import narrate, offline_completion

    folder = output_folder(spark, tables_dir, job, output_dir)
    if rejects is not None:
        io.write_table(rejects, f"{folder}/unanswered_requests")
    # A folder for this run alone: its retried tasks find their replies there, other runs do not.
    narrated = narrate(prompts, complete or offline_completion, cache_dir=io.shared_path(spark, "completions"))
    return io.write_table(narrated, f"{folder}/narratives")


def transaction_narratives(spark, tables_dir, complete=None, output_dir=None) -> DataFrame:
    """Investigation prompts and narratives, one per request naming a known transaction.
    ``complete`` defaults to :func:`ledgerwatch.operators.narrate.offline_completion`."""
    from ledgerwatch.plans import narratives as N

    t = Tables(spark, tables_dir)
    prompts = N.transaction_prompts(N.transaction_context(t.requests, t.fact, t.cust))
    return _narrate(spark, tables_dir, "transaction_narratives", prompts, complete, output_dir,
                    N.unmatched_transaction_requests(t.requests, t.fact))


def executive_narratives(spark, tables_dir, complete=None, output_dir=None) -> DataFrame:
    from ledgerwatch.plans import narratives as N

    t = Tables(spark, tables_dir)
    prompts = N.executive_prompts(N.executive_context(t.requests, t.daily))
    return _narrate(spark, tables_dir, "executive_narratives", prompts, complete, output_dir)


def customer_narratives(spark, tables_dir, complete=None, output_dir=None) -> DataFrame:
    from ledgerwatch.plans import narratives as N

    t = Tables(spark, tables_dir)
    prompts = N.customer_prompts(N.customer_context(t.requests, t.cust))
    return _narrate(spark, tables_dir, "customer_narratives", prompts, complete, output_dir)


def dashboard_narratives(spark, tables_dir, complete=None, output_dir=None) -> DataFrame:
    from ledgerwatch.plans import narratives as N

    t = Tables(spark, tables_dir)
    prompts = N.dashboard_prompts(N.dashboard_context(t.requests))
    return _narrate(spark, tables_dir, "dashboard_narratives", prompts, complete, output_dir,
                    N.rejected_payloads(t.requests))


# ---------------------------------------------------------------- streaming

def stream_fact_ingest(spark, tables_dir, output_dir=None) -> DataFrame:
    """Ingest the feed as a stream into an appended fact table and return it."""
    from ledgerwatch.streaming.common import table_glob
    from ledgerwatch.streaming.fact_ingest import ingest_fact

    return ingest_fact(spark, table_glob(tables_dir, "txn_feed"),
                       output_folder(spark, tables_dir, "stream_fact_ingest", output_dir))


def stream_daily_fraud_summary(spark, tables_dir, output_dir=None) -> DataFrame:
    from ledgerwatch.streaming.common import table_glob
    from ledgerwatch.streaming.daily_summary import maintain_daily_summary

    return maintain_daily_summary(spark, table_glob(tables_dir, "txn_feed"),
                                  output_folder(spark, tables_dir, "stream_daily_fraud_summary", output_dir))


def stream_case_updates(spark, tables_dir, output_dir=None) -> DataFrame:
    """Stream the analyst edits onto the cases. Each set of cases, known by a digest, has a table
    and progress of its own, so a changed feed starts from the first edit again."""
    from ledgerwatch.streaming.common import table_glob
    from ledgerwatch.streaming.case_updates import stream_case_edits

    t = Tables(spark, tables_dir)
    folder = output_folder(spark, tables_dir, "stream_case_updates", output_dir)
    base = io.stored(t.cases, "base-cases")
    digest = base.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*base.columns))).first()
    return stream_case_edits(spark, table_glob(tables_dir, "case_updates"), base, f"{folder}/{digest[0]}-{digest[1] or 0:x}")


# ---------------------------------------------------------------- graph and patterns

def fraud_ring_components(spark, tables_dir) -> DataFrame:
    from ledgerwatch.plans.rings import fraud_ring_components as rings

    return rings(Tables(spark, tables_dir).fact)


def fraud_pattern_clusters(spark, tables_dir) -> DataFrame:
    from ledgerwatch.plans.patterns import fraud_pattern_clusters as clusters

    return clusters(Tables(spark, tables_dir).cust)


def fraud_pattern_profiles(spark, tables_dir) -> DataFrame:
    """Size, fraud rate and feature means of the patterns that customers fall into."""
    from ledgerwatch.plans.patterns import fraud_pattern_profiles as profiles

    t = Tables(spark, tables_dir)
    t.fact = io.stored(t.fact, "fact")
    return profiles(t.fact, t.cust)


# ---------------------------------------------------------------- load and request reports

def quarantined_feed_rows(spark, tables_dir) -> DataFrame:
    """Feed rows the fact load skips because a raw field is missing, with the fields."""
    return warehouse.quarantined_rows(Tables(spark, tables_dir).feed)


def unmatched_case_updates(spark, tables_dir) -> DataFrame:
    """Analyst edits whose transaction id names no investigation case."""
    t = Tables(spark, tables_dir)
    return warehouse.unmatched_case_updates(t.cases, t.updates)


def rejected_dashboard_payloads(spark, tables_dir) -> DataFrame:
    """Dashboard requests whose payload is not a non-empty JSON object, with the reason."""
    from ledgerwatch.plans import narratives as N

    return N.rejected_payloads(Tables(spark, tables_dir).requests)
