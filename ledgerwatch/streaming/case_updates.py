"""Apply analyst edits to the investigation cases as they arrive.

Per case the stream keeps, in the state store, each field's latest value by edit order
(``update_seq``, then time, then id), so redelivered edits and edits that arrive after a
later one cannot change the result. The current case table is stored in buckets by
transaction id. Each batch writes anew the buckets that its edits touch, and one manifest makes them
current together, so the table can be read at any time. A replayed batch sets the same values
again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.plans.warehouse import CASE_UPDATE_MERGE_SQL, apply_case_edits, latest_case_edits
from ledgerwatch.sources.tables import TableSet
from ledgerwatch.streaming.common import read_stream, run_to_completion, start

#: Buckets of a new case table.
BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(buckets)).cast("int")


def _write(tables: TableSet, cases: DataFrame, buckets: int) -> None:
    held = cases.withColumn("bucket", _bucket(buckets)).checkpoint()
    tables.write_parts(f"cases-{buckets}", held, "bucket", [r.bucket for r in held.select("bucket").distinct().collect()])
    tables.publish()


def _buckets(tables: TableSet) -> tuple[int, dict[int, str]]:
    """The number of buckets of the current case table, and where those with cases lie."""
    manifests = tables.manifests()
    found = manifests[max(manifests)] if manifests else {}
    numbers = {int(name.rsplit("/", 1)[1]): path for name, path in found.items()}
    return int(next(iter(found)).split("/")[0].removeprefix("cases-")) if found else 0, numbers


def start_case_updates(spark: SparkSession, landing: str, folder: str, base_cases: DataFrame, file_glob: str | None = None,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       buckets: int = BUCKETS) -> StreamingQuery:
    """Keep the case table under ``folder`` current. It starts from ``base_cases`` and later goes on from
    what is stored; other base cases need a folder of their own."""
    tables = TableSet(spark, folder)
    if not tables.manifests() and not base_cases.isEmpty():
        _write(tables, base_cases, buckets)
    updates = read_stream(spark, landing, schemas.CASE_UPDATES_SCHEMA, file_glob, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        count, paths = _buckets(tables)
        if not count:
            return
        edits = batch.withColumn("bucket", _bucket(count)).persist()
        try:
            touched = [paths[r.bucket] for r in edits.select("bucket").distinct().collect() if r.bucket in paths]
            if touched:
                _write(tables, apply_case_edits(batch.sparkSession.read.schema(base_cases.schema).parquet(*touched), edits), count)
        finally:
            edits.unpersist()

    return start(latest_case_edits(updates).writeStream.outputMode("update").foreachBatch(apply),
                 f"{folder}/_checkpoint", available_now)


def current_cases(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The case table as of the last batch."""
    _, paths = _buckets(TableSet(spark, folder))
    return spark.read.schema(schema).parquet(*paths.values()) if paths else spark.createDataFrame([], schema)


def stream_case_edits(spark: SparkSession, landing: str, base_cases: DataFrame, folder: str,
                      file_glob: str | None = None) -> DataFrame:
    """Apply all edits that have landed and return the current case table."""
    run_to_completion(start_case_updates(spark, landing, folder, base_cases, file_glob))
    return current_cases(spark, folder, base_cases.schema)


# As one SQL statement: once everything has arrived, the stream's table equals the batch table.
STREAM_CASE_UPDATES_SQL = CASE_UPDATE_MERGE_SQL
