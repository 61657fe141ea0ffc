"""Keep the daily fraud summary current while transactions arrive.

The stream aggregates per day (row count, fraud count, fraud sum and maximum) in the
state store; with no watermark a late row, however late, still counts on its own day.
State holds one row per day, so it stays small at any volume. Each trigger writes the
complete summary as the table's new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.plans.features import engineer_standard
from ledgerwatch.plans.warehouse import DAILY_FRAUD_SUMMARY_SQL, daily_from_totals, fact_transactions
from ledgerwatch.sources.tables import read_table, write_table
from ledgerwatch.streaming.common import read_stream, run_to_completion, start


def start_daily_summary(spark: SparkSession, landing: str, summary_path: str, checkpoint: str,
                        file_glob: str | None = None, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    feed = read_stream(spark, landing, schemas.FEED_SCHEMA, file_glob, max_files_per_trigger)
    fact = fact_transactions(engineer_standard(feed))
    fraud_amt = F.when(F.col("is_fraud"), F.col("amount"))
    totals = fact.groupBy("day").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if("is_fraud").alias("fraud_transactions"),
        F.sum(fraud_amt).alias("_fraud_sum"),
        F.max(fraud_amt).alias("_fraud_max"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(daily_from_totals(batch), summary_path)

    return start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now)


def maintain_daily_summary(spark: SparkSession, landing: str, folder: str, file_glob: str | None = None) -> DataFrame:
    q = start_daily_summary(spark, landing, f"{folder}/daily_fraud_summary", f"{folder}/_checkpoint", file_glob)
    run_to_completion(q)
    return read_table(spark, f"{folder}/daily_fraud_summary")


# As one SQL statement: once everything has arrived, the stream's table equals the batch table.
STREAM_DAILY_FRAUD_SUMMARY_SQL = DAILY_FRAUD_SUMMARY_SQL
