"""Score the transaction feed as it lands and append loadable rows to the fact table.

Arriving rows are engineered and filtered exactly like the batch fact load; rows
with a missing raw field go to a quarantine table with their ``line_no``. Scoring is
row-local, so the stream holds no state and batches may be split or ordered any way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch import schemas
from ledgerwatch.plans.features import engineer_standard
from ledgerwatch.plans.warehouse import FACT_TRANSACTIONS_SQL, fact_transactions, quarantined_rows
from ledgerwatch.streaming.common import read_stream, run_to_completion, start


def start_fact_ingest(spark: SparkSession, landing: str, folder: str, file_glob: str | None = None,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two streams, loadable rows to ``<folder>/fact_transactions`` and the others to
    ``<folder>/quarantine``, each with its own progress."""
    feed = read_stream(spark, landing, schemas.FEED_SCHEMA, file_glob, max_files_per_trigger)
    outputs = {"fact_transactions": fact_transactions(engineer_standard(feed)), "quarantine": quarantined_rows(feed)}
    return [start(rows.writeStream.format("parquet").option("path", f"{folder}/{name}"),
                  f"{folder}/_checkpoints/{name}", available_now)
            for name, rows in outputs.items()]


def ingest_fact(spark: SparkSession, landing: str, folder: str, file_glob: str | None = None) -> DataFrame:
    """Drain everything that has landed into ``<folder>/fact_transactions`` and return it."""
    for query in start_fact_ingest(spark, landing, folder, file_glob):
        run_to_completion(query)
    return spark.read.schema(schemas.FACT_SCHEMA).parquet(f"{folder}/fact_transactions")


# As one SQL statement: once everything has arrived, the stream's table equals the batch table.
STREAM_FACT_INGEST_SQL = FACT_TRANSACTIONS_SQL
