"""Loading the fact table from engineered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.plans import warehouse
from ledgerwatch.sources.records import read_records, typed_records
from ledgerwatch.sources.tables import TableSet, stored


def load_fact_table(spark: SparkSession, csv_path: str, folder: str) -> DataFrame:
    """Load the records of the headed CSV files at ``csv_path``, which hold the columns of the standard
    feature run, and return the fact table.

    ``folder`` gets three tables at once: ``fact_transactions``, replacing the old one; ``rejected_records``,
    each whole and with the reason that it was set aside; and ``load_report`` with the counts of
    both. Fails, and changes nothing, if the file is missing or no record can be loaded.
    """
    found = typed_records(read_records(spark, csv_path), schemas.STANDARD_SCHEMA)
    absent = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.RAW_COLUMNS]))
    reason = F.coalesce("misfit", F.when(F.size(absent) > 0, F.concat(F.lit("missing: "), F.array_join(absent, ", "))))
    checked = stored(found.withColumn("reason", reason).drop("misfit"), "checked-records")

    tables = TableSet(spark, folder)
    fact = tables.write("fact_transactions", warehouse.fact_transactions(checked.filter("reason IS NULL")))
    rejected = tables.write("rejected_records", checked.filter("reason IS NOT NULL").select("record_no", "record", "reason"))
    loaded = fact.count()
    if not loaded:
        raise RuntimeError(f"no record of {csv_path} can be loaded")
    tables.write("load_report", spark.createDataFrame([(loaded, rejected.count())], "loaded long, rejected long"))
    tables.publish()
    return fact
