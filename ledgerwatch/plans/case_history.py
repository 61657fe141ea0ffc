"""The audit trail of investigation cases: their state after every analyst edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.chunks import earlier_chunks, in_chunks, within_chunk
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES
from ledgerwatch.plans.warehouse import CASE_EDIT_FIELDS, EDIT_ORDER, PENDING, edit_order


def case_history(cases: DataFrame, updates: DataFrame, chunks: int | None = None) -> DataFrame:
    """One row for each case and version. Version 0 is the state in which cases open; each distinct
    edit makes the next version, in which the fields that it leaves out keep their last value.

    The edits of a case are scanned in chunks: within a chunk each field's last known value is
    a running one, and across chunks it is carried on from the ends of those before.
    """
    edits = updates.join(cases.select("transaction_id"), "transaction_id", "left_semi").dropDuplicates(["update_id"])
    edits = in_chunks(edits, "transaction_id", EDIT_ORDER, chunks)

    so_far = within_chunk("transaction_id", EDIT_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    states = edits.select("transaction_id", "chunk", "update_id", "updated_at", "analyst_id",
                          F.count(F.lit(1)).over(so_far).alias("place"),
                          *[F.last(field, ignorenulls=True).over(so_far).alias(field) for field in CASE_EDIT_FIELDS])

    ends = edits.groupBy("transaction_id", "chunk").agg(
        F.count(F.lit(1)).alias("edits"),
        *[F.max_by(field, F.when(F.col(field).isNotNull(), edit_order())).alias(field) for field in CASE_EDIT_FIELDS])
    before = earlier_chunks("transaction_id")
    carried = ends.select("transaction_id", "chunk", F.coalesce(F.sum("edits").over(before), F.lit(0)).alias("skipped"),
                          F.sum("edits").over(Window.partitionBy("transaction_id")).alias("total"),
                          *[F.last(field, ignorenulls=True).over(before).alias(f"earlier_{field}") for field in CASE_EDIT_FIELDS])

    opening = {"investigation_status": F.lit(PENDING)}
    version = (F.col("skipped") + F.col("place")).cast("int")
    edited = states.join(carried, ["transaction_id", "chunk"]).select(
        "transaction_id", version.alias("version"), "update_id", "updated_at", "analyst_id",
        *[F.coalesce(field, f"earlier_{field}", *([opening[field]] if field in opening else [])).alias(field)
          for field in CASE_EDIT_FIELDS],
        (version == F.col("total")).alias("is_current"))

    totals = ends.select(F.col("transaction_id")).distinct().withColumn("edited", F.lit(True))
    opened = cases.select("transaction_id").join(totals, "transaction_id", "left").select(
        "transaction_id", F.lit(0).alias("version"),
        *[F.lit(None).cast(edited.schema[name].dataType).alias(name) for name in ("update_id", "updated_at", "analyst_id")],
        *[opening.get(field, F.lit(None).cast("string")).alias(field) for field in CASE_EDIT_FIELDS],
        F.col("edited").isNull().alias("is_current"))
    return opened.unionByName(edited)


# ---------------------------------------------------------------- the same result as one SQL statement

CASE_HISTORY_SQL = WAREHOUSE_CTES + """
, versions AS (
  SELECT transaction_id, 0 AS version, CAST(NULL AS BIGINT) AS update_seq, CAST(NULL AS BIGINT) AS update_id,
         CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS VARCHAR) AS analyst_id,
         'Pending Review' AS s, CAST(NULL AS VARCHAR) AS n, CAST(NULL AS VARCHAR) AS r
  FROM cases
  UNION ALL
  SELECT transaction_id, row_number() OVER (PARTITION BY transaction_id ORDER BY update_seq, updated_at, update_id),
         update_seq, update_id, updated_at, analyst_id, investigation_status, analyst_notes, recommendation
  FROM (SELECT DISTINCT * FROM case_updates) WHERE transaction_id IN (SELECT transaction_id FROM cases)
)
SELECT transaction_id, CAST(version AS INTEGER) AS version, update_id, updated_at, analyst_id,
       last_value(s IGNORE NULLS) OVER w AS investigation_status, last_value(n IGNORE NULLS) OVER w AS analyst_notes,
       last_value(r IGNORE NULLS) OVER w AS recommendation,
       version = max(version) OVER (PARTITION BY transaction_id) AS is_current
FROM versions
WINDOW w AS (PARTITION BY transaction_id ORDER BY version ROWS UNBOUNDED PRECEDING)"""
