"""Feature runs of the three profiles and their validation.

* standard: id, clock, size band, risk level, balance change, drain flag, 0-100 score and
  priority; the profile the warehouse loads.
* extended: other risk levels and weights, a balance-inconsistency rule and another id.
* preview: id and a clock shifted by one step; nothing is saved.

All three are single projections over the feed: no shuffle, and the feed's ``line_no``
gives the transaction id directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas
from ledgerwatch.functions import features as fx
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES

FEED_COLUMNS = [f.name for f in schemas.FEED_SCHEMA.fields]

# Bounds checked on engineered columns: (lower, upper), None when open.
FEATURE_BOUNDS = {"Hour": (0, 23), "Day": (1, None), "Risk_Score": (0, 100)}


def engineer_standard(feed: DataFrame) -> DataFrame:
    """Standard profile: the nine engineered columns followed by the feed's columns."""
    df = feed.select(
        fx.transaction_id().alias("Transaction_ID"),
        fx.hour_of_day().alias("Hour"),
        fx.day_number().alias("Day"),
        fx.transaction_size().alias("Transaction_Size"),
        fx.transaction_risk().alias("Transaction_Risk"),
        fx.balance_change().alias("Balance_Change"),
        fx.account_drained().alias("Account_Drained"),
        *FEED_COLUMNS,
    )
    df = df.withColumn("Risk_Score", fx.weighted_score(fx.standard_score_rules()))
    df = df.withColumn("Priority", fx.priority("Risk_Score"))
    return df.select(*schemas.STANDARD_FEATURES, *FEED_COLUMNS)


def engineer_extended(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Extended profile: id ``TXN_<line_no - 1>``, the raw columns, then its features, then the
    columns to ``keep`` beside them."""
    df = feed.select(
        fx.transaction_id_extended().alias("Transaction_ID"),
        *schemas.RAW_COLUMNS,
        fx.hour_of_day().alias("Hour"),
        fx.day_number().alias("Day"),
        fx.transaction_size().alias("Transaction_Size"),
        fx.transaction_risk_extended().alias("Transaction_Risk"),
        fx.orig_balance_error().alias("Orig_Balance_Error"),
        F.when(fx.account_drained(), 1).otherwise(0).alias("Account_Drained"),
        *keep,
    )
    df = df.withColumn("Balance_Inconsistency_Flag", fx.balance_inconsistency_flag())
    df = df.withColumn("Risk_Score", fx.weighted_score(fx.extended_score_rules()))
    df = df.withColumn("Priority", fx.priority("Risk_Score"))
    return df.select(*[f.name for f in schemas.EXTENDED_SCHEMA.fields], *keep)


def preview_features(feed: DataFrame) -> DataFrame:
    """Preview profile: id, step and the preview clock (step 24 is day 2, hour 0)."""
    return feed.select(
        fx.transaction_id().alias("Transaction_ID"),
        "step",
        fx.preview_hour().alias("Hour"),
        fx.preview_day().alias("Day"),
    )


def _validation_metrics(eng: DataFrame) -> list:
    """One aggregate expression per (column, measure) for the columns present."""
    exprs = []
    present = set(eng.columns)
    for c in schemas.STANDARD_FEATURES:
        if c not in present:
            continue
        exprs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        low, high = FEATURE_BOUNDS.get(c, (None, None))
        exprs.append((F.count_if(F.col(c) < low) if low is not None else F.lit(0).cast("bigint"))
                     .alias(f"{c}__below"))
        exprs.append((F.count_if(F.col(c) > high) if high is not None else F.lit(0).cast("bigint"))
                     .alias(f"{c}__above"))
    return exprs


VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("below_min", T.LongType()),
        T.StructField("above_max", T.LongType()),
    ]
)


def missing_features(eng: DataFrame) -> list[str]:
    return [c for c in schemas.STANDARD_FEATURES if c not in eng.columns]


def validation_report(eng: DataFrame, require_all: bool = True) -> DataFrame:
    """Per engineered column: presence, NULL cells and rows outside the column's bounds.

    One aggregate pass computes every measure; the nine-row result is then unpivoted.
    Raises when an engineered column is missing and ``require_all`` is set.
    """
    missing = missing_features(eng)
    if missing and require_all:
        raise ValueError(f"engineered columns missing: {missing}")
    agg = eng.agg(*_validation_metrics(eng))
    rows = []
    for c in schemas.STANDARD_FEATURES:
        if c in missing:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                                 F.lit(None).cast("bigint").alias("null_count"),
                                 F.lit(None).cast("bigint").alias("below_min"),
                                 F.lit(None).cast("bigint").alias("above_max")))
        else:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                                 F.col(f"{c}__null").alias("null_count"),
                                 F.col(f"{c}__below").alias("below_min"),
                                 F.col(f"{c}__above").alias("above_max")))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def observed_validation(eng: DataFrame):
    """Attach the validation measures to ``eng`` as observed metrics.

    Returns ``(observed_frame, observation)``; the measures are filled in by whatever
    action runs on the observed frame (the file write), so validation costs no extra scan.
    """
    from pyspark.sql import Observation

    obs = Observation("feature_validation")
    metrics = _validation_metrics(eng) + [F.count(F.lit(1)).alias("__rows")]
    return eng.observe(obs, *metrics), obs


def report_from_metrics(spark, metrics: dict, present_columns: list[str]) -> DataFrame:
    """Build the validation report from observed metric values (nine small rows)."""
    rows = []
    for c in schemas.STANDARD_FEATURES:
        if c in present_columns:
            rows.append((c, True, metrics[f"{c}__null"], metrics[f"{c}__below"], metrics[f"{c}__above"]))
        else:
            rows.append((c, False, None, None, None))
    return spark.createDataFrame(rows, VALIDATION_SCHEMA)


# ---------------------------------------------------------------- the same result as one SQL statement

_FEED_COLS = ", ".join(FEED_COLUMNS)

FEATURE_ENGINEERING_RUN_SQL = WAREHOUSE_CTES + f"""
SELECT {', '.join(schemas.STANDARD_FEATURES)}, {_FEED_COLS} FROM eng"""

EXTENDED_FEATURE_RUN_SQL = f"""
WITH x0 AS (
  SELECT 'TXN_' || CAST(line_no - 1 AS VARCHAR) AS Transaction_ID, {', '.join(schemas.RAW_COLUMNS)},
    CAST(((step - 1) % 24 + 24) % 24 AS INTEGER) AS Hour,
    CAST(floor((step - 1) / 24.0) + 1 AS INTEGER) AS Day,
    CASE WHEN amount >= 1500000 THEN 'Extreme' WHEN amount >= 441000 THEN 'High-Value'
         WHEN amount >= 100000 THEN 'Significant' ELSE 'Routine' END AS Transaction_Size,
    CASE WHEN type = 'TRANSFER' THEN 'High' WHEN type = 'CASH_OUT' THEN 'Medium' ELSE 'Low' END AS Transaction_Risk,
    CAST(abs(CASE WHEN type IN ('CASH_OUT', 'TRANSFER') THEN oldbalanceOrg - amount ELSE oldbalanceOrg END
             - newbalanceOrig) AS DECIMAL(15,2)) AS Orig_Balance_Error,
    CASE WHEN COALESCE(type IN ('CASH_OUT', 'TRANSFER') AND oldbalanceOrg > 0 AND newbalanceOrig = 0, false)
         THEN 1 ELSE 0 END AS Account_Drained
  FROM txn_feed
), x1 AS (
  SELECT *, CASE WHEN Orig_Balance_Error > 0.01 THEN 1 ELSE 0 END AS Balance_Inconsistency_Flag FROM x0
), x2 AS (
  SELECT *, CAST(LEAST(GREATEST(
      CASE WHEN Account_Drained = 1 THEN 35 ELSE 0 END + CASE WHEN type = 'TRANSFER' THEN 20 ELSE 0 END
    + CASE WHEN type = 'CASH_OUT' THEN 10 ELSE 0 END + CASE WHEN Transaction_Size = 'Extreme' THEN 25 ELSE 0 END
    + CASE WHEN Transaction_Size = 'High-Value' THEN 15 ELSE 0 END
    + CASE WHEN Balance_Inconsistency_Flag = 1 THEN 15 ELSE 0 END
    + CASE WHEN isFlaggedFraud = 1 THEN 20 ELSE 0 END, 0), 100) AS INTEGER) AS Risk_Score
  FROM x1
)
SELECT Transaction_ID, {', '.join(schemas.RAW_COLUMNS)}, Hour, Day, Transaction_Size, Transaction_Risk,
       Orig_Balance_Error, Balance_Inconsistency_Flag, Account_Drained, Risk_Score,
       CASE WHEN Risk_Score >= 80 THEN 'Critical' WHEN Risk_Score >= 60 THEN 'High'
            WHEN Risk_Score >= 40 THEN 'Medium' ELSE 'Low' END AS Priority
FROM x2"""

PREVIEW_FEATURE_RUN_SQL = """
SELECT printf('TXN%08d', line_no) AS Transaction_ID, step,
       CAST((step % 24 + 24) % 24 AS INTEGER) AS Hour, CAST(floor(step / 24.0) + 1 AS INTEGER) AS Day
FROM txn_feed"""


def _validation_sql_row(c: str) -> str:
    low, high = FEATURE_BOUNDS.get(c, (None, None))
    below = f"count(*) FILTER (WHERE {c} < {low})" if low is not None else "0"
    above = f"count(*) FILTER (WHERE {c} > {high})" if high is not None else "0"
    return (f"SELECT '{c}' AS column_name, true AS present, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT)"
            f" AS null_count, CAST({below} AS BIGINT) AS below_min, CAST({above} AS BIGINT) AS above_max FROM eng")


FEATURE_VALIDATION_REPORT_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    _validation_sql_row(c) for c in schemas.STANDARD_FEATURES
)
