"""Profiling of the raw feed and of the standard features.

Each report is one aggregate pass whose single wide row is then unpivoted, so a report
over many columns still reads the data once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas
from ledgerwatch.functions.features import PRIORITY_ORDER
from ledgerwatch.functions.numeric import pct_of_counts
from ledgerwatch.operators.describe import describe
from ledgerwatch.plans.sql_base import WAREHOUSE_CTES, pct

VALUE_COUNT_COLUMNS = ("isFraud", "type", "isFlaggedFraud")


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def dataset_overview(feed: DataFrame, columns=schemas.RAW_COLUMNS) -> DataFrame:
    """Row count, column count and each raw column's name, position and type."""
    fields = [feed.schema[c] for c in columns]
    info = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("ordinal"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(fields, start=1)
    ])
    return feed.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.explode(info).alias("c"), "row_count"
    ).select("c.column_name", "c.ordinal", "c.data_type", "row_count",
             F.lit(len(fields)).alias("column_count"))


def null_counts(feed: DataFrame, columns=schemas.RAW_COLUMNS) -> DataFrame:
    """Missing values per column; NaN counts as missing."""
    aggs = [F.count_if(_missing(feed.schema[c])).alias(c) for c in columns]
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
    return feed.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


def duplicate_rows(feed: DataFrame, columns=schemas.RAW_COLUMNS) -> DataFrame:
    """Rows that repeat an earlier row in every given column (NULL equals NULL)."""
    groups = feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def value_counts(feed: DataFrame, columns=VALUE_COUNT_COLUMNS) -> DataFrame:
    """Count and unrounded percentage of each non-NULL value of each column."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")
    counts = (
        feed.select(pairs).select("p.*").filter(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "value", "count", (F.col("count") * 100.0 / total).cast("double").alias("percentage")
    ).orderBy("column_name", F.desc("count"), "value")


def numeric_summary(feed: DataFrame, columns=schemas.NUMERIC_RAW_COLUMNS, exact: bool = True) -> DataFrame:
    return describe(feed, columns, exact=exact)


def amount_checks(feed: DataFrame) -> DataFrame:
    return feed.agg(
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.col("amount") == 0).alias("zero_amounts"),
    )


def fraud_type_crosstab(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.count_if(F.col("isFraud") == 0).alias("not_fraud"),
        F.count_if(F.col("isFraud") == 1).alias("fraud"),
    )


def fraud_amount_stats(feed: DataFrame) -> DataFrame:
    d = describe(feed.filter(F.col("isFraud") == 1), ["amount"])
    return d.drop("column_name")


def fraud_pattern_stats(feed: DataFrame, columns=schemas.BALANCE_COLUMNS) -> DataFrame:
    return describe(feed.withColumnRenamed("isFraud", "is_fraud"), columns, group_by=["is_fraud"])


def fraud_rate_by_type(feed: DataFrame) -> DataFrame:
    g = feed.filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.count_if(F.col("isFraud") == 1).alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    return g.select("type", pct_of_counts("_f", "_n").alias("fraud_rate"))


def risk_score_summary(eng: DataFrame) -> DataFrame:
    s = F.col("Risk_Score").cast("double")
    return eng.agg(
        F.avg(s).alias("mean"),
        F.min(s).alias("min"),
        F.percentile(s, 0.5).alias("median"),
        F.percentile(s, 0.75).alias("p75"),
        F.max(s).alias("max"),
    )


def priority_share(eng: DataFrame) -> DataFrame:
    """Percentage of rows per priority; all four priorities appear, even at zero."""
    aggs = [F.count_if(F.col("Priority") == p).alias(p) for p in PRIORITY_ORDER]
    g = eng.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    rows = F.array(*[F.struct(F.lit(p).alias("priority"), F.col(p).alias("c")) for p in PRIORITY_ORDER])
    return g.select("_n", F.explode(rows).alias("r")).select(
        F.col("r.priority").alias("priority"),
        F.coalesce(pct_of_counts(F.col("r.c"), "_n"), F.lit(0).cast("decimal(5,2)")).alias("percentage"),
    )


# ---------------------------------------------------------------- the same result as one SQL statement

def _describe_sql(col: str, where: str = "TRUE", extra: str = "") -> str:
    x = f"CAST({col} AS DOUBLE)"
    return f"""SELECT {extra}CAST(count({col}) AS BIGINT) AS count, CAST(avg({col}) AS DOUBLE) AS mean,
       CASE WHEN count({col}) >= 2 THEN stddev_samp({x}) END AS std, CAST(min({col}) AS DOUBLE) AS min,
       quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75,
       CAST(max({col}) AS DOUBLE) AS max
FROM txn_feed WHERE {where}"""


_RAW_TYPES = {f.name: f.dataType.simpleString() for f in schemas.RAW_SCHEMA.fields}

DATASET_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i} AS ordinal, '{_RAW_TYPES[c]}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, 11 AS column_count FROM txn_feed"
    for i, c in enumerate(schemas.RAW_COLUMNS, start=1)
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM txn_feed"
    for c in schemas.RAW_COLUMNS
)

DUPLICATE_ROWS_SQL = f"""
SELECT CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(schemas.RAW_COLUMNS)} FROM txn_feed))
            AS BIGINT) AS duplicate_rows
FROM txn_feed"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'isFraud' AS column_name, CAST(isFraud AS VARCHAR) AS value FROM txn_feed
  UNION ALL SELECT 'type', type FROM txn_feed
  UNION ALL SELECT 'isFlaggedFraud', CAST(isFlaggedFraud AS VARCHAR) FROM txn_feed
), c AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS count,
       CAST(100.0 * n / sum(n) OVER (PARTITION BY column_name) AS DOUBLE) AS percentage
FROM c ORDER BY column_name, count DESC, value"""

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    _describe_sql(c, extra=f"'{c}' AS column_name, ") for c in schemas.NUMERIC_RAW_COLUMNS
)

AMOUNT_CHECKS_SQL = """
SELECT CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE amount = 0) AS BIGINT) AS zero_amounts
FROM txn_feed"""

FRAUD_TYPE_CROSSTAB_SQL = """
SELECT type, CAST(count(*) FILTER (WHERE isFraud = 0) AS BIGINT) AS not_fraud,
       CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud
FROM txn_feed WHERE type IS NOT NULL GROUP BY type"""

FRAUD_AMOUNT_STATS_SQL = _describe_sql("amount", "isFraud = 1 AND amount IS NOT NULL")

FRAUD_PATTERN_STATS_SQL = "\nUNION ALL\n".join(
    _describe_sql(c, f"isFraud = {f}", extra=f"{f} AS is_fraud, '{c}' AS column_name, ")
    for f in (0, 1) for c in schemas.BALANCE_COLUMNS
)

FRAUD_RATE_BY_TYPE_SQL = f"""
SELECT type, {pct('count(*) FILTER (WHERE isFraud = 1)', 'count(*)')} AS fraud_rate
FROM txn_feed WHERE type IS NOT NULL GROUP BY type"""

RISK_SCORE_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT CAST(avg(Risk_Score) AS DOUBLE) AS mean, CAST(min(Risk_Score) AS DOUBLE) AS min,
       quantile_cont(CAST(Risk_Score AS DOUBLE), 0.5) AS median, quantile_cont(CAST(Risk_Score AS DOUBLE), 0.75) AS p75,
       CAST(max(Risk_Score) AS DOUBLE) AS max
FROM eng"""

PRIORITY_SHARE_SQL = WAREHOUSE_CTES + f"""
, p AS (SELECT * FROM (VALUES ('Critical'), ('High'), ('Medium'), ('Low')) AS t(priority))
SELECT p.priority,
       COALESCE({pct('(SELECT count(*) FROM eng e WHERE e.Priority = p.priority)', '(SELECT count(*) FROM eng)')},
                CAST(0 AS DECIMAL(5,2))) AS percentage
FROM p"""
