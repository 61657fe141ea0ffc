"""Global ranks without a global window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task. The operators here
reach the same results with partitioned work:

* :func:`values_below` counts, for every row, the rows with a strictly smaller value.
  Ties are first collapsed to one row per distinct value, so a value held by a third
  of all rows costs one row. The distinct values are cut into ranges at approximate
  quantiles (a bounded list of cut points), ranked inside each range by a partitioned
  window, and shifted by the totals of the earlier ranges (one small row per range,
  broadcast).
* :func:`ntile_ranges` answers ``NTILE(n)`` bucket ranges from the value histogram,
  which is small whenever the value has few distinct values (a 0-100 score has at most
  101), so the fact table is only aggregated, never sorted.
* :func:`approx_percent_rank` and :func:`approx_ntile_ranges` read ranks off a quantile
  summary built in one aggregate pass; only the row count and a bounded list of
  quantiles reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative accuracy of quantile summaries: rank error is about rows / ACCURACY.
ACCURACY = 10000
# Number of value ranges used to spread ranking work across tasks.
DEFAULT_RANGES = 64


def _cut_points(values: DataFrame, value_col: str, ranges: int) -> list:
    """Approximate quantile cut points of ``value_col``: at most ``ranges - 1`` values."""
    if ranges <= 1:
        return []
    ps = [i / ranges for i in range(1, ranges)]
    row = values.agg(F.percentile_approx(F.col(value_col), ps, ACCURACY).alias("cuts")).first()
    cuts = row["cuts"] if row is not None else None
    return sorted(set(c for c in (cuts or []) if c is not None))


def values_below(df: DataFrame, value_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``rows_below`` (rows with a smaller non-NULL value) and ``rows_total`` (rows
    with a non-NULL value) to every row of ``df``. Rows with a NULL value get NULLs."""
    spark = df.sparkSession
    if ranges is None:
        ranges = max(DEFAULT_RANGES, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    counts = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    cuts = _cut_points(counts, value_col, ranges)
    if cuts:
        dtype = df.schema[value_col].dataType.simpleString()
        cut_arr = F.array(*[F.lit(c).cast(dtype) for c in cuts])
        rng = F.size(F.filter(cut_arr, lambda b: b < F.col(value_col)))
    else:
        rng = F.lit(0)
    counts = counts.withColumn("_range", rng)
    local = counts.withColumn(
        "_local_below",
        F.coalesce(
            F.sum("_c").over(
                Window.partitionBy("_range").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    # One row per range: its offset is the total of all earlier ranges.
    totals = counts.groupBy("_range").agg(F.sum("_c").alias("_range_rows"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_range_rows").over(Window.partitionBy()).alias("rows_total"),
    )
    ranked = local.join(F.broadcast(offsets), "_range").select(
        value_col,
        (F.col("_offset") + F.col("_local_below")).cast("bigint").alias("rows_below"),
        F.col("rows_total").cast("bigint"),
    )
    return df.join(ranked, value_col, "left")


def percent_rank(df: DataFrame, value_col: str, ranges: int | None = None) -> DataFrame:
    """``PERCENT_RANK`` by ascending value: rows below / (N - 1), 0 when N is 1.
    Adds ``percent_rank`` as an exact decimal and keeps ``rows_below``/``rows_total``."""
    r = values_below(df, value_col, ranges)
    frac = F.try_divide(F.col("rows_below").cast("decimal(19,0)"), (F.col("rows_total") - 1).cast("decimal(19,0)"))
    return r.withColumn(
        "percent_rank",
        F.when(F.col("rows_total") == 1, F.lit(0).cast("decimal(38,18)")).otherwise(frac.cast("decimal(38,18)")),
    )


def approx_percent_rank(df: DataFrame, value_col: str, grid: int = 1000, materialize: bool = True) -> DataFrame:
    """Approximate ``PERCENT_RANK`` from a quantile summary.

    The summary is read at ``grid`` evenly spread ranks, so with N rows the rank error is
    about N / (2 * grid) rows plus the summary's N / ACCURACY. Equal values
    always get equal ranks because the rank is a function of the value alone. The
    lookup is a binary search over the (bounded) grid, done map-side.
    """
    from pyspark.ml.feature import Bucketizer

    base = df.checkpoint(eager=True) if materialize else df
    n = base.filter(F.col(value_col).isNotNull()).count()
    if n == 0:
        return base.withColumn("percent_rank", F.lit(None).cast("decimal(38,18)"))
    ps = [j / grid for j in range(1, grid)]
    qs = base.agg(F.percentile_approx(F.col(value_col).cast("double"), ps, ACCURACY)
                  .alias("q")).first()["q"]
    # Distinct grid values u_1 < ... < u_m; for a value v in [u_b, u_b+1) the number of grid
    # points below v is lt[b] when v equals u_b and le[b] when it is larger.
    uniq = sorted(set(qs))
    lt = [sum(1 for q in qs if q < u) for u in uniq]
    le = [sum(1 for q in qs if q <= u) for u in uniq]
    splits = [float("-inf")] + uniq + [float("inf")]
    vd = "_pr_value"
    bucketed = Bucketizer(splits=splits, inputCol=vd, outputCol="_pr_bucket", handleInvalid="keep").transform(
        base.withColumn(vd, F.col(value_col).cast("double")))
    b = F.col("_pr_bucket").cast("int")

    def at(arr):
        return F.element_at(F.lit(arr), F.greatest(b, F.lit(1)))

    k = F.when(b == 0, F.lit(0)).when(F.col(vd) == at(uniq), at(lt)).otherwise(at(le))
    below = (k.cast("decimal(19,6)") + F.lit(0.5).cast("decimal(2,1)")) * F.lit(n).cast("decimal(19,0)") \
        / F.lit(grid).cast("decimal(19,0)")
    below = F.least(below, F.lit(n - 1).cast("decimal(19,0)"))
    frac = F.try_divide(below, F.lit(n - 1).cast("decimal(19,0)")) if n > 1 else F.lit(0)
    return bucketed.withColumn(
        "percent_rank", F.when(F.col(value_col).isNotNull(), frac.cast("decimal(38,18)"))
    ).drop(vd, "_pr_bucket")


def _bucket_of(pos, q, r):
    """NTILE bucket (1-based) of a 1-based sorted position, with q = N div n, r = N mod n:
    the first r buckets hold q + 1 rows, the rest q."""
    head = r * (q + 1)
    return F.when(pos <= head, F.ceil(pos / (q + 1))).otherwise(r + F.ceil((pos - head) / q)).cast("int")


def ntile_ranges(df: DataFrame, value_col: str, n: int = 100) -> DataFrame:
    """Least and greatest value of each non-empty ``NTILE(n)`` bucket over ascending
    ``value_col``: columns ``bucket``, ``min_value``, ``max_value``.

    Works on the histogram of distinct values; the ordered window over the histogram is
    one task, which is fine while the value has few distinct values.
    """
    hist = df.groupBy(value_col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select(
        value_col, "_c",
        F.sum("_c").over(w).alias("_end"),
        F.sum("_c").over(Window.partitionBy()).alias("_n"),
    )
    q = F.floor(F.col("_n") / n)
    r = F.col("_n") - q * n
    start = F.col("_end") - F.col("_c") + 1
    spans = hist.select(
        value_col,
        F.explode(F.sequence(_bucket_of(start, q, r), _bucket_of(F.col("_end"), q, r))).alias("bucket"),
    )
    return spans.groupBy("bucket").agg(F.min(value_col).alias("min_value"), F.max(value_col).alias("max_value"))


def approx_ntile_ranges(df: DataFrame, value_col: str, n: int = 100) -> DataFrame:
    """``NTILE(n)`` bucket ranges read off a quantile summary at each bucket's first and
    last position; rank error about N / ACCURACY. Only N reaches the driver."""
    total = df.filter(F.col(value_col).isNotNull()).count()
    spark = df.sparkSession
    if total == 0:
        return spark.createDataFrame([], f"bucket int, min_value {df.schema[value_col].dataType.simpleString()}, "
                                         f"max_value {df.schema[value_col].dataType.simpleString()}")
    q, r = divmod(total, n)
    firsts, lasts = [], []
    for b in range(1, min(n, total) + 1):
        firsts.append((b - 1) * q + min(b - 1, r) + 1)
        lasts.append(b * q + min(b, r))
    ps = [(p - 0.5) / total for p in firsts + lasts]
    m = len(firsts)
    qs = df.agg(F.percentile_approx(F.col(value_col), ps, ACCURACY).alias("q"))
    return qs.select(
        F.explode(F.sequence(F.lit(1), F.lit(m))).alias("bucket"), "q"
    ).select(
        F.col("bucket").cast("int"),
        F.element_at("q", F.col("bucket")).alias("min_value"),
        F.element_at("q", F.col("bucket") + m).alias("max_value"),
    )
