"""``describe``-style summaries of numeric columns.

Exact quartiles interpolate linearly at ``p * (n - 1)`` without putting values in order. A first
pass brackets each quartile between two approximate quantiles. Further passes count the values
in equal cells of each bracket and go on with the cell that holds the quartile, until its place
can hold one value only; that takes one or two passes as a rule. ``exact=False`` returns the
approximate quartiles of the first pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.operators.ranking import ACCURACY
from ledgerwatch.sources.tables import stored

QUARTILES = (0.25, 0.5, 0.75)
#: Half the width of a bracket, a few times the error of an approximate quantile.
MARGIN = 4 / ACCURACY
#: Cells that a pass cuts each bracket into.
CELLS = 4096
BRACKETS = [p + side for p in QUARTILES for side in (-MARGIN, MARGIN)]


def _stats(col: str, quantiles: Sequence[float]) -> Column:
    c = F.col(col)
    d = c.cast("double")
    return F.struct(
        F.lit(col).alias("column_name"),
        F.count(c).alias("count"),
        F.avg(d).alias("mean"),
        F.when(F.count(c) >= 2, F.stddev_samp(d)).alias("std"),
        F.min(d).alias("min"),
        F.percentile_approx(d, list(quantiles), ACCURACY).alias("q"),
        F.max(d).alias("max"),
    ).alias(col)


def _same_group(group_by: Sequence[str]) -> Column:
    same = F.col("v.column_name") == F.col("s.column_name")
    for c in group_by:
        same = same & F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}"))
    return same


def _narrowed(values: DataFrame, stats: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """``stats`` with each quartile's bracket in ``q`` narrowed by one count of all values, and
    ``done`` once every bracket holds just the one or two values that make its quartile.

    A bracket is cut into cells of equal width. Only the number of values in each cell, its least
    and its greatest are kept, so a column takes a few thousand rows whatever its size.
    """
    keys = [*group_by, "column_name"]
    value, brackets = F.col("value"), [(F.col("s.q")[i], F.col("s.q")[i + 1]) for i in range(0, len(BRACKETS), 2)]
    cell = F.lit(None).cast("long")
    for low, high in reversed(brackets):
        place = F.floor(F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0)) * CELLS)
        cell = F.when(value.between(low, high), place).otherwise(cell)
    passed = sum((F.when(value > high, 1).otherwise(0) for _, high in brackets), F.lit(0))
    cells = (
        values.alias("v").join(stats.alias("s"), _same_group(group_by))
        .groupBy(*[F.col(f"v.{k}") for k in keys], F.col("s.count").alias("count"), passed.alias("passed"), cell.alias("cell"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
    )
    before = Window.partitionBy(*keys).orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))

    def at(position: Column, side: str) -> tuple[Column, Column]:
        """The value at a position if it is the least or greatest of its cell, else the cell's
        end on the given side; and whether it is the value."""
        last = F.col("start") + F.col("n") - 1
        here = position.between(F.col("start"), last)
        found = F.when(position == F.col("start"), F.col("low")).when(position == last, F.col("high"))
        exact = found.isNotNull() | (F.col("low") == F.col("high"))
        return F.max(F.when(here, F.coalesce(found, F.col(side)))), F.max(F.when(here, exact))

    ends, exact = [], []
    for p in QUARTILES:
        position = F.lit(p) * (F.col("count") - 1)
        for place, side in ((F.floor(position), "low"), (F.ceil(position), "high")):
            end, is_value = at(place, side)
            ends.append(end)
            exact.append(is_value)
    found = cells.groupBy(*keys).agg(F.array(*ends).alias("ends"), F.forall(F.array(*exact), lambda x: x).alias("done"))
    rest = [c for c in stats.columns if c not in ("q", "done")]
    return stats.alias("s").join(found.alias("v"), _same_group(group_by), "left").select(
        *[f"s.{c}" for c in rest], F.col("v.ends").alias("q"), F.coalesce("v.done", F.lit(True)).alias("done"))


def _exact_quartiles(df: DataFrame, stats: DataFrame, columns: Sequence[str], group_by: Sequence[str]) -> DataFrame:
    """``stats`` with the brackets in ``q`` replaced by the exact quartiles."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    values = df.select(*group_by, F.explode(entries).alias("e")).select(*group_by, "e.*").filter("value IS NOT NULL")
    found = stats.withColumn("done", F.lit(False))
    while not found.filter(~F.col("done")).isEmpty():
        found = stored(_narrowed(values, found, group_by), "column-brackets")
    quartiles = []
    for i, p in enumerate(QUARTILES):
        low, high, position = F.col("q")[2 * i], F.col("q")[2 * i + 1], F.lit(p) * (F.col("count") - 1)
        quartiles.append(low + (high - low) * (position - F.floor(position)))
    return found.withColumn("q", F.array(*quartiles)).drop("done")


def describe(df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """One row per (group, column): count, mean, sample std, min, quartiles, max over the
    column's non-NULL values, all doubles except ``count``."""
    grouped = df.groupBy(*group_by).agg(*[_stats(c, BRACKETS if exact else QUARTILES) for c in columns])
    named = grouped.select(*group_by, F.explode(F.array(*[F.col(c) for c in columns])).alias("r"))
    stats = named.select(*group_by, "r.*")
    if exact:
        stats = _exact_quartiles(df, stored(stats, "column-stats"), columns, group_by)
    return stats.select(*group_by, "column_name", "count", "mean", "std", "min", F.col("q")[0].alias("q25"),
                        F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")
