"""Ordered groups cut into chunks, so that no group, however large, is one task's work.

A running result over a large group is worked out within each chunk by itself; one row for each
group and chunk then carries what came before. Rows are dealt by ranges of the whole order, so a
group with a third of all rows simply has more chunks than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import stored


def in_chunks(rows: DataFrame, group: str, order: tuple[str, ...], chunks: int | None = None) -> DataFrame:
    """The rows with a ``chunk`` number that rises with the order within each group, stored so that it
    stays the same. Spark chooses the number of chunks unless it is given."""
    dealt = rows.repartitionByRange(chunks, group, *order) if chunks else rows.repartitionByRange(group, *order)
    return stored(dealt.withColumn("chunk", F.spark_partition_id()), "chunks")


def within_chunk(group: str, order: tuple[str, ...]) -> WindowSpec:
    return Window.partitionBy(group, "chunk").orderBy(*order)


def earlier_chunks(group: str, most: int | None = None) -> WindowSpec:
    """Over one row for each group and chunk: the chunks before, all or the last few."""
    return Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding if most is None else -most, -1)
