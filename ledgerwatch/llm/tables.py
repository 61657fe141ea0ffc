"""Reading documents and passing them to Python in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """The text of a document, a missing one being empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``max_bytes``, at least one row each, so that
    a task's memory does not follow the number of rows in a batch."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def keep_rows(docs: DataFrame, keys: dict[str, Column], kept: DataFrame) -> DataFrame:
    """The documents whose ``keys`` (column names of ``kept`` and their expressions over
    ``docs``) are listed in ``kept``, one for each entry; missing keys match each other."""
    names = {name: f"_keep_{name}" for name in keys}
    listed = kept.select(*[F.col(name).alias(f"{own}_") for name, own in names.items()])
    once = listed.distinct()
    keyed = docs.withColumns({names[name]: key for name, key in keys.items()})
    same = F.lit(True)
    for own in names.values():
        same = same & F.col(own).eqNullSafe(F.col(f"{own}_"))
    found = keyed.join(once, same, "left_semi")
    if listed.count() > once.count():  # repeated rows: drop all but one of each
        found = found.dropDuplicates(list(names.values()))
    return found.drop(*names.values())
