"""Numbered records of headed CSV files that Spark reads in pieces.

Where a record begins depends on every quote before it, since quoted text may hold line breaks. Each
piece of a file is therefore read as plain lines that note, from the start of the piece, whether an
odd number of quotes has passed, and how many lines began either way. The pieces' totals, one row
each, then tell which way a piece starts and how many records lie before it. Only records that
span lines are shuffled, to be joined again.

Quotes within quoted text are doubled. Records count from 1 over all files in the order of their
names; each file's header is left out. How the files are cut for reading changes nothing.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.tables import MISSING, restored_text, stored

_LINES = "file string, piece long, line string, even boolean, inside boolean, outer long, inner long"

# What the text of a value of each type looks like.
_FORMS = {T.IntegerType: r"^[+-]?[0-9]+$", T.LongType: r"^[+-]?[0-9]+$", T.BooleanType: "^(true|false)$"}


def _note_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line: whether its quotes pair up, whether an odd number of quotes lies between it
    and the start of its piece, and how many lines of its piece so far have an even (``outer``) and
    an odd number (``inner``) before them."""
    piece, odd, outer, inner = None, 0, 0, 0
    for batch in batches:
        files, starts, lines = batch.columns
        names, places = files.to_pylist(), starts.to_pylist()
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)
        cuts = [i for i in range(1, len(names)) if places[i] != places[i - 1] or names[i] != names[i - 1]]
        for start, end in zip([0, *cuts], [*cuts, len(names)], strict=True):
            if start == end:
                continue
            if piece != (names[start], places[start]):
                piece, odd, outer, inner = (names[start], places[start]), 0, 0, 0
            passed = odd + np.concatenate([[0], np.cumsum(quotes[start:end])])
            inside = passed[:-1] % 2 == 1
            outers, inners = outer + np.cumsum(~inside), inner + np.cumsum(inside)
            odd, outer, inner = int(passed[-1] % 2), int(outers[-1]), int(inners[-1])
            part = slice(start, end)
            yield pa.RecordBatch.from_pydict({
                "file": files[part], "piece": starts[part], "line": lines[part], "even": quotes[part] % 2 == 0,
                "inside": inside, "outer": outers, "inner": inners})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record_no`` and the text of every record of the files at ``path``, which must exist."""
    text = spark.read.option("lineSep", "\n").text(path)
    pieces = text.select("_metadata.file_path", "_metadata.file_block_start", "value")
    lines = stored(pieces.mapInArrow(_note_quotes, _LINES), "csv-lines")
    totals = lines.groupBy("file", "piece").agg(F.count_if(~F.col("even")).alias("odd"), F.max("outer").alias("outer"),
                                                F.max("inner").alias("inner"))
    # Windows over one row for each piece that was read.
    before = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    opened = totals.withColumn("open", F.coalesce(F.sum("odd").over(before) % 2 == 1, F.lit(False)))
    begun = F.when(F.col("open"), F.col("inner")).otherwise(F.col("outer"))
    earlier = Window.orderBy("file", "piece").rowsBetween(Window.unboundedPreceding, -1)
    placed = opened.select("file", "piece", "open", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("base"),
                           F.dense_rank().over(Window.orderBy("file")).alias("headers"))
    header = F.min("base").over(Window.partitionBy("file")) + 1
    placed = stored(placed.withColumn("header", header), "csv-pieces")

    record = F.col("base") + F.when(F.col("open"), F.col("inner")).otherwise(F.col("outer"))
    found = lines.join(placed, ["file", "piece"]).withColumn("record", record).filter("record > header").withColumn(
        "record_no", F.col("record") - F.col("headers"))
    single = (F.col("inside") == F.col("open")) & F.col("even")
    whole = found.filter(single).select("record_no", F.col("line").alias("record"))
    parts = F.sort_array(F.collect_list(F.struct("piece", (F.col("outer") + F.col("inner")).alias("place"), "line")))
    joined = found.filter(~single).groupBy("record_no").agg(parts.alias("parts")).select(
        "record_no", F.array_join(F.col("parts.line"), "\n").alias("record"))
    return whole.unionByName(joined)


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        fields = [next(csv.reader([record]), []) for record in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fields, pa.list_(pa.string()))],
                                         names=["record_no", "record", "fields"])


def _value(field: T.StructField, text: Column) -> tuple[Column, Column]:
    """A field's value, and whether its text is one. Only text can be empty; elsewhere that
    means missing."""
    if isinstance(field.dataType, T.StringType):
        return restored_text(text), F.lit(True)
    form = _FORMS.get(type(field.dataType))
    if isinstance(field.dataType, T.DecimalType):
        form = rf"^[+-]?[0-9]+(\.[0-9]{{1,{field.dataType.scale}}})?$"
    missing = text.isin(MISSING, "")
    value = F.when(~missing, text.try_cast(field.dataType))
    return value, missing | (value.isNotNull() & text.rlike(form))


def typed_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Split records into the columns of ``schema``. ``misfit`` says why a record has none: it has
    more or fewer fields, or one that is no value of its column's type; it is NULL for the others."""
    split = records.mapInArrow(_split, "record_no long, record string, fields array<string>")
    pairs = [(f, *_value(f, F.get("fields", F.lit(i)))) for i, f in enumerate(schema)]
    wrong = F.array_compact(F.array(*[F.when(~fits, F.lit(f.name)) for f, _, fits in pairs]))
    count = F.size("fields")
    misfit = F.when(count != len(schema), F.concat(count.cast("string"), F.lit(f" fields instead of {len(schema)}"))).when(
        F.size(wrong) > 0, F.concat(F.lit("no value of its type: "), F.array_join(wrong, ", ")))
    return split.select("record_no", "record", misfit.alias("misfit"), *[value.alias(f.name) for f, value, _ in pairs])


def read_numbered_csv(spark: SparkSession, path: str, schema: T.StructType, number: str) -> DataFrame:
    """All records of the files at ``path`` with a fixed schema, and their position as column
    ``number``. A record that does not fit the schema is an error."""
    found = typed_records(read_records(spark, path), schema)
    message = F.concat(F.lit("record "), F.col("record_no").cast("string"), F.lit(": "), F.col("misfit"))
    checked = F.when(F.col("misfit").isNull(), F.col("record_no")).otherwise(F.raise_error(message).cast("long"))
    return found.select(checked.alias(number), *schema.names)
