"""CSV files: exact text both ways, and record numbers however the files are cut for reading."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import AnalysisException

from ledgerwatch import schemas
from ledgerwatch.sources import records
from ledgerwatch.sources import tables as io

SCHEMA = "a string, n int, b string"


def made_up_rows(count):
    """Rows with every kind of text that could be taken for something else."""
    rng = random.Random(3)
    texts = [None, "", "\\N", "\\\\N", "\\", "x", " padded ", "\t", "two\nlines", '"', '""', 'say "hi", he\nsaid\n\n', "a,b", "ünï 東京", "\r", "a\r\nb",
             "\n", "#", "back\\slash", "null", "'", '",\n"', "long " * 20]
    return [(rng.choice(texts), rng.choice([None, -1, 0, 7]), rng.choice(texts)) for _ in range(count)]


def test_text_comes_back_unchanged(spark, tmp_path):
    rows = made_up_rows(500)
    io.write_csv(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "t"))
    back = io.read_csv(spark, str(tmp_path / "t"), spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))


@pytest.mark.parametrize("piece_bytes", ["300", "128m"])
@pytest.mark.parametrize("files", [1, 3])
def test_records_are_numbered_however_files_are_cut(spark, tmp_path, piece_bytes, files):
    rows = made_up_rows(120)
    numbered = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], f"i int, {SCHEMA}")
    ordered = numbered.repartitionByRange(files, "i").sortWithinPartitions("i").drop("i")
    folder = io.write_csv(ordered, str(tmp_path / "t"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece_bytes)
    try:
        got = records.read_numbered_csv(spark, folder, ordered.schema, "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [tuple(r) for r in sorted(got)] == [(i, *row) for i, row in enumerate(rows, 1)]


def test_misfits_and_missing_files(spark, tmp_path):
    lines = ["a,n,b", "x,1,y", "x,1", "x,1,y,z", "x,1.5,y", "x,99999999999,y", "x,,", "\\N,\\N,\\N"]
    (tmp_path / "t.csv").write_text("\r\n".join(lines))
    schema = spark.createDataFrame([], SCHEMA).schema
    found = records.typed_records(records.read_records(spark, str(tmp_path / "t.csv")), schema).collect()
    assert [(r.record_no, r.misfit) for r in sorted(found)] == [
        (1, None), (2, "2 fields instead of 3"), (3, "4 fields instead of 3"), (4, "no value of its type: n"),
        (5, "no value of its type: n"), (6, None), (7, None)]
    assert [tuple(r)[3:] for r in sorted(found)][5:] == [("x", None, ""), (None, None, None)]
    with pytest.raises(Exception, match="record 2: 2 fields"):
        records.read_numbered_csv(spark, str(tmp_path / "t.csv"), schema, "line_no").collect()
    with pytest.raises(AnalysisException):
        records.read_numbered_csv(spark, str(tmp_path / "none.csv"), schemas.RAW_SCHEMA, "line_no")
