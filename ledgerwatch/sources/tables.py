"""Input tables, output locations and table writers.

Inputs are Parquet tables named ``<name>.parquet`` in one folder. Every reader applies the
table's explicit schema, so a missing or mistyped input fails at once instead of
being inferred. Outputs go under a warehouse folder: the caller's ``output_dir``, else
the session setting ``spark.ledgerwatch.warehouse.dir``, else ``ledgerwatch`` inside the
shared folder named by ``spark.checkpoint.dir``.

Every write adds a version of its table and removes nothing: readers take the newest
complete one, and old versions are the operator's to clear.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerwatch import schemas

INPUT_SCHEMAS = {
    "txn_feed": schemas.FEED_SCHEMA,
    "case_updates": schemas.CASE_UPDATES_SCHEMA,
    "insight_requests": schemas.INSIGHT_REQUESTS_SCHEMA,
    "type_dim": schemas.TYPE_DIM_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema; a missing table is an error."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return path.rstrip("/")


def warehouse_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Root folder of the tables this library writes."""
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get("spark.ledgerwatch.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return shared_dir(spark) + "/ledgerwatch"


def shared_path(spark: SparkSession, name: str) -> str:
    """A new folder name, never used before, for intermediate data on shared storage."""
    return f"{shared_dir(spark)}/intermediate/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _new_version() -> str:
    """A version name that sorts behind all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _publish(df: DataFrame, path: str, write: Callable[[DataFrameWriter, str], None]) -> str:
    """Write ``df`` to a new folder under ``path``, then list that folder as the newest version.
    A write that stops part-way is never listed, and earlier versions stay."""
    version = _new_version()
    write(df.write, f"{path}/data/{version}")
    (df.sparkSession.range(0, 1, 1, 1).select(F.lit(version).alias("version"))
     .write.parquet(f"{path}/versions/{version}"))
    return f"{path}/data/{version}"


def newest_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of the table at ``path``."""
    listed = spark.read.schema("version string").option("recursiveFileLookup", "true").parquet(f"{path}/versions")
    return f"{path}/data/{listed.agg(F.max('version')).first()[0]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return it as written."""
    return df.sparkSession.read.schema(df.schema).parquet(_publish(df, path, DataFrameWriter.parquet))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by :func:`write_table`."""
    return spark.read.parquet(newest_version(spark, path))


_MANIFEST = "manifest string, name string, path string"


class TableSet:
    """Tables under one folder that change together.

    New versions are written first and count for nothing until :meth:`publish` names them, with
    the current versions of the other tables, in one manifest. A manifest is a single file, so
    readers see all of a change or none of it, and a writer that fails or stops leaves the
    earlier set current. A reader keeps to the manifest that it opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.written: dict[str, str] = {}

    def manifests(self) -> dict[str, dict[str, str]]:
        """All manifests, oldest first: the folder of each table by name."""
        try:
            rows = (self.spark.read.schema(_MANIFEST)
                    .option("recursiveFileLookup", "true").parquet(f"{self.folder}/manifests").collect())
        except AnalysisException:  # nothing has been published yet
            return {}
        found: dict[str, dict[str, str]] = {name: {} for name in sorted({r.manifest for r in rows})}
        for r in rows:
            found[r.manifest][r.name] = f"{self.folder}/{r.path}"
        return found

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table's next version and return it as written."""
        path = f"{name}/data/{_new_version()}"
        df.write.parquet(f"{self.folder}/{path}")
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{path}")

    def write_parts(self, name: str, df: DataFrame, column: str, parts: list[int]) -> None:
        """Write the next version of some parts of a table that is kept in parts, each of which is a
        table of the set. ``df`` holds the rows of these parts alone, none of them empty."""
        path = f"{name}/data/{_new_version()}"
        df.repartition(column).write.partitionBy(column).parquet(f"{self.folder}/{path}")
        self.written |= {f"{name}/{part}": f"{path}/{column}={part}" for part in parts}

    def publish(self) -> str:
        """Make everything written since the last call current and return the manifest's name."""
        manifests = self.manifests()
        current = manifests[max(manifests)] if manifests else {}
        tables = {name: path.removeprefix(f"{self.folder}/") for name, path in current.items()} | self.written
        manifest = _new_version()
        rows = self.spark.createDataFrame([(manifest, *table) for table in sorted(tables.items())], _MANIFEST)
        rows.coalesce(1).write.parquet(f"{self.folder}/manifests/{manifest}")
        self.written = {}
        return manifest


#: A missing value in CSV files, as databases export it. A text that looks like it, with any number of
#: backslashes, is written with one more.
MISSING = "\\N"

# CSV options that keep text exactly as stored: no trimming, line breaks and quotes kept, and an
# empty string written as "".
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": MISSING,
    "escape": '"',
    "multiLine": "true",
}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in df.schema])


def exported_text(text: Column) -> Column:
    """A text as CSV files hold it."""
    return F.when(text.rlike(r"^\\+N$"), F.concat(F.lit("\\"), text)).otherwise(text)


def restored_text(text: Column) -> Column:
    """The text, or NULL, that a CSV field stands for."""
    return F.when(text.rlike(r"^\\\\+N$"), F.substr(text, F.lit(2))).when(text != MISSING, text)


def write_csv(df: DataFrame, path: str) -> str:
    """Make ``df`` the current version of the headed CSV file set at ``path``, in the frame's
    column order, and return the folder of that version."""
    return _publish(_texts(df, exported_text), path, lambda writer, folder: writer.options(**_CSV_OPTIONS).csv(folder))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current version of a file set written by :func:`write_csv`, with an explicit schema."""
    return _texts(spark.read.schema(schema).options(**_CSV_OPTIONS).csv(newest_version(spark, path)), restored_text)
