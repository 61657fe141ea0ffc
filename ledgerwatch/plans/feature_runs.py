"""Feature runs that write their engineered file.

The standard run validates while it writes: the per-column measures ride on the write
as observed metrics, so validation costs no second pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas
from ledgerwatch.plans import features
from ledgerwatch.sources import tables as io

log = logging.getLogger(__name__)

DATASET_CHECKS_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType()),
        T.StructField("missing_cells", T.LongType()),
        T.StructField("absent_features", T.ArrayType(T.StringType())),
    ]
)


def run_standard(t, folder: str) -> DataFrame:
    """Engineer the standard profile, write it as a headed CSV at ``<folder>/engineered``
    (as its new version), write the validation reports beside it and return the
    file as written."""
    spark = t.spark
    eng = t.eng
    missing = features.missing_features(eng)
    if missing:
        raise ValueError(f"engineered columns missing: {missing}")
    observed, obs = features.observed_validation(eng)
    missing_cells = sum((F.count_if(F.col(c).isNull()) for c in eng.columns), F.lit(0)).alias("__missing_cells")
    from pyspark.sql import Observation

    cells = Observation("dataset_checks")
    observed = observed.observe(cells, missing_cells, F.count(F.lit(1)).alias("__rows"))
    io.write_csv(observed, f"{folder}/engineered")
    metrics = obs.get
    report = features.report_from_metrics(spark, metrics, eng.columns)
    io.write_table(report, f"{folder}/validation")
    c = cells.get
    io.write_table(spark.createDataFrame([(c["__rows"], c["__missing_cells"], missing)], DATASET_CHECKS_SCHEMA),
                   f"{folder}/dataset_checks")
    for col in schemas.STANDARD_FEATURES:
        nulls, below, above = metrics[f"{col}__null"], metrics[f"{col}__below"], metrics[f"{col}__above"]
        if nulls or below or above:
            log.warning("feature %s: %s nulls, %s below range, %s above range", col, nulls, below, above)
    return io.read_csv(spark, f"{folder}/engineered", schemas.STANDARD_SCHEMA)


def run_extended(t, folder: str) -> DataFrame:
    """Engineer the extended profile into its own file at ``<folder>/engineered``."""
    eng = features.engineer_extended(t.feed)
    io.write_csv(eng, f"{folder}/engineered")
    return io.read_csv(t.spark, f"{folder}/engineered", schemas.EXTENDED_SCHEMA)
