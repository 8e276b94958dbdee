"""Incrementally append new anchors to a feature table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from anchorline import schemas
from anchorline.operators.features import features_at
from anchorline.operators.measures import STANDARD_FEATURES, Feature
from anchorline.operators.timeline import distinct_anchors
from anchorline.sources import files, parquet_folders
from anchorline.sources.tables import as_table
from anchorline.sources.workspace import materialize


def append_new_anchors(
    anchors: DataFrame,
    sessions: DataFrame,
    path: str,
    run_no: int,
    features: Sequence[Feature] = STANDARD_FEATURES,
) -> DataFrame:
    """Append features for new distinct anchors, tagged with `run_no`, and return the table.

    New anchors are found by an anti join against the table, so a run can be retried after any
    failure. Existing files are not modified, and sessions are not read if there are no new anchors.
    """
    spark = anchors.sparkSession
    new_anchors = distinct_anchors(anchors)
    if files.exists(spark, path):
        existing = as_table(spark, path, schemas.EVENTS)
        new_anchors = materialize(
            new_anchors.join(existing, schemas.ANCHOR_KEY, "left_anti"), "new-anchors"
        )
        if new_anchors.isEmpty() and existing.inputFiles():
            return spark.read.parquet(path)
    new_rows = features_at(new_anchors, sessions, features).withColumn(
        "run_no", lit(run_no)
    )
    parquet_folders.append(new_rows, path)
    return as_table(spark, path, new_rows.schema)
