"""Stage tables: intermediate outputs passed from one job to the next."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.frames import select
from riskloom.sources import storage
from riskloom.sources.csv_files import read_csv, write_csv

COMPLETE_MARKER = "_SUCCESS"
_WRITE_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Fitted preprocessing artifacts, stored in the stage directory. The leading underscore hides them from Spark's readers.
IMPUTER = "_imputer"
VOCABULARY = "_vocabulary.json"


def write_stage(
    df: DataFrame,
    path: str,
    file_format: Literal["parquet", "csv"] = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so that callers do not recompute ``df``."""
    if file_format == "csv":
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema, line_end="\n")
    writer = df.write.option(_WRITE_MARKER, True).mode("overwrite")
    writer.parquet(
        storage.check_overwritable(df.sparkSession, path),
        partitionBy=list(partition_by) or None,
    )
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return select(stored_df, df.columns) if partition_by else stored_df


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last write to ``path`` completed successfully."""
    return storage.exists(spark, f"{path}/{COMPLETE_MARKER}")


def copy_preprocessing_artifacts(
    spark: SparkSession, stage_path: str, target_path: str
) -> list[str]:
    """Copy a stage's imputer and vocabulary, if present, to ``target_path`` and return the copied names."""
    artifact_names = [
        name
        for name in (IMPUTER, VOCABULARY)
        if storage.exists(spark, f"{stage_path}/{name}")
    ]
    for name in artifact_names:
        storage.copy(spark, f"{stage_path}/{name}", f"{target_path}/{name}")
    return artifact_names
