"""Helpers for reading query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import apply_defaults
from riskloom.sources.tables import DataFolder, read_payments_as_stored, read_payments


def open_data_folder(spark: SparkSession, data_dir: str) -> DataFolder:
    """Apply defaults for any unset session configs and return the table paths in ``data_dir``."""
    apply_defaults(spark)
    return DataFolder(data_dir)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment history."""
    return read_payments(spark, open_data_folder(spark, data_dir).payments)


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training export."""
    return read_payments_as_stored(spark, open_data_folder(spark, data_dir).export)
