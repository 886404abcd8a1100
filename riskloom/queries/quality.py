"""Cleaning and data quality queries for the raw training export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import PAYMENT_COLUMNS, ROW_ID
from riskloom.functions.sql import literal
from riskloom.operators import cleaning, profiling
from riskloom.operators.frames import select, spread, union_all
from riskloom.plans.ingest import ingest_export, prune_export
from riskloom.queries.inputs import open_data_folder, read_export
from riskloom.sources.stages import write_stage
from riskloom.workspace import new_folder


def _payment_columns_first(df: DataFrame) -> DataFrame:
    return select(df, dict.fromkeys([ROW_ID, *PAYMENT_COLUMNS, *df.columns]))


def ingest_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the export, keeping the first row with a valid timestamp for each transaction."""
    data_folder = open_data_folder(spark, data_dir)
    result = ingest_export(
        spark, data_folder.export, data_folder.dictionary, new_folder(spark, "cleaned")
    )
    return _payment_columns_first(result.table)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each cleaning rule drops from the export and the rows that remain."""
    return profiling.cleaning_audit(read_export(spark, data_dir))


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, column and null counts for the raw, typed and cleaned stages of the export."""
    raw_df = read_export(spark, data_dir)
    stages = {
        "raw": raw_df,
        "typed": cleaning.cast_payment_columns(spread(raw_df)),
        "cleaned": cleaning.clean_export(raw_df),
    }
    return union_all(
        profiling.table_shape(df).selectExpr(f"{literal(name)} AS stage_name", "*")
        for name, df in stages.items()
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions in the export and report whether their values conflict."""
    return profiling.duplicate_transactions(spread(read_export(spark, data_dir)))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cleaned export's columns by missing value count and report whether it is ready for modelling."""
    return profiling.missing_report(cleaning.clean_export(read_export(spark, data_dir)))


def type_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, valid and unparseable values in each numeric column of the export."""
    return profiling.type_anomalies(spread(read_export(spark, data_dir)))


def export_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which string columns in the export can be cast to numeric or boolean without data loss."""
    raw_df = read_export(spark, data_dir)
    return profiling.text_kinds(spread(raw_df), cleaning.text_columns(raw_df))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report constant columns in the typed export and write the table without them."""
    return prune_export(
        spark, open_data_folder(spark, data_dir).export, new_folder(spark, "pruned")
    ).table


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw categorical value in the export with its corrected value."""
    return profiling.category_spellings(read_export(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each cleaned column to find those with too many values for one-hot encoding."""
    return profiling.approx_cardinality(
        cleaning.clean_text(spread(read_export(spark, data_dir)))
    )


def stage_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the export through a CSV stage. Missing-value tokens become null; other values are unchanged."""
    staged_df = write_stage(
        spread(read_export(spark, data_dir)), new_folder(spark, "csv-stage"), "csv"
    )
    return _payment_columns_first(staged_df)
