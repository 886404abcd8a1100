"""Queries that split, sample and weight the labelled payments for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import IS_LABELLED, LABEL, NUMERIC_COLUMNS, ROW_ID, TIMESTAMP
from riskloom.operators import distributions, splits
from riskloom.operators.frames import select
from riskloom.queries.inputs import read_history


def _read_labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return select(
        read_history(spark, data_dir).filter(IS_LABELLED), [ROW_ID, LABEL, TIMESTAMP]
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled payment's chronological position and split: 70% train, 15% validation, 15% test."""
    split_df = splits.numbered_time_split(_read_labelled_payments(spark, data_dir))
    return select(split_df, [ROW_ID, "time_pos", "split_name", LABEL])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 70/15/15 split stratified by label, for data without usable timestamps."""
    return splits.with_stratified_split(
        _read_labelled_payments(spark, data_dir).drop(TIMESTAMP)
    )


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the training rows in the exact 30% sample used to compare candidate models."""
    return splits.with_exact_sample(
        splits.get_training_rows(_read_labelled_payments(spark, data_dir))
    ).drop(TIMESTAMP)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's position within its class and its cross-validation fold."""
    return splits.numbered_folds(
        splits.get_training_rows(_read_labelled_payments(spark, data_dir))
    ).drop(TIMESTAMP)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's weight under balanced class weighting and under 10x fraud weighting."""
    train_df = splits.get_training_rows(_read_labelled_payments(spark, data_dir))
    counts = splits.class_counts(train_df)
    return select(
        train_df,
        [ROW_ID, LABEL],
        balanced_weight=splits.row_weight(splits.class_weights("balanced", counts)),
        fraud_weight=splits.row_weight(splits.class_weights("fraud", counts)),
    )


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the numeric columns and fraud rate from the training split to the later splits."""
    return distributions.split_drift(
        splits.with_time_split(read_history(spark, data_dir)), [*NUMERIC_COLUMNS, LABEL]
    )
