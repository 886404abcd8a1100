"""Queries for fraud rates and distributions in the payment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import (
    IS_LABELLED,
    KEY_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    ROW_ID,
    TIMESTAMP,
)
from riskloom.operators import distributions, fraud_rates
from riskloom.operators.cleaning import clean_export, correct_categories
from riskloom.operators.features import BEHAVIOUR_FEATURES, with_behaviour_features
from riskloom.operators.frames import select
from riskloom.plans.explore import (
    BOXED_MEASURES,
    PLOTTED_MEASURES,
    explore,
    export_timelines,
)
from riskloom.queries.inputs import open_data_folder, read_export, read_history
from riskloom.workspace import materialize, new_folder


def channel_fraud_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank channels in the raw export by fraud rate, with their average 24-hour customer transaction count."""
    raw_df = read_export(spark, data_dir)
    cleaned_df = clean_export(
        select(raw_df, [ROW_ID, *KEY_COLUMNS, "customer_id", "channel", LABEL])
    )
    return fraud_rates.channel_activity(
        materialize(cleaned_df.drop(ROW_ID, "transaction_id"))
    )


def explore_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates overall and by class, channel, KYC tier, country, hour and weekday, and write the report."""
    return explore(
        spark,
        open_data_folder(spark, data_dir).payments,
        new_folder(spark, "exploration"),
    ).table


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the labelled payments."""
    return fraud_rates.class_balance(read_history(spark, data_dir))


def corridor_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and total fraud amount per month and currency corridor."""
    return fraud_rates.corridor_fraud_rates(read_history(spark, data_dir))


def behaviour_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five rolling-window customer features by fraud label."""
    labelled_df = with_behaviour_features(read_history(spark, data_dir)).filter(
        IS_LABELLED
    )
    features_df = materialize(select(labelled_df, [LABEL, *BEHAVIOUR_FEATURES]))
    summary_df = distributions.summary_by_label(features_df, BEHAVIOUR_FEATURES)
    return summary_df.withColumnRenamed("column_name", "feature_name")


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for the numeric columns and label."""
    return distributions.numeric_summary(
        read_history(spark, data_dir), [*NUMERIC_COLUMNS, LABEL]
    )


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns in a single pass, using approximate quartiles."""
    summary_df = distributions.numeric_summary(
        read_history(spark, data_dir), NUMERIC_COLUMNS, exact=False
    )
    return summary_df.drop("std_value")


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms for amount, fee, device trust score and IP risk score."""
    return distributions.histograms(read_history(spark, data_dir), PLOTTED_MEASURES)


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Gaussian kernel density estimates for amount, fee, device trust score and IP risk score."""
    return distributions.density_curves(read_history(spark, data_dir), PLOTTED_MEASURES)


def approx_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned kernel density estimates for all numeric columns, with error within 1% of each curve's peak."""
    curves_df = distributions.density_curves(
        read_history(spark, data_dir), NUMERIC_COLUMNS, exact=False
    )
    return select(
        curves_df, ["column_name", "point_no", "x_value", "bandwidth", "density"]
    )


def box_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for six numeric columns by fraud label."""
    return distributions.box_stats(read_history(spark, data_dir), BOXED_MEASURES)


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics by channel and label, using approximate quartiles."""
    labelled_df = correct_categories(read_history(spark, data_dir).filter(IS_LABELLED))
    return distributions.approx_box_stats(
        labelled_df, BOXED_MEASURES, ["channel", LABEL]
    )


def export_customer_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments sorted by customer and timestamp, and return each payment's sort position."""
    result = export_timelines(
        spark,
        open_data_folder(spark, data_dir).payments,
        new_folder(spark, "timelines"),
    )
    return select(
        result.table, [ROW_ID, "sort_pos", "customer_id", "transaction_id", TIMESTAMP]
    )
