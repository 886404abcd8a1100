"""Standalone jobs for the first stages of the scoring pipeline: ingestion, cleaning and light features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import TIMESTAMP
from riskloom.operators import uploads as parsing
from riskloom.operators.cleaning import parse_timestamps
from riskloom.operators.features import LIGHT_CALENDAR_PARTS, with_light_features
from riskloom.operators.profiling import count_invalid_timestamps
from riskloom.plans.result import JobResult, publish_result
from riskloom.sources.stages import write_stage
from riskloom.sources.tables import (
    read_payments_as_stored,
    read_dictionary,
    read_uploads,
)
from riskloom.workspace import run_concurrently


@dataclass(frozen=True)
class UploadBatch:
    """A batch of uploaded files with their expected columns and any additional timestamp formats."""

    deliveries: DataFrame
    expected: list[str]
    timestamp_formats: Sequence[str] = ()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        uploads: str,
        dictionary: str,
        timestamp_formats: Sequence[str] = (),
    ) -> UploadBatch:
        """Read the uploads and the data dictionary from the given paths."""
        return cls(
            read_uploads(spark, uploads),
            read_dictionary(spark, dictionary),
            timestamp_formats,
        )

    def headers(self) -> DataFrame:
        """Return one row per upload, listing its missing columns."""
        return parsing.check_headers(self.deliveries, self.expected)

    def records(self) -> DataFrame:
        """Return all records from accepted uploads, including malformed records."""
        return parsing.parse_records(self.deliveries, self.expected)

    def cleaned(self) -> DataFrame:
        """Return the typed records that are valid for scoring."""
        return parsing.clean_records(self.records(), self.timestamp_formats)

    def write_refusals(self, output: str) -> int:
        """Write rejected uploads and their missing columns to ``<output>/refused`` and return the row count."""
        return write_stage(
            parsing.get_rejected_uploads(self.deliveries, self.expected),
            f"{output}/refused",
        ).count()


def ingest_uploads(
    spark: SparkSession, uploads: str, dictionary: str, output: str
) -> JobResult:
    """Write the well-formed records from accepted uploads, without labels, and each upload's status."""
    batch = UploadBatch.read(spark, uploads, dictionary)
    records_df = write_stage(parsing.raw_records(batch.records()), f"{output}/records")
    status_df = write_stage(
        parsing.ingestion_status(batch.deliveries, batch.expected, records_df),
        f"{output}/status",
    )
    totals_df = status_df.selectExpr(
        "count(*) AS uploads",
        "count_if(status = 'error') AS refused_uploads",
        "coalesce(sum(n_records), 0) AS records",
        "coalesce(sum(n_malformed), 0) AS malformed_records",
    )
    return publish_result(status_df, output, **totals_df.first().asDict())


def clean_uploads(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    output: str,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Write the typed records that have a transaction ID and a valid timestamp."""
    batch = UploadBatch.read(spark, uploads, dictionary, timestamp_formats)
    cleaned_df, n_rejected = run_concurrently(
        spark,
        [
            lambda: write_stage(batch.cleaned(), f"{output}/records"),
            lambda: batch.write_refusals(output),
        ],
    )
    return publish_result(cleaned_df, output, refused_uploads=n_rejected)


def quarantine_records(
    spark: SparkSession,
    uploads: str,
    dictionary: str,
    output: str,
    timestamp_formats: Sequence[str] = (),
) -> JobResult:
    """Write the records dropped during cleaning, with their raw values and a rejection reason."""
    records_df = UploadBatch.read(spark, uploads, dictionary).records()
    rejected_df = write_stage(
        parsing.rejected_records(records_df, timestamp_formats), output
    )
    return publish_result(
        rejected_df,
        output,
        rejected=dict(rejected_df.groupBy("reason").count().collect()),
    )


def build_light_features(spark: SparkSession, cleaned: str, output: str) -> JobResult:
    """Write cleaned records with hour, weekday and month features and 0/1 flags.

    An unparseable timestamp indicates that the input has not been cleaned. In that case the job
    raises ``ValueError`` before modifying any existing output.
    """
    records_df = read_payments_as_stored(spark, cleaned)
    if n_invalid := count_invalid_timestamps(records_df):
        raise ValueError(
            f"{cleaned} holds {n_invalid} unreadable {TIMESTAMP} values; clean it first."
        )
    features_df = write_stage(with_light_features(parse_timestamps(records_df)), output)
    return publish_result(features_df, output, added_columns=LIGHT_CALENDAR_PARTS)
