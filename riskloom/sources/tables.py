"""Batch and streaming readers for the input tables of a payment service."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import TIMESTAMP, TIMESTAMP_ALIAS, resolve_timestamp_column
from riskloom.functions.cells import trim_whitespace
from riskloom.functions.sql import quote_identifier
from riskloom.operators.cleaning import drop_missing_keys, cast_payment_columns
from riskloom.operators.frames import select
from riskloom.sources import storage
from riskloom.sources.csv_files import CsvLayout, read_csv

PAYMENTS_SCHEMA = """
    row_id bigint, transaction_id string, customer_id string, device_id string, ip_address string,
    txn_timestamp timestamp, channel string, kyc_tier string, home_country string,
    source_currency string, dest_currency string, amount_usd double, fee double,
    exchange_rate_src_to_dest double, ip_risk_score double, device_trust_score double,
    risk_score_internal double, corridor_risk double, account_age_days bigint,
    chargeback_history_count bigint, txn_velocity_1h bigint, txn_velocity_24h bigint,
    new_device boolean, location_mismatch boolean, is_fraud int"""
UPLOADS_SCHEMA = (
    "upload_id bigint, file_name string, received_at timestamp, csv_text string"
)
_LANDED_AT = "_metadata.file_modification_time"

MAX_DICTIONARY_ROWS = 100_000
# The column of a CSV data dictionary that lists the expected column names.
DICTIONARY_CSV_COLUMN = "Column Name"


@dataclass(frozen=True)
class DataFolder:
    """Paths to the five input tables under a common root directory."""

    root: str

    @property
    def payments(self) -> str:
        """Path to the typed payment history."""
        return f"{self.root}/payments.parquet"

    @property
    def export(self) -> str:
        """Path to the raw training export, whose values are stored as strings."""
        return f"{self.root}/payments_raw.parquet"

    @property
    def uploads(self) -> str:
        """Path to the table of CSV files submitted for scoring, one row per upload."""
        return f"{self.root}/uploads.parquet"

    @property
    def dictionary(self) -> str:
        """Path to the data dictionary, which lists the expected columns of a payment file."""
        return f"{self.root}/data_dictionary.parquet"

    @property
    def models(self) -> str:
        """Path to the externally trained linear and tree models."""
        return f"{self.root}/saved_models.parquet"


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_payments_as_stored(
    spark: SparkSession, path: str, csv_layout: CsvLayout = CsvLayout()
) -> DataFrame:
    """Read a raw or typed payment table without enforcing a schema.

    A path that ends in ``.csv`` (a file, directory or glob) is read as strings, with a ``row_id`` in
    file order. Any other path is read as Parquet.
    """
    df = (
        read_csv(spark, path, numbered=True, **asdict(csv_layout))
        if _is_csv(path)
        else spark.read.parquet(path)
    )
    return (
        df.withColumnRenamed(TIMESTAMP_ALIAS, TIMESTAMP)
        if resolve_timestamp_column(df.columns) != TIMESTAMP
        else df
    )


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read cleaned payments. For CSV, which is untyped, cast the payment columns and drop rows with no timestamp."""
    df = read_payments_as_stored(spark, path)
    return (
        drop_missing_keys(cast_payment_columns(df), [TIMESTAMP])
        if _is_csv(path)
        else df
    )


def read_dictionary(spark: SparkSession, path: str) -> list[str]:
    """Return the expected column names, trimmed and sorted, from a Parquet or CSV data dictionary."""
    if _is_csv(path):
        df = read_csv(spark, path)
        column = DICTIONARY_CSV_COLUMN
    else:
        df = spark.read.schema("column_name string").parquet(path)
        column = "column_name"
    rows = df.selectExpr(trim_whitespace(quote_identifier(column))).take(
        MAX_DICTIONARY_ROWS + 1
    )
    if len(rows) > MAX_DICTIONARY_ROWS:
        raise ValueError(
            f"{path} has over {MAX_DICTIONARY_ROWS} rows; is it a data dictionary?"
        )
    return sorted({name for (name,) in rows if name})


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per uploaded file from a Parquet table or from CSV files (``inbox/*.csv``).

    ``landed_at`` is the source file's modification time, which determines processing order in a stream.
    """
    if _is_csv(path):
        return _files_to_uploads(spark.read.text(path, wholetext=True))
    return (
        spark.read.schema(UPLOADS_SCHEMA)
        .parquet(path)
        .selectExpr("*", f"{_LANDED_AT} AS landed_at")
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, picking up new files as they are added."""
    reader = spark.readStream.schema(schema).options(**_stream_options(files_per_batch))
    return reader.parquet(_to_stream_path(spark, path))


def stream_uploads(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read uploads as a stream, with the same schema as ``read_uploads``."""
    if _is_csv(path):
        reader = spark.readStream.options(**_stream_options(files_per_batch))
        return _files_to_uploads(
            reader.text(_to_stream_path(spark, path), wholetext=True)
        )
    return stream_table(spark, path, UPLOADS_SCHEMA, files_per_batch).selectExpr(
        "*", f"{_LANDED_AT} AS landed_at"
    )


def _files_to_uploads(files_df: DataFrame) -> DataFrame:
    return select(
        files_df,
        [],
        upload_id="xxhash64(_metadata.file_path)",
        file_name="_metadata.file_name",
        received_at=_LANDED_AT,
        csv_text="value",
        landed_at=_LANDED_AT,
    )


def _stream_options(files_per_batch: int | None) -> dict[str, int | str]:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    options = {"maxFileAge": "36500d"}
    return (
        options | {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else options
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file stream sources require a directory or glob."""
    if not storage.is_file(spark, path):
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
