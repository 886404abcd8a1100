"""Payment column names, grouped by role, and library-wide defaults."""

from collections.abc import Container, Iterable

ROW_ID = "row_id"
TIMESTAMP = "txn_timestamp"
# Alternative name for the timestamp column in some source files.
TIMESTAMP_ALIAS = "timestamp"
LABEL = "is_fraud"

ID_COLUMNS = ("transaction_id", "customer_id", "device_id", "ip_address")
CATEGORICAL_COLUMNS = (
    "channel",
    "kyc_tier",
    "home_country",
    "source_currency",
    "dest_currency",
)
NUMERIC_COLUMNS = (
    "amount_usd",
    "fee",
    "exchange_rate_src_to_dest",
    "ip_risk_score",
    "device_trust_score",
    "risk_score_internal",
    "corridor_risk",
    "account_age_days",
    "chargeback_history_count",
    "txn_velocity_1h",
    "txn_velocity_24h",
)
FLAG_COLUMNS = ("new_device", "location_mismatch")

# Required to deduplicate payments and order them by time.
KEY_COLUMNS = ("transaction_id", TIMESTAMP)
# Composite key that identifies a record in an uploaded file.
RECORD_KEY = ("upload_id", "line_no")

UNLABELLED_COLUMNS = (
    *ID_COLUMNS,
    TIMESTAMP,
    *CATEGORICAL_COLUMNS,
    *NUMERIC_COLUMNS,
    *FLAG_COLUMNS,
)
PAYMENT_COLUMNS = (*UNLABELLED_COLUMNS, LABEL)

IS_LABELLED = f"{LABEL} IN (0, 1)"

SEED = 42
DECISION_THRESHOLD = 0.5


def resolve_timestamp_column(columns: Container[str]) -> str:
    """Return the name of the payment timestamp column, using the alias if only that is in ``columns``."""
    return (
        TIMESTAMP_ALIAS
        if TIMESTAMP_ALIAS in columns and TIMESTAMP not in columns
        else TIMESTAMP
    )


def existing_columns(requested: Iterable[str], available: Container[str]) -> list[str]:
    """Return the ``requested`` columns that are present in ``available``."""
    return [name for name in requested if name in available]
