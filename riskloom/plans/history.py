"""Jobs that incrementally merge uploads into persistent tables.

Each merge appends one batch to a ``BatchTable``. Merges are atomic and idempotent: an interrupted
merge leaves the table unchanged, and a rerun either completes it or finds no new records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import LABEL, PAYMENT_COLUMNS, RECORD_KEY, ROW_ID, TIMESTAMP
from riskloom.operators import cleaning
from riskloom.operators.features import (
    BEHAVIOUR_AGGREGATES,
    BEHAVIOUR_INPUTS,
    MAX_WINDOW_SPAN,
    with_behaviour_features,
)
from riskloom.operators.frames import select, with_columns
from riskloom.operators.joins import anti_join_existing
from riskloom.operators.trailing import TrailingAggregate, prune_history
from riskloom.plans.result import JobResult, publish_result
from riskloom.plans.uploads import UploadBatch
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.tables import read_payments
from riskloom.workspace import materialize

_SOURCE_KEY = ("origin", "source_id", "line_no")
# A row's customer and timestamp are immutable. Including them in the key enables predicate pushdown.
_FEATURE_KEY = (*_SOURCE_KEY, "customer_id", TIMESTAMP)


def init_history(spark: SparkSession, payments: str, table: str) -> JobResult:
    """Create the history table from the first record of each transaction, unless it already exists."""
    deduped_df = cleaning.dedupe_first(
        read_payments(spark, payments), ["transaction_id"]
    )
    typed_df = cleaning.flags_to_int(
        cleaning.coerce_numeric(cleaning.correct_categories(deduped_df))
    )
    initial_df = select(
        typed_df,
        [ROW_ID, *PAYMENT_COLUMNS],
        origin="'history'",
        upload_id="bigint(NULL)",
        line_no="bigint(NULL)",
    )
    history_table = BatchTable(spark, table, initial_df.schema)
    history_table.write(initial_df, 0)
    return publish_result(history_table.read(), table, started_from=payments)


def merge_uploads(
    spark: SparkSession, uploads: str, dictionary: str, table: str
) -> JobResult:
    """Insert transactions not yet in the history, keeping the earliest received record of each."""
    history_table = BatchTable.open(spark, table)
    existing_df = history_table.read()
    records_df = UploadBatch.read(spark, uploads, dictionary).cleaned()
    deduped_df = materialize(
        cleaning.dedupe_first(
            records_df, ["transaction_id"], ["received_at", *RECORD_KEY]
        )
    )
    provenance_exprs = {
        ROW_ID: "bigint(NULL)",
        LABEL: "int(NULL)",
        "origin": "'upload'",
    }
    new_df = with_columns(
        anti_join_existing(deduped_df, existing_df, "transaction_id"), provenance_exprs
    )
    inserted_df = history_table.write(
        select(new_df, existing_df.columns), history_table.next_batch()
    )
    return publish_result(history_table.read(), table, inserted=inserted_df.count())


def init_customer_features(spark: SparkSession, payments: str, table: str) -> JobResult:
    """Create the table of per-payment behaviour features, unless it already exists."""
    inputs_df = select(
        read_payments(spark, payments),
        BEHAVIOUR_INPUTS,
        origin="'history'",
        source_id=ROW_ID,
        line_no="0L",
    )
    features_df = with_columns(
        with_behaviour_features(inputs_df), {"change_kind": "'unchanged'"}
    )
    feature_table = BatchTable(spark, table, features_df.schema, _FEATURE_KEY)
    feature_table.write(features_df, 0)
    return publish_result(feature_table.read(), table, started_from=payments)


def refresh_customer_features(
    spark: SparkSession, uploads: str, dictionary: str, table: str
) -> JobResult:
    """Upsert features for newly uploaded records and for existing rows whose windows include them.

    Only the affected customers' rows around the new records' time range are reread, and only changed
    rows are written. ``change_kind`` is relative to the table's initial load.
    """
    feature_table = BatchTable.open(spark, table)
    existing_df = feature_table.read()
    records_df = select(
        UploadBatch.read(spark, uploads, dictionary).cleaned(),
        [*BEHAVIOUR_INPUTS, "line_no"],
        origin="'upload'",
        source_id="upload_id",
    )
    new_df = anti_join_existing(
        materialize(records_df), existing_df.filter("origin = 'upload'"), "source_id"
    )
    changes_df = feature_table.write(
        select(_changed_rows(existing_df, new_df), existing_df.columns),
        feature_table.next_batch(),
    )
    return publish_result(
        feature_table.read(),
        table,
        changes=dict(changes_df.groupBy("change_kind").count().collect()),
    )


def _changed_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    inputs_df = select(existing_df, [*_SOURCE_KEY, *BEHAVIOUR_INPUTS])
    pruned_df = prune_history(
        inputs_df, new_df, "customer_id", before=MAX_WINDOW_SPAN, after=MAX_WINDOW_SPAN
    )
    combined_df = pruned_df.unionByName(
        with_columns(new_df, {"is_added": "TRUE"}), allowMissingColumns=True
    )
    recomputed_df = with_behaviour_features(
        combined_df,
        [
            *BEHAVIOUR_AGGREGATES,
            TrailingAggregate("n_added", "count", MAX_WINDOW_SPAN, "is_added"),
        ],
    )
    changed_df = recomputed_df.filter("is_added OR n_added > 0")
    return with_columns(
        changed_df, {"change_kind": "IF(origin = 'upload', 'inserted', 'updated')"}
    )
