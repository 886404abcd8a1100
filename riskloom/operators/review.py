"""Select scored transactions for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.columns import RECORD_KEY
from riskloom.functions.clock import utc_date
from riskloom.functions.sql import names
from riskloom.operators.cleaning import dedupe_first
from riskloom.operators.frames import select
from riskloom.operators.metrics import PROBABILITY, SCORE_DECIMALS
from riskloom.operators.ordering import top_rows

QUEUE_LENGTH = 50


def build_daily_review_queue(
    scored_df: DataFrame, queue_length: int = QUEUE_LENGTH
) -> DataFrame:
    """Return the highest-scoring transactions received on each UTC day, deduplicated within the day."""
    output_cols = [*RECORD_KEY, "transaction_id", "customer_id", PROBABILITY]
    candidates_df = select(
        scored_df,
        output_cols,
        received_on=utc_date("received_at"),
        priority=f"-round({PROBABILITY}, {SCORE_DECIMALS})",
    )
    order_by = ["priority", *RECORD_KEY]
    deduped_df = dedupe_first(
        candidates_df, ["received_on", "transaction_id"], order_by
    )
    queue_df = top_rows(
        deduped_df, queue_length, names(order_by), ["received_on"], "queue_pos"
    )
    return select(queue_df, ["received_on", "queue_pos", *output_cols])
