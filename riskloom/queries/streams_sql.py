"""DuckDB reference SQL for the streaming output tables after all input is processed."""

from riskloom.queries.shared_sql import (
    EXPORT_CTES,
    FRAUD_AGGREGATES,
    FULL_FEATURES,
    HISTORY_CTES,
    HISTORY_AND_UPLOADS_CTE,
    UPLOAD_CTES,
    WINDOW_FEATURES,
    correct_categories,
    listed,
    build_scoring_ctes,
    with_features,
)
from riskloom.queries.uploads_sql import SCORED_UPLOADS_CTE

STREAM_INGEST_EXPORT = f"""
WITH {EXPORT_CTES}
SELECT transaction_id, row_id, n_copies, customer_id, txn_timestamp, channel, amount_usd, fee, is_fraud
FROM ({correct_categories("kept")})
JOIN (SELECT transaction_id, count(*) AS n_copies FROM usable GROUP BY ALL) USING (transaction_id)"""

STREAM_CHANNEL_FRAUD_RATES = f"""
WITH {HISTORY_CTES}
SELECT txn_timestamp::DATE AS txn_date, channel, {FRAUD_AGGREGATES}
FROM history WHERE channel IS NOT NULL GROUP BY ALL"""

STREAM_CUSTOMER_PROFILES = f"""
WITH {HISTORY_CTES}, featured AS ({with_features("history")})
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n_payments,
    txn_timestamp AS last_timestamp, {listed(WINDOW_FEATURES)}
FROM featured WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_timestamp DESC) = 1"""

SCORE_ARRIVALS_STREAM = f"""
{SCORED_UPLOADS_CTE}
SELECT upload_id, line_no, 'scored' AS status, NULL AS missing_columns, transaction_id,
    fraud_probability, fraud_prediction
FROM scored
UNION ALL
SELECT upload_id, 1, 'refused', missing_columns, NULL, NULL, NULL FROM checked WHERE missing_columns <> ''"""

STREAM_SCORING_MONITOR = f"""
{SCORED_UPLOADS_CTE}
SELECT c.received_at::DATE AS received_on, count(DISTINCT upload_id) AS n_uploads,
    count(*) FILTER (c.missing_columns <> '') AS n_refused, count(fraud_prediction) AS n_scored,
    count(malformed) - count(fraud_prediction) AS n_dropped,
    count(*) FILTER (fraud_prediction = 1) AS n_flagged, avg(fraud_prediction) AS flagged_rate
FROM checked c LEFT JOIN records USING (upload_id) LEFT JOIN scored USING (upload_id, line_no)
GROUP BY ALL"""


def _build_history_scoring_query(upload_condition: str) -> str:
    return f"""
WITH RECURSIVE {HISTORY_CTES}, {UPLOAD_CTES}, {HISTORY_AND_UPLOADS_CTE},
featured AS ({with_features("clean", "pool", f"(b.upload_id IS NULL OR {upload_condition})")}),
{build_scoring_ctes("featured", FULL_FEATURES, "deployed")}
SELECT upload_id, line_no, transaction_id, {listed(WINDOW_FEATURES)}, fraud_probability, fraud_prediction
FROM scored"""


STREAM_SCORE_WITH_HISTORY = _build_history_scoring_query("b.upload_id = a.upload_id")

# Assumes that micro-batches arrive in the order their files were received.
STREAM_SCORE_GROWING_HISTORY = _build_history_scoring_query(
    "(b.received_at, b.upload_id) <= (a.received_at, a.upload_id)"
)
