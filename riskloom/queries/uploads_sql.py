"""DuckDB reference SQL for the upload queries."""

from riskloom.columns import CATEGORICAL_COLUMNS, ID_COLUMNS, UNLABELLED_COLUMNS
from riskloom.queries.shared_sql import (
    FULL_FEATURES,
    HISTORY_CTES,
    LIGHT_FEATURES,
    HISTORY_AND_UPLOADS_CTE,
    UPLOAD_CTES,
    WINDOW_FEATURES,
    cleaned,
    listed,
    parse_number,
    build_scoring_ctes,
    with_features,
    with_row_features,
)

_ROW_FEATURES_CTE = (
    f"WITH RECURSIVE {UPLOAD_CTES}, light AS ({with_row_features('clean')})"
)
SCORED_UPLOADS_CTE = (
    f"{_ROW_FEATURES_CTE}, {build_scoring_ctes('light', LIGHT_FEATURES, 'deployed')}"
)

UPLOAD_SCHEMA_DIFF = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, name AS column_name, 'missing' AS status, name <> 'is_fraud' AS blocking
FROM headers, expected WHERE NOT list_contains(header, name)
UNION
SELECT upload_id, name, 'extra', FALSE FROM (SELECT upload_id, unnest(header) AS name FROM headers)
WHERE name <> '' AND name NOT IN (FROM expected)"""

UPLOAD_COLUMN_TYPES = f"""
WITH {UPLOAD_CTES},
named AS (SELECT DISTINCT upload_id, unnest(header) AS column_name FROM accepted),
cells AS (
    SELECT upload_id, column_name, {cleaned("fields[list_position(header, column_name)]")} AS value
    FROM named LEFT JOIN (FROM records WHERE NOT malformed) USING (upload_id) WHERE column_name <> '')
SELECT upload_id, column_name,
    CASE WHEN count(value) = 0 THEN 'empty' WHEN count(value) = count({parse_number("value")}) THEN 'numeric'
         WHEN bool_and(value IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS kind,
    count(value) AS n_values, count(value) - count({parse_number("value")}) AS n_not_numeric
FROM cells GROUP BY upload_id, column_name"""

INGEST_UPLOADS = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, c.file_name, CASE c.missing_columns WHEN '' THEN 'success' ELSE 'error' END AS status,
    c.missing_columns, count(*) FILTER (NOT malformed) AS n_records,
    count(*) FILTER (malformed) AS n_malformed
FROM checked c LEFT JOIN records USING (upload_id) GROUP BY ALL"""

CLEAN_UPLOADS = f"WITH {UPLOAD_CTES} SELECT upload_id, line_no, {listed(UNLABELLED_COLUMNS)} FROM clean"

UPLOAD_REJECTED_RECORDS = f"""
WITH {UPLOAD_CTES}
SELECT upload_id, line_no,
    CASE WHEN malformed THEN 'malformed'
         WHEN {cleaned("transaction_id")} IS NULL THEN 'missing_transaction_id'
         WHEN {cleaned("txn_timestamp")} IS NULL THEN 'missing_timestamp'
         ELSE 'invalid_timestamp' END AS reason, line_text
FROM records ANTI JOIN clean USING (upload_id, line_no)"""

UPLOAD_SCORING_FEATURES = f"""
{_ROW_FEATURES_CTE}
SELECT upload_id, line_no, transaction_id, txn_timestamp, txn_hour, txn_day_of_week, txn_month,
    new_device, location_mismatch
FROM light"""

SAVED_MODEL_ALIGNMENT = f"""
{_ROW_FEATURES_CTE},
inputs AS (
    SELECT model_name, f.feature_name, feature_pos::INT AS feature_pos,
        f.feature_name IN {list(LIGHT_FEATURES)} OR regexp_matches(f.feature_name, '^({"|".join(CATEGORICAL_COLUMNS)})_')
            AS supplied
    FROM (SELECT model_name, unnest(features) AS f, generate_subscripts(features, 1) AS feature_pos
          FROM saved_models)),
fed AS (
    SELECT inputs.*, row_id, CASE feature_name {listed(LIGHT_FEATURES, "WHEN '{0}' THEN {0}", " ")}
        ELSE list_contains([{listed(CATEGORICAL_COLUMNS, "'{0}_' || {0}")}], feature_name)::INT END AS value
    FROM inputs LEFT JOIN light ON supplied)
SELECT model_name, feature_name, feature_pos, supplied, count(row_id) FILTER (value IS NULL) AS n_filled,
    count(row_id) FILTER (value <> 0) AS n_nonzero
FROM fed GROUP BY ALL"""

SCORE_UPLOADS = f"""
{SCORED_UPLOADS_CTE}
SELECT upload_id, line_no, {listed(ID_COLUMNS)}, txn_timestamp, fraud_probability, fraud_prediction
FROM scored"""

SCORE_UPLOADS_WITH_HISTORY = f"""
WITH RECURSIVE {HISTORY_CTES}, {UPLOAD_CTES}, {HISTORY_AND_UPLOADS_CTE}, featured AS ({with_features("clean", "pool")}),
{build_scoring_ctes("featured", FULL_FEATURES, "deployed")}
SELECT upload_id, line_no, transaction_id, customer_id, txn_timestamp, {listed(WINDOW_FEATURES)},
    fraud_probability, fraud_prediction
FROM scored"""

UPLOAD_DASHBOARD = f"""
{SCORED_UPLOADS_CTE}
SELECT upload_id, file_name, count(line_no) AS n_scored, count(*) FILTER (fraud_prediction = 1) AS n_flagged,
    count(*) FILTER (fraud_prediction = 0) AS n_passed, avg(fraud_prediction) AS flagged_rate
FROM accepted LEFT JOIN scored USING (upload_id) GROUP BY ALL"""

UPLOAD_PREDICTION_PREVIEW = f"""
{SCORED_UPLOADS_CTE}
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY line_no))::INT AS preview_pos,
    line_no, transaction_id, fraud_probability, fraud_prediction
FROM scored QUALIFY preview_pos <= 5"""

PREDICTION_DISTRIBUTION = f"""
{SCORED_UPLOADS_CTE}
SELECT fraud_prediction, count(*) AS n_rows, count(*) / (SELECT count(*) FROM clean) AS share
FROM scored GROUP BY fraud_prediction"""

DAILY_REVIEW_QUEUE = f"""
{SCORED_UPLOADS_CTE},
ordered AS (
    SELECT *, received_at::DATE AS received_on,
        row_number() OVER (ORDER BY round(fraud_probability, 9) DESC, upload_id, line_no) AS place
    FROM scored),
once_each AS (FROM ordered QUALIFY place = min(place) OVER (PARTITION BY received_on, transaction_id))
SELECT received_on, (row_number() OVER (PARTITION BY received_on ORDER BY place))::INT AS queue_pos,
    upload_id, line_no, transaction_id, customer_id, fraud_probability
FROM once_each QUALIFY queue_pos <= 50"""

MERGE_UPLOADS_INTO_HISTORY = f"""
WITH {HISTORY_CTES}, {UPLOAD_CTES},
offered AS (
    SELECT 'history' AS origin, * FROM history
    UNION ALL BY NAME SELECT 'upload' AS origin, * EXCLUDE (row_id) FROM clean)
SELECT transaction_id, origin, row_id, upload_id, line_no, customer_id, txn_timestamp, amount_usd, fee,
    is_fraud
FROM offered
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY origin, row_id, received_at, upload_id, line_no) = 1"""

REFRESH_CUSTOMER_FEATURES = f"""
WITH {HISTORY_CTES}, {UPLOAD_CTES}, {HISTORY_AND_UPLOADS_CTE}, featured AS ({with_features("pool")})
SELECT CASE WHEN upload_id IS NULL THEN 'history' ELSE 'upload' END AS origin,
    coalesce(upload_id, row_id) AS source_id, coalesce(line_no, 0) AS line_no, {listed(WINDOW_FEATURES)},
    CASE WHEN upload_id IS NOT NULL THEN 'inserted'
         WHEN EXISTS (FROM clean b WHERE b.customer_id = a.customer_id AND b.txn_timestamp
                      BETWEEN a.txn_timestamp - INTERVAL 30 DAY AND a.txn_timestamp) THEN 'updated'
         ELSE 'unchanged' END AS change_kind
FROM featured a"""
