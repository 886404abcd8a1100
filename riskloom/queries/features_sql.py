"""DuckDB reference SQL for the feature and encoding queries."""

from riskloom.columns import CATEGORICAL_COLUMNS, FLAG_COLUMNS, NUMERIC_COLUMNS
from riskloom.queries.shared_sql import (
    HISTORY_CTES,
    SPLIT_CTES,
    WINDOW_FEATURES,
    cleaned,
    listed,
    unpivot_columns,
    with_features,
)

_FEATURE_CTES = f"WITH {HISTORY_CTES}, featured AS ({with_features('history')})"

BUILD_FEATURE_TABLE = f"""
{_FEATURE_CTES},
active AS (
    FROM ({unpivot_columns("history", CATEGORICAL_COLUMNS, "row_id")})
    QUALIFY value > min(value) OVER (PARTITION BY column_name))
SELECT row_id, txn_timestamp, is_fraud, txn_hour, txn_day_of_week, txn_day, txn_month, is_weekend,
    fee_pct, log_amount, {listed(WINDOW_FEATURES)},
    (SELECT coalesce(string_agg(column_name || '_' || value, '|' ORDER BY column_name), '')
     FROM active WHERE active.row_id = featured.row_id) AS indicators
FROM featured"""

CUSTOMER_VELOCITY = (
    f"{_FEATURE_CTES} SELECT row_id, {listed(WINDOW_FEATURES[:3])} FROM featured"
)

CUSTOMER_DEVICE_IP_COUNTS = (
    f"{_FEATURE_CTES} SELECT row_id, {listed(WINDOW_FEATURES[3:])} FROM featured"
)

SHARED_DEVICE_CUSTOMERS = f"""
WITH {HISTORY_CTES}
SELECT row_id,
    (SELECT count(DISTINCT customer_id) FROM history b WHERE b.device_id = a.device_id
     AND b.txn_timestamp BETWEEN a.txn_timestamp - INTERVAL 30 DAY AND a.txn_timestamp
    ) AS device_customers_30d,
    (SELECT count(*) FROM history b WHERE b.device_id = a.device_id
     AND b.txn_timestamp BETWEEN a.txn_timestamp - INTERVAL 24 HOUR AND a.txn_timestamp
    ) AS device_txn_count_24h,
    (SELECT count(DISTINCT customer_id) FROM history b WHERE b.ip_address = a.ip_address
     AND b.txn_timestamp BETWEEN a.txn_timestamp - INTERVAL 30 DAY AND a.txn_timestamp
    ) AS ip_customers_30d
FROM history a"""

_ENCODED_COLUMNS = (*CATEGORICAL_COLUMNS, "customer_id", "device_id", "ip_address")

LABEL_CODES = f"""
WITH {HISTORY_CTES}, levels AS ({unpivot_columns("history", _ENCODED_COLUMNS, value=f"coalesce({cleaned('{0}')}, 'nan')")})
SELECT column_name, value AS level_value,
    row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS level_code, count(*) AS n_rows
FROM levels GROUP BY column_name, value"""

ONE_HOT_CATEGORIES = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES},
slots AS (
    SELECT *, row_number() OVER (ORDER BY list_position({list(CATEGORICAL_COLUMNS)}, column_name), value) - 1 AS slot
    FROM (SELECT DISTINCT * FROM ({unpivot_columns("train", CATEGORICAL_COLUMNS)}) WHERE value IS NOT NULL))
SELECT row_id, {listed(CATEGORICAL_COLUMNS, "(max(slot) FILTER (column_name = '{0}'))::INT AS {0}_slot")},
    (SELECT count(*)::INT FROM slots) AS n_slots, (count(value) - count(slot))::INT AS n_unseen
FROM ({unpivot_columns("history", CATEGORICAL_COLUMNS, "row_id")}) LEFT JOIN slots USING (column_name, value)
GROUP BY row_id"""

_Z_SCORE = """({0} - (SELECT avg({0}) FROM train))
    / (SELECT CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END FROM train) AS {0}"""

STANDARDIZE_MEASURES = f"WITH {HISTORY_CTES}, {SPLIT_CTES} SELECT row_id, {listed(NUMERIC_COLUMNS, _Z_SCORE)} FROM history"

_MEDIAN_FILL_TEMPLATE = (
    "coalesce({0}::DOUBLE, (SELECT median({0}::DOUBLE) FROM train), 0) AS {0}"
)

MEDIAN_FILL = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES}
SELECT row_id, {listed((*NUMERIC_COLUMNS, *FLAG_COLUMNS), _MEDIAN_FILL_TEMPLATE)},
    {listed((*NUMERIC_COLUMNS, *FLAG_COLUMNS), "(history.{0} IS NULL)::INT", " + ")} AS n_filled
FROM history"""
