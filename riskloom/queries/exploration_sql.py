"""DuckDB reference SQL for the exploration queries."""

from riskloom.columns import NUMERIC_COLUMNS
from riskloom.queries.shared_sql import (
    EXPORT_CTES,
    FRAUD_AGGREGATES,
    HISTORY_CTES,
    WINDOW_FEATURES,
    correct_categories,
    with_null_row,
    unpivot_columns,
    with_features,
)

_PLOT_COLUMNS = ("amount_usd", "fee", "device_trust_score", "ip_risk_score")
_BOX_PLOT_COLUMNS = (*_PLOT_COLUMNS, "chargeback_history_count", "account_age_days")
_QUARTILES = "quantile_cont(value, 0.25) AS q1, median(value) AS q2, quantile_cont(value, 0.75) AS q3"

CHANNEL_FRAUD_ACTIVITY = f"""
WITH {EXPORT_CTES}, mended AS ({correct_categories("kept")}), active AS ({with_features("mended")})
SELECT *, (row_number() OVER (ORDER BY fraud_rate DESC NULLS LAST, channel))::INT AS rate_rank
FROM (SELECT channel, {FRAUD_AGGREGATES}, avg(txn_count_24h) AS avg_txn_count_24h
      FROM active WHERE channel IS NOT NULL GROUP BY channel)"""

EXPLORE_FRAUD_REPORT = f"""
WITH {HISTORY_CTES},
members(dimension, group_value, is_fraud) AS (
    SELECT 'overall', 'all', is_fraud FROM history
    UNION ALL SELECT 'is_fraud', is_fraud::TEXT, is_fraud FROM labelled
    UNION ALL SELECT 'channel', channel, is_fraud FROM history
    UNION ALL SELECT 'kyc_tier', kyc_tier, is_fraud FROM history
    UNION ALL SELECT 'home_country', upper(home_country), is_fraud FROM history
    UNION ALL SELECT 'txn_hour', hour(txn_timestamp)::TEXT, is_fraud FROM history
    UNION ALL SELECT 'txn_day_of_week', (isodow(txn_timestamp) - 1)::TEXT, is_fraud FROM history)
SELECT dimension, group_value, {FRAUD_AGGREGATES},
    count(*) FILTER (is_fraud IN (0, 1)) / nullif((SELECT count(*) FROM labelled), 0) AS labelled_share
FROM members WHERE group_value IS NOT NULL GROUP BY dimension, group_value"""

CLASS_BALANCE = f"""
WITH {HISTORY_CTES}
SELECT is_fraud, count(*) AS n_rows, count(*) / (SELECT count(*) FROM labelled) AS share
FROM labelled GROUP BY is_fraud"""

CORRIDOR_FRAUD_RATES = f"""
WITH {HISTORY_CTES}
SELECT date_trunc('month', txn_timestamp)::DATE AS month_start, source_currency, dest_currency,
    count(*) AS n_labelled, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
    coalesce(sum(amount_usd) FILTER (is_fraud = 1), 0) AS fraud_amount_usd,
    avg(corridor_risk) AS avg_corridor_risk
FROM labelled WHERE source_currency IS NOT NULL AND dest_currency IS NOT NULL GROUP BY ALL"""

BEHAVIOUR_BY_LABEL = f"""
WITH {HISTORY_CTES}, featured AS ({with_features("history")})
SELECT column_name AS feature_name, is_fraud, count(*) AS n_rows, avg(value) AS mean_value,
    {_QUARTILES}, max(value) AS max_value
FROM ({unpivot_columns("featured", WINDOW_FEATURES, "is_fraud")}) WHERE is_fraud IN (0, 1) GROUP BY ALL"""

NUMERIC_SUMMARY = f"""
WITH {HISTORY_CTES}
SELECT column_name, count(value) AS n_known, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM ({unpivot_columns(with_null_row("history"), (*NUMERIC_COLUMNS, "is_fraud"))}) GROUP BY column_name"""

MEASURE_HISTOGRAMS = f"""
WITH {HISTORY_CTES}, known AS (FROM ({unpivot_columns("history", _PLOT_COLUMNS)}) WHERE value IS NOT NULL),
shape AS (
    SELECT column_name, count(*) AS n, min(value) AS low, max(value) - min(value) AS extent, {_QUARTILES}
    FROM known GROUP BY column_name),
axes AS (
    SELECT *, CASE WHEN extent = 0 THEN 1 ELSE ceil(greatest(log2(n) + 1,
        least(extent / nullif(2 * (q3 - q1) / cbrt(n), 0), 2 * sqrt(n)))) END::INT AS k FROM shape),
binned AS (
    SELECT column_name, count(*) AS n_values,
        least(k - 1, floor((value - low) / nullif(extent, 0) * k + 1e-9)) AS bin_no
    FROM known JOIN axes USING (column_name) GROUP BY ALL)
SELECT column_name, bin_no::INT AS bin_no, low + extent * bin_no / k AS bin_lo,
    low + extent * (bin_no + 1) / k AS bin_hi, coalesce(n_values, 0) AS n_values
FROM (SELECT *, unnest(range(k)) AS bin_no FROM axes) LEFT JOIN binned USING (column_name, bin_no)"""

DENSITY_CURVES = f"""
WITH {HISTORY_CTES}, known AS (FROM ({unpivot_columns("history", _PLOT_COLUMNS)}) WHERE value IS NOT NULL),
axes AS (
    SELECT column_name, min(value) AS low, max(value) AS high,
        stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM known GROUP BY column_name HAVING low < high),
curves AS (
    SELECT column_name, point_no, low + (high - low) * point_no / 199 AS x_value, bandwidth,
        avg(exp(-pow((low + (high - low) * point_no / 199 - value) / bandwidth, 2) / 2))
            / (bandwidth * sqrt(2 * pi())) AS height
    FROM axes JOIN known USING (column_name), range(200) points(point_no)
    GROUP BY column_name, point_no, low, high, bandwidth)
SELECT column_name, point_no::INT AS point_no, x_value,
    CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, bandwidth
FROM curves"""

BOX_STATS_BY_LABEL = f"""
WITH {HISTORY_CTES}, known AS (FROM ({unpivot_columns("labelled", _BOX_PLOT_COLUMNS, "is_fraud")}) WHERE value IS NOT NULL),
boxes AS (SELECT column_name, is_fraud, {_QUARTILES} FROM known GROUP BY ALL),
placed AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM known JOIN boxes USING (column_name, is_fraud))
SELECT column_name, is_fraud, count(*) AS n_known, q1, q2, q3,
    least(q1, min(value) FILTER (inside)) AS whisker_lo,
    greatest(q3, max(value) FILTER (inside)) AS whisker_hi, count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY column_name, is_fraud, q1, q2, q3"""

EXPORT_CUSTOMER_TIMELINES = f"""
WITH {HISTORY_CTES}
SELECT row_id, row_number() OVER (ORDER BY customer_id NULLS LAST, txn_timestamp, row_id) AS sort_pos,
    customer_id, transaction_id, txn_timestamp
FROM history"""
