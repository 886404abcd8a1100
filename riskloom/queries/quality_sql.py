"""DuckDB reference SQL for the data quality queries on the export."""

from riskloom.columns import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, PAYMENT_COLUMNS
from riskloom.queries.shared_sql import (
    EXPORT_CTES,
    EXPORT_COLUMNS,
    cleaned,
    listed,
    correct_category_value,
    with_null_row,
    parse_number,
    unpivot_columns,
)

INGEST_TRAINING_EXPORT = f"WITH {EXPORT_CTES} FROM kept"

CLEANING_AUDIT = f"""
WITH {EXPORT_CTES}
SELECT count(*) AS rows_in, count(*) - count(txn_timestamp) AS invalid_timestamps,
    count(txn_timestamp) - (SELECT count(*) FROM usable) AS missing_keys,
    (SELECT count(*) FROM usable) - (SELECT count(*) FROM kept) AS duplicates,
    (SELECT count(*) FROM kept) AS rows_out
FROM typed_export"""

_SHAPE_AGGREGATES = f"""count(*) AS n_rows, {len(EXPORT_COLUMNS) + 1} AS n_columns,
    {listed(EXPORT_COLUMNS, "count(*) - count({0})", " + ")} AS n_missing"""

STAGE_SHAPES = f"""
WITH {EXPORT_CTES}
SELECT 'raw' AS stage_name, {_SHAPE_AGGREGATES} FROM payments_raw
UNION ALL SELECT 'typed', {_SHAPE_AGGREGATES} FROM typed_export
UNION ALL SELECT 'cleaned', {_SHAPE_AGGREGATES} FROM kept"""

DUPLICATE_TRANSACTIONS = f"""
WITH {EXPORT_CTES}
SELECT transaction_id, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
    count(*) - 1 AS n_duplicates, count(DISTINCT ({listed(PAYMENT_COLUMNS)})) AS n_versions
FROM usable GROUP BY transaction_id HAVING count(*) > 1"""

MISSING_VALUE_REPORT = f"""
WITH {EXPORT_CTES}, gaps AS ({unpivot_columns("kept", EXPORT_COLUMNS, value="count(*) - count({0})")})
SELECT column_name, value AS missing_count,
    100 * value / nullif((SELECT count(*) FROM kept), 0) AS missing_percent,
    (row_number() OVER (ORDER BY value DESC, column_name))::INT AS worst_rank,
    (sum(value) OVER ())::BIGINT AS total_missing, sum(value) OVER () = 0 AS ready
FROM gaps"""

TYPE_ANOMALIES = f"""
WITH cells AS ({unpivot_columns(with_null_row("payments_raw"), NUMERIC_COLUMNS, "row_id", cleaned("{0}"))}),
judged AS (SELECT *, {parse_number("value")} AS parsed FROM cells)
SELECT column_name, count(row_id) - count(value) AS n_missing, count(parsed) AS n_valid,
    count(value) - count(parsed) AS n_invalid,
    (SELECT value FROM judged WHERE column_name = j.column_name AND parsed IS NULL AND value IS NOT NULL
     GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS commonest_invalid
FROM judged j GROUP BY column_name"""

EXPORT_COLUMN_KINDS = f"""
WITH cells AS ({unpivot_columns(with_null_row("payments_raw"), EXPORT_COLUMNS, value=cleaned("{0}"))})
SELECT column_name,
    CASE WHEN count(value) = 0 THEN 'empty' WHEN count(value) = count({parse_number("value")}) THEN 'numeric'
         WHEN bool_and(value IN ('true', 'false')) THEN 'boolean' ELSE 'text' END AS kind,
    count(value) AS n_values, count(value) - count({parse_number("value")}) AS n_not_numeric
FROM cells GROUP BY column_name"""

CONSTANT_COLUMNS = f"""
WITH {EXPORT_CTES},
counts AS ({unpivot_columns("typed_export", EXPORT_COLUMNS, "count({0}) AS n_known", "count(DISTINCT {0})")})
SELECT column_name, n_known, value <= 1 AS is_constant,
    value <= 1 AND column_name NOT IN ('txn_timestamp', 'is_fraud') AS dropped
FROM counts"""

CATEGORY_SPELLINGS = f"""
WITH cells AS (SELECT *, {cleaned("value")} AS plain FROM ({unpivot_columns("payments_raw", CATEGORICAL_COLUMNS)}))
SELECT column_name, value AS raw_value, {correct_category_value("column_name", "plain")} AS corrected_value,
    corrected_value IS DISTINCT FROM plain AS typo_fixed, count(*) AS n_rows
FROM cells WHERE value IS NOT NULL GROUP BY column_name, value, plain"""

_NULL_IF_MISSING = """CASE WHEN {0} NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN',
    '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan',
    'null') THEN {0} END AS {0}"""

STAGE_CSV_ROUND_TRIP = (
    f"SELECT row_id, {listed(EXPORT_COLUMNS, _NULL_IF_MISSING)} FROM payments_raw"
)
