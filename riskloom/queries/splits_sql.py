"""DuckDB reference SQL for the split queries that do not use random sampling."""

from riskloom.columns import NUMERIC_COLUMNS
from riskloom.queries.shared_sql import HISTORY_CTES, SPLIT_CTES, unpivot_columns

TIME_SPLIT = f"WITH {HISTORY_CTES}, {SPLIT_CTES} SELECT row_id, time_pos, split_name, is_fraud FROM split"

STRATIFIED_FOLDS = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES}
SELECT row_id, is_fraud, row_number() OVER (PARTITION BY is_fraud ORDER BY time_pos) - 1 AS class_pos,
    (class_pos * 3 // count(*) OVER (PARTITION BY is_fraud))::INT AS fold_no
FROM train"""

CLASS_WEIGHTS = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES}
SELECT row_id, is_fraud, count(*) OVER () / (2 * count(*) OVER (PARTITION BY is_fraud)) AS balanced_weight,
    (1 + 9 * is_fraud)::DOUBLE AS fraud_weight
FROM train"""

SPLIT_DRIFT = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES}, cells AS ({unpivot_columns("split", (*NUMERIC_COLUMNS, "is_fraud"), "split_name")}),
base AS (
    SELECT column_name, avg(value) AS center,
        CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS unit
    FROM cells WHERE split_name = 'train' GROUP BY column_name)
SELECT split_name, column_name, count(*) AS n_rows, count(value) AS n_known, avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    (avg(value) - center) / unit * (split_name <> 'train')::INT + 0 AS mean_shift
FROM cells LEFT JOIN base USING (column_name) GROUP BY split_name, column_name, center, unit"""
