"""Shared SQL fragments for the DuckDB reference queries.

These favour simplicity, using self-joins, whole-table windows and recursion, and share no logic
with the Spark code they validate. The five input tables must be registered as views.
"""

from __future__ import annotations

from collections.abc import Sequence

from riskloom.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    UNLABELLED_COLUMNS,
)

EXPORT_COLUMNS = (*PAYMENT_COLUMNS, "source_system", "memo")
WINDOW_FEATURES = (
    "txn_count_24h",
    "txn_count_7d",
    "avg_amount_7d",
    "distinct_devices_30d",
    "distinct_ips_30d",
)
LIGHT_FEATURES = (
    *NUMERIC_COLUMNS,
    *FLAG_COLUMNS,
    "txn_hour",
    "txn_day_of_week",
    "txn_month",
)
FULL_FEATURES = (
    *LIGHT_FEATURES,
    "txn_day",
    "is_weekend",
    "fee_pct",
    "log_amount",
    *WINDOW_FEATURES,
)


def listed(items: Sequence[str], template: str = "{0}", separator: str = ", ") -> str:
    """Substitute each item into ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("{0}", item) for item in items)


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def cleaned(text: str) -> str:
    lowered = f"lower({strip_whitespace(text)})"
    return f"CASE WHEN {lowered} NOT IN ('', 'unknown', 'na', 'n/a', 'nan', 'null', 'none') THEN {lowered} END"


def correct_category_value(column: str, text: str) -> str:
    """Build SQL that fixes known category typos. ``column`` is a SQL expression for the column name."""
    return f"""CASE {column} || ':' || {text} WHEN 'channel:weeb' THEN 'web'
        WHEN 'kyc_tier:standrd' THEN 'standard' WHEN 'kyc_tier:enhancd' THEN 'enhanced'
        ELSE {text} END"""


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite(({value})::DOUBLE) THEN ({value})::DOUBLE END"


def parse_number(text: str) -> str:
    is_number = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')"
    return f"CASE WHEN {is_number} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def parse_flag(text: str) -> str:
    return f"""CASE WHEN {text} = 'true' OR {parse_number(text)} = 1 THEN 1
        WHEN {text} = 'false' OR {parse_number(text)} = 0 THEN 0 END"""


def parse_timestamp(text: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    timestamp_pattern = (
        rf"(19|20|21)\d\d-\d\d-\d\d([ t]{time_pattern}(z|[+-]\d\d:[0-5]\d)?)?"
    )
    local_timestamp = (
        rf"replace(regexp_replace({text}, '(z|[+-]\d\d:\d\d)$', ''), 't', ' ')"
    )
    minutes = f"(try_cast({text}[-5:-4] AS INT) * 60 + try_cast({text}[-2:] AS INT))"
    offset = (
        f"CASE WHEN length({text}) = 10 THEN 0 WHEN {text}[-6] = '+' THEN {minutes}"
    )
    offset += f" WHEN {text}[-6] = '-' THEN -{minutes} ELSE 0 END"
    return f"""CASE WHEN regexp_full_match({text}, '{timestamp_pattern}') AND abs({offset}) <= 18 * 60
        THEN try_cast({local_timestamp} AS TIMESTAMP) - to_minutes({offset}) END"""


def cast_columns(source: str, keys: str, columns: Sequence[str]) -> str:
    parsers = {
        "txn_timestamp": parse_timestamp,
        **dict.fromkeys(NUMERIC_COLUMNS, parse_number),
    }
    parsers |= dict.fromkeys((*FLAG_COLUMNS, "is_fraud"), parse_flag)
    return f"""SELECT {keys}, {", ".join(f"{parsers.get(c, str)(c)} AS {c}" for c in columns)}
        FROM (SELECT {keys}, {", ".join(f"{cleaned(c)} AS {c}" for c in columns)} FROM {source})"""


def correct_categories(source: str) -> str:
    categories = ", ".join(
        f"{correct_category_value(repr(c), cleaned(c))} AS {c}"
        for c in CATEGORICAL_COLUMNS
    )
    return f"SELECT * REPLACE ({categories}) FROM {source}"


def unpivot_columns(
    source: str, columns: Sequence[str], id_columns: str = "", value: str = "{0}"
) -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    template = f"SELECT {id_columns + ', ' if id_columns else ''}'{{0}}' AS column_name, {value} AS value FROM {source}"
    return listed(columns, template, "\nUNION ALL ")


def with_null_row(source: str) -> str:
    """Append an all-null row to ``source`` so that every column is reported even for empty input."""
    return f"(FROM {source} UNION ALL BY NAME SELECT NULL AS row_id)"


EXPORT_CTES = f"""
typed_export AS ({cast_columns("payments_raw", "row_id", EXPORT_COLUMNS)}),
usable AS (FROM typed_export WHERE txn_timestamp IS NOT NULL AND transaction_id IS NOT NULL),
kept AS (FROM usable QUALIFY row_id = min(row_id) OVER (PARTITION BY transaction_id))"""

HISTORY_CTES = f"""
history AS (
    SELECT row_id, {listed(ID_COLUMNS)}, make_timestamp(epoch_us(txn_timestamp)) AS txn_timestamp,
        {listed(CATEGORICAL_COLUMNS)}, {listed(NUMERIC_COLUMNS, finite_or_null("{0}") + " AS {0}")},
        {listed(FLAG_COLUMNS, "{0}::INT AS {0}")}, is_fraud
    FROM ({correct_categories("payments")})),
labelled AS (FROM history WHERE is_fraud IN (0, 1))"""

SPLIT_CTES = """
split AS (
    SELECT *, row_number() OVER (ORDER BY txn_timestamp, row_id) AS time_pos,
        CASE WHEN time_pos <= floor(count(*) OVER () * 0.70::DOUBLE) THEN 'train'
             WHEN time_pos <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'validation'
             ELSE 'test' END AS split_name
    FROM labelled),
train AS (FROM split WHERE split_name = 'train')"""

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_FIELD_PROJECTIONS = listed(
    UNLABELLED_COLUMNS, "fields[list_position(header, '{0}')] AS {0}"
)

UPLOAD_CTES = rf"""
expected AS (
    SELECT DISTINCT {strip_whitespace("column_name")} AS name FROM data_dictionary WHERE name <> ''),
files AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM uploads),
lines AS (
    SELECT upload_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line_text
    FROM (SELECT upload_id,
              regexp_split_to_array(regexp_replace(csv_text, '^\x{{feff}}', ''), '\r?\n') AS parts
          FROM files)),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN},)+') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-3], '""', '"') ELSE f[:-2] END
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},')] END AS fields
    FROM lines WHERE line_text <> ''),
headers AS (
    SELECT f.upload_id, file_name, received_at, coalesce(fields, []) AS header
    FROM files f LEFT JOIN parsed p ON p.upload_id = f.upload_id AND line_no = 1),
checked AS (
    SELECT *, (SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM expected
               WHERE name <> 'is_fraud' AND NOT list_contains(header, name)) AS missing_columns
    FROM headers),
accepted AS (FROM checked WHERE missing_columns = ''),
records AS (
    SELECT *, fields IS NULL OR len(fields) <> len(header) AS malformed, {_FIELD_PROJECTIONS}
    FROM parsed JOIN accepted USING (upload_id) WHERE line_no > 1),
typed_records AS (
    {cast_columns("records WHERE NOT malformed", "upload_id, line_no, received_at", UNLABELLED_COLUMNS)}),
clean AS (
    SELECT -row_number() OVER (ORDER BY upload_id, line_no) AS row_id, *
    FROM ({correct_categories("typed_records")})
    WHERE txn_timestamp IS NOT NULL AND transaction_id IS NOT NULL)"""

HISTORY_AND_UPLOADS_CTE = """
pool AS (FROM history UNION ALL BY NAME FROM clean)"""


def with_row_features(source: str) -> str:
    return f"""SELECT *, hour(txn_timestamp)::INT AS txn_hour,
        (isodow(txn_timestamp) - 1)::INT AS txn_day_of_week, day(txn_timestamp)::INT AS txn_day,
        month(txn_timestamp)::INT AS txn_month, (isodow(txn_timestamp) > 5)::INT AS is_weekend,
        {finite_or_null("fee / (amount_usd + 0.000001)")} AS fee_pct,
        CASE WHEN amount_usd > -1 THEN ln(1 + amount_usd) END AS log_amount
        FROM {source}"""


def with_features(
    source: str, window_source: str | None = None, join_condition: str = "TRUE"
) -> str:
    """Add all derived features to ``source`` (``a``); windows cover rows ``b`` matching ``join_condition``."""
    lookback = "b.txn_timestamp >= a.txn_timestamp - INTERVAL"
    return f"""FROM ({with_row_features(source)}) JOIN (
        SELECT a.row_id,
            count(b.row_id) FILTER ({lookback} 24 HOUR) AS txn_count_24h,
            count(b.row_id) FILTER ({lookback} 7 DAY) AS txn_count_7d,
            coalesce(avg(b.amount_usd) FILTER ({lookback} 7 DAY), 0) AS avg_amount_7d,
            count(DISTINCT b.device_id) AS distinct_devices_30d,
            count(DISTINCT b.ip_address) AS distinct_ips_30d
        FROM {source} a LEFT JOIN {window_source or source} b ON a.customer_id = b.customer_id
            AND {lookback} 30 DAY AND b.txn_timestamp <= a.txn_timestamp AND {join_condition}
        GROUP BY a.row_id) USING (row_id)"""


def build_scoring_ctes(
    source: str,
    feature_columns: Sequence[str],
    model: str | None = None,
    name: str = "scored",
) -> str:
    """Build CTEs that score ``source`` with one saved model (default: all). The final CTE is ``name``."""
    feature_cases = listed(
        feature_columns,
        "WHEN f.feature_name = '{0}' THEN coalesce({0}, f.fill_value)",
        " ",
    )
    one_hot_names = listed(CATEGORICAL_COLUMNS, "'{0}_' || {0}")
    return f"""
{name}_models AS (
    FROM saved_models WHERE len(features) > 0 AND {f"model_name = '{model}'" if model else "TRUE"}),
{name}_nodes AS (SELECT model_name, unnest(nodes, recursive := TRUE) FROM {name}_models),
{name}_inputs AS MATERIALIZED (
    SELECT row_id, f.*,
        CASE {feature_cases} WHEN list_contains([{one_hot_names}], f.feature_name) THEN 1 ELSE 0 END AS x
    FROM {source}, (SELECT model_name, unnest(features, recursive := TRUE) FROM {name}_models) f),
{name}_walk AS (
    SELECT row_id, n.* FROM {source}, {name}_nodes n WHERE node_no = 0
    UNION ALL
    SELECT w.row_id, n.* FROM (
        SELECT row_id, model_name, tree_no, CASE WHEN x <= threshold THEN left_no ELSE right_no END AS node_no
        FROM {name}_walk LEFT JOIN {name}_inputs USING (row_id, model_name, feature_name)
        WHERE feature_name IS NOT NULL) w
    LEFT JOIN {name}_nodes n USING (model_name, tree_no, node_no)),
{name}_terms AS (
    SELECT row_id, model_name, weight * (x - center) / spread AS term FROM {name}_inputs
    UNION ALL SELECT row_id, model_name, leaf_value FROM {name}_walk WHERE feature_name IS NULL),
{name} AS (
    SELECT *, (fraud_probability >= 0.5)::INT AS fraud_prediction FROM {source} JOIN (
        SELECT row_id, model_name, CASE WHEN model_family = 'forest' THEN avg(term)
            ELSE 1 / (1 + exp(-intercept - sum(term))) END AS fraud_probability
        FROM {name}_terms JOIN {name}_models USING (model_name)
        GROUP BY row_id, model_name, model_family, intercept) USING (row_id))"""


def decision_metrics(tp: str, fp: str, fn: str) -> str:
    return f"""
        coalesce({tp} / nullif({tp} + {fp}, 0), 0) AS precision_score,
        coalesce({tp} / nullif({tp} + {fn}, 0), 0) AS recall_score,
        coalesce(2 * {tp} / nullif(2 * {tp} + {fp} + {fn}, 0), 0) AS f1_score"""


def build_metrics_query(source: str, group_by: Sequence[str] = ()) -> str:
    """Build the metrics query for the ``score`` column, with rank-based ROC AUC and row-wise average precision."""
    partition_clause = f"PARTITION BY {listed(group_by)}" if group_by else ""
    threshold_metrics = decision_metrics(
        "count(*) FILTER (score >= 0.5 AND is_fraud = 1)",
        "count(*) FILTER (score >= 0.5 AND is_fraud = 0)",
        "count(*) FILTER (score < 0.5 AND is_fraud = 1)",
    )
    return f"""SELECT {listed(group_by, "{0}, ", "")}count(*) AS n_rows,
        count(*) FILTER (is_fraud = 1) AS n_fraud,
        (sum(mid_rank) FILTER (is_fraud = 1) - n_fraud * (n_fraud + 1) / 2)
            / nullif(n_fraud * (n_rows - n_fraud), 0) AS roc_auc,
        avg(precision_here) FILTER (is_fraud = 1) AS pr_auc, {threshold_metrics}
    FROM (SELECT *, avg(is_fraud) OVER ({partition_clause} ORDER BY score DESC) AS precision_here,
              (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM {source} WHERE is_fraud IN (0, 1) AND score IS NOT NULL
          WINDOW rising AS ({partition_clause} ORDER BY score))
    {f"GROUP BY {listed(group_by)}" if group_by else ""}"""


FRAUD_AGGREGATES = """count(*) AS n_rows, count(*) FILTER (is_fraud IN (0, 1)) AS n_labelled,
    count(*) FILTER (is_fraud = 1) AS n_fraud, avg(is_fraud) FILTER (is_fraud IN (0, 1)) AS fraud_rate"""
