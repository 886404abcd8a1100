"""DuckDB reference SQL for the evaluation queries."""

from riskloom.columns import ID_COLUMNS
from riskloom.queries.shared_sql import (
    FULL_FEATURES,
    HISTORY_CTES,
    LIGHT_FEATURES,
    SPLIT_CTES,
    decision_metrics,
    listed,
    build_metrics_query,
    build_scoring_ctes,
    unpivot_columns,
    with_features,
)

_FEATURE_CTES = (
    f"WITH RECURSIVE {HISTORY_CTES}, featured AS ({with_features('history')})"
)

EVALUATE_RISK_SCORE = f"""
WITH {HISTORY_CTES}, upstream AS (SELECT is_fraud, risk_score_internal AS score FROM labelled)
{build_metrics_query("upstream")}"""

PRECISION_RECALL_CURVE = f"""
WITH {HISTORY_CTES}
SELECT DISTINCT risk_score_internal AS threshold,
    (sum(is_fraud) OVER flagged)::BIGINT AS true_positives,
    (sum(1 - is_fraud) OVER flagged)::BIGINT AS false_positives,
    true_positives / (true_positives + false_positives) AS precision_score,
    coalesce(true_positives / nullif(sum(is_fraud) OVER (), 0), 0) AS recall_score,
    coalesce(false_positives / nullif(sum(1 - is_fraud) OVER (), 0), 0) AS false_positive_rate
FROM labelled WHERE risk_score_internal IS NOT NULL
WINDOW flagged AS (ORDER BY risk_score_internal DESC)"""

CHOOSE_THRESHOLD = f"""
WITH {HISTORY_CTES}, {SPLIT_CTES},
upstream AS (SELECT split_name, is_fraud, risk_score_internal AS score FROM split WHERE score IS NOT NULL),
best AS (
    SELECT score, 2 * sum(is_fraud) OVER flagged / (count(*) OVER flagged + sum(is_fraud) OVER ()) AS f1
    FROM upstream WHERE split_name = 'validation' WINDOW flagged AS (ORDER BY score DESC)
    ORDER BY f1 DESC, score DESC LIMIT 1),
rules(rule_name, threshold) AS (
    SELECT 'default', 0.5::DOUBLE UNION ALL SELECT 'tuned', coalesce((SELECT score FROM best), 0.5)),
counted AS (
    SELECT rule_name, split_name, threshold,
        count(*) FILTER (score >= threshold AND is_fraud = 1) AS true_positives,
        count(*) FILTER (score >= threshold AND is_fraud = 0) AS false_positives,
        count(*) FILTER (score < threshold AND is_fraud = 1) AS false_negatives
    FROM (SELECT *, unnest(['validation', 'test']) AS split_name FROM rules)
    LEFT JOIN upstream USING (split_name) GROUP BY rule_name, split_name, threshold)
SELECT *, {decision_metrics("true_positives", "false_positives", "false_negatives")} FROM counted"""

PREDICT_WITH_SAVED_MODELS = f"""
{_FEATURE_CTES}, {build_scoring_ctes("featured", FULL_FEATURES)}
SELECT model_name, row_id, {listed(ID_COLUMNS)}, txn_timestamp, fraud_probability, fraud_prediction
FROM scored"""

METRICS_BY_SEGMENT = f"""
{_FEATURE_CTES}, {build_scoring_ctes("featured", FULL_FEATURES, "deployed")},
dated AS (
    SELECT *, strftime(txn_timestamp, '%Y-%m') AS month, round(fraud_probability, 9) AS score FROM scored),
segments(is_fraud, score, dimension, group_value) AS (
    {unpivot_columns("dated", ("channel", "kyc_tier", "home_country", "month"), "is_fraud, score")})
{build_metrics_query("(FROM segments WHERE group_value IS NOT NULL)", ["dimension", "group_value"])}"""

SAVED_MODEL_LEADERBOARD = f"""
{_FEATURE_CTES}, {SPLIT_CTES},
validation AS (FROM featured WHERE row_id IN (SELECT row_id FROM split WHERE split_name = 'validation')),
{build_scoring_ctes("validation", FULL_FEATURES)},
entries AS (SELECT model_name, is_fraud, round(fraud_probability, 9) AS score FROM scored)
SELECT model_name, coalesce(n_rows, 0) AS n_rows, roc_auc, pr_auc, coalesce(f1_score, 0) AS f1_score,
    (row_number() OVER (ORDER BY round(pr_auc, 9) DESC NULLS LAST, model_name))::INT AS board_rank,
    board_rank = 1 AS is_best
FROM scored_models LEFT JOIN ({build_metrics_query("entries", ["model_name"])}) USING (model_name)"""

BOOSTED_LOSS_BY_ROUND = f"""
{_FEATURE_CTES}, {build_scoring_ctes("featured", FULL_FEATURES, "boosted_candidate")},
staged AS (
    SELECT tree_no, is_fraud,
        1 / (1 + exp(-intercept - sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no))) AS p
    FROM scored_walk JOIN labelled USING (row_id) JOIN scored_models USING (model_name)
    WHERE feature_name IS NULL)
SELECT tree_no, count(p) AS n_rows, avg(-ln(CASE WHEN is_fraud = 1 THEN p ELSE 1 - p END)) AS log_loss
FROM (SELECT DISTINCT tree_no FROM scored_nodes) LEFT JOIN staged USING (tree_no) GROUP BY tree_no"""

SCORING_SKEW = f"""
{_FEATURE_CTES}, {build_scoring_ctes("featured", FULL_FEATURES, "deployed")}, {build_scoring_ctes("featured", LIGHT_FEATURES, "deployed", "light")}
SELECT a.fraud_prediction AS full_prediction, b.fraud_prediction AS light_prediction, count(*) AS n_rows,
    count(*) FILTER (a.is_fraud = 1) AS n_fraud, avg(a.fraud_probability) AS avg_full_probability,
    avg(b.fraud_probability) AS avg_light_probability,
    max(abs(a.fraud_probability - b.fraud_probability)) AS max_gap
FROM scored a JOIN light b USING (row_id) GROUP BY ALL"""
