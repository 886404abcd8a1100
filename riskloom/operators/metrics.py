"""Binary classification metrics for fraud scores.

Only labelled rows with a finite score are evaluated, and scores at or above a threshold are predicted
positive. Rows are first aggregated to class counts per distinct score, so ties are exact at no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import DECISION_THRESHOLD, IS_LABELLED, LABEL
from riskloom.functions.numbers import is_finite, ratio_or_zero
from riskloom.functions.sql import (
    literal,
    format_literals,
    over_clause,
    quote_identifier,
    rows,
)
from riskloom.operators.frames import (
    SORTED_ROWS_PER_TASK,
    aggregate,
    unpivot_finite_values,
    create_local_df,
    repartition_by_size,
    select,
    with_columns,
)
from riskloom.operators.ordering import RunningTotal, with_bucket, with_running_totals
from riskloom.operators.splits import class_counts

PROBABILITY = "fraud_probability"
# Scores are rounded before ranking so that floating-point error cannot break ties.
SCORE_DECIMALS = 9
SCREENING_BINS = 4096

_CLASS_COUNTS = {"frauds": f"count_if({LABEL} = 1)", "others": f"count_if({LABEL} = 0)"}

# Aggregates over the output of ``threshold_counts``. Tied pairs count as 0.5 in ROC AUC. Average
# precision is a step-wise sum, unlike MLlib's ``areaUnderPR``, which uses the trapezoidal rule.
_RANKING_METRICS = {
    "n_rows": "coalesce(sum(frauds + others), 0)",
    "n_fraud": "coalesce(sum(frauds), 0)",
    "roc_auc": (
        "try_divide(sum(others * (true_positives - frauds / 2)), double(sum(frauds)) * sum(others))"
    ),
    "pr_auc": (
        "try_divide(sum(frauds * try_divide(true_positives, true_positives + false_positives)),"
        " sum(frauds))"
    ),
}
_DECISION_METRICS = {
    "precision_score": ratio_or_zero(
        "true_positives", "true_positives + false_positives"
    ),
    "recall_score": ratio_or_zero("true_positives", "true_positives + false_negatives"),
    "f1_score": ratio_or_zero(
        "2 * true_positives", "2 * true_positives + false_positives + false_negatives"
    ),
}


def with_decision(
    scored_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``fraud_prediction``: 1 if the fraud probability is at or above ``threshold``."""
    return with_columns(
        scored_df, {"fraud_prediction": f"int({PROBABILITY} >= {literal(threshold)})"}
    )


def _filter_evaluable_rows(scored_df: DataFrame, score_column: str) -> DataFrame:
    return scored_df.filter(
        f"{IS_LABELLED} AND {is_finite(quote_identifier(score_column))}"
    )


def threshold_counts(
    scored_df: DataFrame, score_column: str, by: Sequence[str] = (), n_rows: int = 0
) -> DataFrame:
    """Compute class counts (``frauds``, ``others``) and cumulative true and false positives per distinct score.

    Given an ``n_rows`` estimate, the partition count scales with it instead of using the session default.
    """
    evaluable_df = select(
        _filter_evaluable_rows(scored_df, score_column),
        [*by, LABEL],
        threshold=f"double({quote_identifier(score_column)})",
    )
    running_totals = [
        RunningTotal("true_positives", "frauds", descending=True),
        RunningTotal("false_positives", "others", descending=True),
    ]
    if n_rows > SORTED_ROWS_PER_TASK:
        # Pre-aggregate ties per source partition so that a very common score does not skew a single task.
        keys = [*by, "threshold", "_source"]
        repartitioned_df = repartition_by_size(
            with_columns(evaluable_df, {"_source": "spark_partition_id()"}),
            keys,
            n_rows,
        )
        return with_running_totals(
            aggregate(repartitioned_df, keys, _CLASS_COUNTS),
            "threshold",
            running_totals,
            by,
            n_rows,
            True,
        )
    score_counts_df = aggregate(evaluable_df, [*by, "threshold"], _CLASS_COUNTS)
    return with_running_totals(score_counts_df, "threshold", running_totals, by)


def evaluate(
    scored_df: DataFrame,
    score_column: str = PROBABILITY,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    n_rows: int = 0,
) -> DataFrame:
    """Compute exact ROC AUC, average precision (``pr_auc``), precision, recall and F1 per group.

    ``roc_auc`` is null if either class is absent, and ``pr_auc`` is null if there is no fraud. The other
    metrics are 0 when undefined. The ``n_rows`` estimate only affects partitioning.
    """
    is_flagged = f"threshold >= {literal(threshold)}"
    confusion_aggs = {
        "true_positives": f"sum(IF({is_flagged}, frauds, 0))",
        "false_positives": f"sum(IF({is_flagged}, others, 0))",
        "false_negatives": f"sum(IF({is_flagged}, 0, frauds))",
    }
    totals_df = aggregate(
        threshold_counts(scored_df, score_column, by, n_rows),
        by,
        _RANKING_METRICS | confusion_aggs,
    )
    return select(totals_df, [*by, *_RANKING_METRICS], **_DECISION_METRICS)


def precision_recall_curve(
    scored_df: DataFrame, score_column: str = PROBABILITY
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and false-positive rate at every distinct score."""
    class_totals = class_counts(_filter_evaluable_rows(scored_df, score_column))
    false_negatives = {
        "false_negatives": f"{literal(class_totals.get(1, 0))} - true_positives"
    }
    return select(
        with_columns(threshold_counts(scored_df, score_column), false_negatives),
        ["threshold", "true_positives", "false_positives"],
        **_DECISION_METRICS,
        false_positive_rate=ratio_or_zero(
            "false_positives", literal(class_totals.get(0, 0))
        ),
    )


def best_f1_threshold(scored_df: DataFrame, score_column: str = PROBABILITY) -> float:
    """Return the highest threshold that maximizes F1, or the default if there are no evaluable rows."""
    curve_df = precision_recall_curve(scored_df, score_column)
    best_row = curve_df.orderBy(F.desc("f1_score"), F.desc("threshold")).first()
    return best_row.threshold if best_row else DECISION_THRESHOLD


def compare_thresholds(
    scored_df: DataFrame,
    score_column: str,
    thresholds: Mapping[str, float],
    splits: Sequence[str],
) -> DataFrame:
    """Compute confusion counts and decision metrics for each named threshold and split in a single pass."""
    confusion_aggs = []
    for rule_name, threshold in thresholds.items():
        is_flagged = f"{quote_identifier(score_column)} >= {literal(threshold)}"
        for split in splits:
            in_split = f"split_name = {literal(split)}"
            confusion_aggs.append(
                {
                    "rule_name": literal(rule_name),
                    "split_name": literal(split),
                    "threshold": literal(threshold),
                    "true_positives": f"count_if({in_split} AND {is_flagged} AND {LABEL} = 1)",
                    "false_positives": f"count_if({in_split} AND {is_flagged} AND {LABEL} = 0)",
                    "false_negatives": f"count_if({in_split} AND NOT {is_flagged} AND {LABEL} = 1)",
                }
            )
    counts_df = _filter_evaluable_rows(scored_df, score_column).selectExpr(
        f"{rows(confusion_aggs)} AS outcomes"
    )
    return with_columns(counts_df.selectExpr("inline(outcomes)"), _DECISION_METRICS)


def rank_models(leaderboard_df: DataFrame, metric: str = "pr_auc") -> DataFrame:
    """Add ``board_rank`` and ``is_best`` to a leaderboard with one row per model. ``metric`` is a SQL expression."""
    rank_expr = (
        f"row_number() {over_clause([], f'{metric} DESC NULLS LAST, model_name')}"
    )
    return with_columns(
        with_columns(leaderboard_df, {"board_rank": rank_expr}),
        {"is_best": "board_rank = 1"},
    )


def screen_columns(
    df: DataFrame, columns: Sequence[str], bins: int = SCREENING_BINS
) -> DataFrame:
    """Approximate the ROC AUC and average precision of each column as a fraud score, without a global sort.

    Values are binned at the quantiles of the *fraud* rows, since only those rows advance either metric.
    Each edge value gets its own bin, so frequent values stay exact. No other bin holds much more
    than ``1 / bins`` of the fraud rows, which bounds the error.
    """
    values_df = unpivot_finite_values(df.filter(IS_LABELLED), columns, [LABEL])
    quantiles = format_literals(i / (bins - 1) for i in range(bins))
    edges_expr = (
        f"array_distinct(approx_percentile(value, array({quantiles}), {4 * bins}))"
    )
    edges_df = aggregate(
        values_df.filter(f"{LABEL} = 1"), ["column_name"], {"edges": edges_expr}
    )

    # Safe to broadcast: one row of at most ``bins`` edges per column, regardless of input size.
    joined_df = values_df.join(F.broadcast(edges_df), "column_name", "left")
    bucketed_df = with_bucket(joined_df, "value", "edges", bins, "bucket")
    binned_df = with_columns(
        bucketed_df, {"bin": "2 * bucket - int(get(edges, bucket - 1) <=> value)"}
    )
    counts_df = aggregate(binned_df, ["column_name", "bin"], _CLASS_COUNTS)
    empty_bins_df = create_local_df(
        df.sparkSession, [(name, -1, 0, 0) for name in columns], counts_df.schema
    )

    window = over_clause(["column_name"], "bin DESC")
    running_totals = {
        "true_positives": f"sum(frauds) {window}",
        "false_positives": f"sum(others) {window}",
    }
    return aggregate(
        with_columns(counts_df.union(empty_bins_df), running_totals),
        ["column_name"],
        _RANKING_METRICS,
    )
