"""Backtest models on historical data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from riskloom.columns import IS_LABELLED, LABEL, TIMESTAMP
from riskloom.functions.clock import utc_date, utc_month_start
from riskloom.ml.learners import Learner
from riskloom.ml.training import TrainingSet
from riskloom.operators.frames import (
    aggregate,
    create_local_df,
    select,
    union_all,
    with_columns,
)
from riskloom.operators.fraud_rates import by_dimension
from riskloom.operators.metrics import (
    PROBABILITY,
    SCORE_DECIMALS,
    evaluate,
    rank_models,
)
from riskloom.workspace import run_concurrently

SEGMENTS = {
    "channel": "channel",
    "kyc_tier": "kyc_tier",
    "home_country": "home_country",
    "month": f"substr(string({utc_date(TIMESTAMP)}), 1, 7)",
}


def _round_scores(scored: DataFrame) -> DataFrame:
    return with_columns(
        scored, {PROBABILITY: f"round({PROBABILITY}, {SCORE_DECIMALS})"}
    )


def metrics_by_segment(scored: DataFrame, n_rows: int = 0) -> DataFrame:
    """Compute all metrics per channel, KYC tier, country and month. ``n_rows`` is the approximate input row count."""
    segmented = by_dimension(_round_scores(scored), SEGMENTS, [LABEL, PROBABILITY])
    return evaluate(segmented, by=["dimension", "group_value"], n_rows=n_rows)


def leaderboard(
    scored: DataFrame, model_names: Sequence[str], n_rows: int = 0
) -> DataFrame:
    """Rank models by average precision, including those with no rows. ``n_rows`` is the approximate input row count."""
    models = create_local_df(
        scored.sparkSession, [(name,) for name in model_names], "model_name string"
    )
    model_metrics = select(
        models.join(
            evaluate(_round_scores(scored), by=["model_name"], n_rows=n_rows),
            "model_name",
            "left",
        ),
        ["model_name"],
        n_rows="coalesce(n_rows, 0)",
        roc_auc="roc_auc",
        pr_auc="pr_auc",
        f1_score="coalesce(f1_score, 0D)",
    )
    return rank_models(model_metrics, f"round(pr_auc, {SCORE_DECIMALS})")


def backtest_monthly_retraining(
    payments: DataFrame, learner: Learner, inputs: Sequence[str]
) -> DataFrame:
    """Evaluate each UTC month with a model trained on all earlier labelled rows.

    Months whose training data does not contain both classes are skipped.
    """
    spark = payments.sparkSession
    labelled = payments.filter(IS_LABELLED)
    with_month = with_columns(labelled, {"month_start": utc_month_start(TIMESTAMP)})
    monthly_counts = aggregate(
        with_month, ["month_start", LABEL], {"n_rows": "count(*)"}
    ).collect()

    def count_classes_before(month: date) -> Counter:
        return sum(
            (
                Counter({label: n})
                for month_start, label, n in monthly_counts
                if month_start < month
            ),
            Counter(),
        )

    def backtest_month(month: date) -> DataFrame:
        cutoff = f"TIMESTAMP '{month} 00:00:00Z'"
        model = TrainingSet.prepare(
            labelled.filter(f"{TIMESTAMP} < {cutoff}"), inputs
        ).fit(learner)
        scored = model.score(
            with_month.filter(
                f"{TIMESTAMP} >= {cutoff} AND month_start = DATE '{month}'"
            )
        )
        return select(
            scored,
            ["month_start", LABEL, PROBABILITY],
            n_train=f"{count_classes_before(month).total()}L",
        )

    months = [
        month
        for month in sorted({row[0] for row in monthly_counts})
        if len(count_classes_before(month)) == 2
    ]
    empty_df = create_local_df(
        spark,
        [],
        f"month_start date, {LABEL} int, {PROBABILITY} double, n_train bigint",
    )
    scores = union_all(
        [
            empty_df,
            *run_concurrently(
                spark, [partial(backtest_month, month) for month in months]
            ),
        ]
    )
    return evaluate(scores, by=["month_start", "n_train"])
