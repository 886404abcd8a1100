"""Jobs that train, tune and evaluate fraud models. Models are saved to ``<output>/model``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import (
    CATEGORICAL_COLUMNS,
    IS_LABELLED,
    LABEL,
    PAYMENT_COLUMNS,
    ROW_ID,
    TIMESTAMP,
    existing_columns,
)
from riskloom.functions.sql import literal, format_literals
from riskloom.ml.learners import CANDIDATES, BoostingParams, Candidate
from riskloom.ml.training import TrainingSet, compare_models, tune_hyperparameters
from riskloom.operators import cleaning, layout, splits
from riskloom.operators.features import FULL_INPUTS, STORED_INPUTS, with_full_features
from riskloom.operators.frames import aggregate, select, with_columns
from riskloom.operators.metrics import PROBABILITY, evaluate, with_decision
from riskloom.plans.features import derive_features
from riskloom.plans.result import JobResult, collect_as_dicts, publish_result
from riskloom.sources.csv_files import write_report_table
from riskloom.sources.stages import write_stage
from riskloom.sources.tables import read_payments
from riskloom.workspace import materialize, run_concurrently

# Maps each header in the metrics CSV to its source metric column.
METRIC_HEADINGS = {
    "ROC_AUC": "roc_auc",
    "PR_AUC": "pr_auc",
    "Precision": "precision_score",
    "Recall": "recall_score",
    "F1": "f1_score",
}

_SINGLE_CLASS_MESSAGE = "the training rows do not hold both classes"


def export_metrics(
    scored_df: DataFrame, path: str, score_column: str = PROBABILITY
) -> DataFrame:
    """Evaluate a score column, write the five metrics to a single-row CSV and return the metrics."""
    metrics_df = materialize(evaluate(scored_df, score_column))
    write_report_table(select(metrics_df, [], **METRIC_HEADINGS), path)
    return metrics_df


def _empty_scores(df: DataFrame) -> DataFrame:
    return with_decision(
        with_columns(df.filter("FALSE"), {PROBABILITY: "double(NULL)"})
    )


def _split_and_prepare(
    spark: SparkSession, payments: str, stored_inputs_only: bool
) -> tuple[DataFrame, TrainingSet]:
    df = splits.with_time_split(read_payments(spark, payments))
    numeric, categorical = (
        (STORED_INPUTS, ())
        if stored_inputs_only
        else (FULL_INPUTS, CATEGORICAL_COLUMNS)
    )
    if not stored_inputs_only:
        selected_columns = [
            ROW_ID,
            TIMESTAMP,
            LABEL,
            "split_name",
            *numeric,
            *categorical,
        ]
        df = with_full_features(df).filter(IS_LABELLED)
        df = materialize(select(df, existing_columns(selected_columns, df.columns)))
    feature_columns = (
        existing_columns(names, df.columns) for names in (numeric, categorical)
    )
    return df, TrainingSet.prepare(df.filter(splits.IS_TRAIN), *feature_columns)


def fit_model(
    spark: SparkSession,
    payments: str,
    output: str,
    candidate: str,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    stored_inputs_only: bool = False,
) -> JobResult:
    """Fit a candidate on the time-based training split, save it and score the held-out payments.

    With ``stored_inputs_only``, the model uses only the stored numeric and flag columns, so scoring
    needs no history. Also writes a learning curve for boosted trees without class weights.
    """
    learner = candidates[candidate].learner
    df, training_set = _split_and_prepare(spark, payments, stored_inputs_only)
    if not training_set.has_both_classes:
        return publish_result(_empty_scores(df), output, skipped=_SINGLE_CLASS_MESSAGE)
    model = training_set.fit(learner, candidate)
    model.save(spark, f"{output}/model", payments)
    if isinstance(learner, BoostingParams) and learner.weighting == "none":
        write_report_table(
            training_set.learning_curve(model),
            f"{output}/learning_curve",
            "tree_no",
            "\t",
        )
    scored_df = model.score(df.filter(splits.IS_HELD_OUT))
    return publish_result(
        scored_df, output, setting=asdict(learner), training_classes=training_set.counts
    )


def tune_model(
    spark: SparkSession,
    payments: str,
    output: str,
    candidate: str,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    stored_inputs_only: bool = False,
) -> JobResult:
    """Run a cross-validated grid search on the training split, then refit and save the best model.

    Returns one row per parameter combination and fold, with a column for each hyperparameter in the grid.
    """
    param_sets = candidates[candidate].settings()
    training_set = _split_and_prepare(spark, payments, stored_inputs_only)[1].stored()
    best_params, trials_df = tune_hyperparameters(training_set, param_sets)
    param_exprs = {
        name: f"array({format_literals(getattr(params, name) for params in param_sets)})[setting_no]"
        for name in candidates[candidate].grid
    }
    trials_df = write_stage(with_columns(trials_df, param_exprs), f"{output}/trials")
    if not training_set.has_both_classes:
        return publish_result(trials_df, output, skipped=_SINGLE_CLASS_MESSAGE)
    training_set.fit(best_params, candidate).save(spark, f"{output}/model", payments)
    return publish_result(trials_df, output, chosen_setting=asdict(best_params))


def train_model(
    spark: SparkSession,
    features: str,
    output: str,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> JobResult:
    """Compare candidates on a feature table, tune the best one and evaluate it on the test split.

    All columns except identifiers, timestamp and label are used as features. Preprocessing and
    models are fitted on the training split only. Returns the scored test rows.
    """
    features_df = layout.require_columns(
        read_payments(spark, features), [ROW_ID, LABEL]
    )
    df = splits.with_split(
        layout.promote_numeric(
            features_df, exclude=[*layout.METADATA_COLUMNS, *CATEGORICAL_COLUMNS]
        )
    )
    output_columns = [
        name for name in (ROW_ID, "transaction_id", LABEL) if name in df.columns
    ]
    split_sizes, training_set = run_concurrently(
        spark,
        [
            lambda: dict(
                aggregate(
                    df.filter(IS_LABELLED), ["split_name"], {"n": "count(*)"}
                ).collect()
            ),
            lambda: TrainingSet.prepare(
                df.filter(splits.IS_TRAIN), *layout.infer_feature_columns(df)
            ).stored(),
        ],
    )

    def write_scores(scored_df: DataFrame, model_name: str) -> DataFrame:
        output_df = select(
            scored_df,
            [*output_columns, PROBABILITY, "fraud_prediction"],
            model_name=literal(model_name),
        )
        return write_stage(output_df, f"{output}/test_scores")

    if not training_set.has_both_classes:
        return publish_result(
            write_scores(_empty_scores(df), ""),
            output,
            split_sizes=split_sizes,
            skipped=_SINGLE_CLASS_MESSAGE,
        )

    learners = {name: candidate.learner for name, candidate in candidates.items()}
    comparison = compare_models(training_set, df.filter(splits.IS_VALIDATION), learners)
    leaderboard = _leaderboard_records(comparison.leaderboard)
    best_candidate = leaderboard[0]["model_name"] if leaderboard else min(candidates)
    param_sets = candidates[best_candidate].settings()
    best_params = (
        tune_hyperparameters(training_set, param_sets).best
        if len(param_sets) > 1
        else param_sets[0]
    )

    model = training_set.fit(best_params, best_candidate)
    test_scores_df, _ = run_concurrently(
        spark,
        [
            lambda: write_scores(
                model.score(df.filter(splits.IS_TEST)), best_candidate
            ),
            lambda: model.save(spark, f"{output}/model", features),
        ],
    )
    return publish_result(
        test_scores_df,
        output,
        split_sizes=split_sizes,
        leaderboard=leaderboard,
        winner=best_candidate,
        chosen_setting=asdict(best_params),
        test_metrics=export_metrics(test_scores_df, f"{output}/metrics")
        .first()
        .asDict(),
    )


def train_from_payments(
    spark: SparkSession,
    payments: str,
    output: str,
    candidates: Mapping[str, Candidate] = CANDIDATES,
    extra_inputs: Sequence[str] = (),
) -> JobResult:
    """Derive features from typed payments and run ``train_model`` on them."""
    derive_features(spark, payments, f"{output}/features", extra_inputs)
    return train_model(spark, f"{output}/features", output, candidates)


def fit_model_any_schema(
    spark: SparkSession,
    payments: str | DataFrame,
    output: str,
    candidate: str = "logistic",
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> JobResult:
    """Fit a candidate on a payment table with a custom schema and score the held-out rows.

    Missing payment columns are skipped. Extra numeric columns are used as features, and extra string
    columns are cleaned and one-hot encoded. The result lists the missing columns and extra features.
    """
    payments_df = (
        read_payments(spark, payments) if isinstance(payments, str) else payments
    )
    missing_columns, extra_columns = layout.schema_diff(
        layout.require_columns(payments_df, [ROW_ID, TIMESTAMP, LABEL]), PAYMENT_COLUMNS
    )
    extra_features = layout.infer_feature_columns(
        select(payments_df, [name for name in extra_columns if name not in FULL_INPUTS])
    )
    df = cleaning.clean_text(
        with_full_features(splits.with_time_split(payments_df)),
        extra_features.categorical,
    )
    numeric = [*existing_columns(FULL_INPUTS, df.columns), *extra_features.numeric]
    categorical = [
        *existing_columns(CATEGORICAL_COLUMNS, df.columns),
        *extra_features.categorical,
    ]
    df = materialize(
        select(
            df.filter(IS_LABELLED),
            [ROW_ID, LABEL, "split_name", *numeric, *categorical],
        )
    )

    report = {
        "absent_columns": missing_columns,
        "extra_inputs": sorted([*extra_features.numeric, *extra_features.categorical]),
    }
    training_set = TrainingSet.prepare(
        df.filter(splits.IS_TRAIN), numeric, categorical, drop_first=CATEGORICAL_COLUMNS
    )
    if not training_set.has_both_classes:
        return publish_result(
            _empty_scores(df), output, **report, skipped=_SINGLE_CLASS_MESSAGE
        )
    model = training_set.fit(candidates[candidate].learner, candidate)
    model.save(
        spark, f"{output}/model", payments if isinstance(payments, str) else None
    )
    return publish_result(model.score(df.filter(splits.IS_HELD_OUT)), output, **report)


def compare_candidates(
    spark: SparkSession,
    payments: str,
    output: str,
    candidates: Mapping[str, Candidate] = CANDIDATES,
) -> JobResult:
    """Rank candidates on the validation split and return their scores joined with their metrics."""
    df, training_set = _split_and_prepare(spark, payments, stored_inputs_only=False)
    learners = {name: candidate.learner for name, candidate in candidates.items()}
    scored_df, leaderboard_df = compare_models(
        training_set.stored(), df.filter(splits.IS_VALIDATION), learners
    )
    leaderboard = _leaderboard_records(leaderboard_df)
    best_candidate = leaderboard[0]["model_name"] if leaderboard else None
    # Broadcast the leaderboard, since it has only one row per candidate.
    return publish_result(
        scored_df.join(F.broadcast(leaderboard_df), "model_name"),
        output,
        leaderboard=leaderboard,
        winner=best_candidate,
    )


def _leaderboard_records(leaderboard_df: DataFrame) -> list[dict]:
    records = collect_as_dicts(
        leaderboard_df.select(
            "board_rank", "model_name", "roc_auc", "pr_auc", "f1_score"
        )
    )
    return sorted(records, key=lambda record: record["board_rank"])
