"""Scoring with saved models: linear models as Spark expressions, tree ensembles from node arrays.

A model lists its features by name. A feature is *supplied* if it is one of the caller's numeric columns
or a one-hot indicator ``<category>_<value>``. Null or non-finite values of a supplied feature are imputed
with the model's fill value, and unsupplied features default to 0. Categories must already be corrected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import CATEGORICAL_COLUMNS, IS_LABELLED, LABEL
from riskloom.functions.numbers import balanced_sum, finite_or_null, sigmoid
from riskloom.functions.sql import literal, quote_identifier, rows, string_array_literal
from riskloom.operators.frames import aggregate, create_local_df, select, with_columns
from riskloom.operators.metrics import PROBABILITY, with_decision
from riskloom.operators.trees import (
    TreeEnsemble,
    as_matrix,
    sum_leaf_values,
    log_loss_by_round,
)
from riskloom.sources.saved_models import SavedModel

DECISION_COUNTS = {
    "n_scored": "count(fraud_prediction)",
    "n_flagged": "count_if(fraud_prediction = 1)",
    "n_passed": "count_if(fraud_prediction = 0)",
}

# Feature contributions below this magnitude are not reported.
MIN_CONTRIBUTION = 1e-6


def _supplied_feature_expr(feature: str, supplied_cols: Sequence[str]) -> str | None:
    if feature in supplied_cols:
        return finite_or_null(quote_identifier(feature))
    for category in CATEGORICAL_COLUMNS:
        if feature.startswith(f"{category}_"):
            return f"double({category} <=> {literal(feature.removeprefix(f'{category}_'))})"
    return None


def zeroed_features(model: SavedModel, supplied_cols: Sequence[str]) -> list[str]:
    """Return the model features that are not supplied and so silently default to 0."""
    return [
        name
        for name in model.feature_names
        if _supplied_feature_expr(name, supplied_cols) is None
    ]


def _input_exprs(model: SavedModel, supplied_cols: Sequence[str]) -> dict[str, str]:
    exprs = {}
    for feature in model.features:
        expr = _supplied_feature_expr(feature.feature_name, supplied_cols)
        exprs[feature.feature_name] = (
            f"coalesce({expr}, {literal(feature.fill_value)})" if expr else "0D"
        )
    return exprs


def align_features(
    df: DataFrame,
    model: SavedModel,
    supplied_cols: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns followed by the exact model inputs, in the model's feature order."""
    return select(df, keep, **_input_exprs(model, supplied_cols))


def _input_array(model: SavedModel, supplied_cols: Sequence[str]) -> str:
    return f"array({', '.join(_input_exprs(model, supplied_cols).values())})"


def _build_tree_ensemble(model: SavedModel) -> TreeEnsemble:
    """Convert the model's nodes to an array-backed ``TreeEnsemble``."""
    node_index = {(node.tree_no, node.node_no): i for i, node in enumerate(model.nodes)}
    feature_index = {name: i for i, name in enumerate(model.feature_names)}
    roots = np.array(
        [i for (_, node_no), i in sorted(node_index.items()) if node_no == 0], np.int64
    )
    split_features, (thresholds, leaf_values) = np.zeros(
        len(node_index), np.int64
    ), np.zeros((2, len(node_index)))
    children = np.arange(len(node_index)).repeat(2).reshape(-1, 2)
    for i, (tree_no, _, name, threshold, left_no, right_no, leaf_value) in enumerate(
        model.nodes
    ):
        if name is None:
            leaf_values[i] = leaf_value
        else:
            split_features[i], thresholds[i] = feature_index[name], threshold
            children[i] = node_index[tree_no, left_no], node_index[tree_no, right_no]
    level, depth = roots, 0
    while len(level := children[level[children[level, 0] != level]].ravel()):
        depth += 1
    return TreeEnsemble(
        roots,
        split_features,
        np.full(len(node_index), -np.inf),
        thresholds,
        children,
        leaf_values,
        depth,
    )


def with_probability(
    df: DataFrame,
    model: SavedModel,
    supplied_cols: Sequence[str],
    output_col: str = PROBABILITY,
) -> DataFrame:
    """Add the model's predicted fraud probability."""
    if model.family == "linear":
        input_exprs = _input_exprs(model, supplied_cols)
        terms = [
            f"{literal(f.weight)} * ({input_exprs[f.feature_name]} - {literal(f.center)}) / {literal(f.spread)}"
            for f in model.features
        ]
        return with_columns(
            df,
            {
                output_col: sigmoid(
                    f"{literal(model.intercept)} + {balanced_sum(terms)}"
                )
            },
        )
    trees = _build_tree_ensemble(model)
    probability_exprs = {
        "forest": f"try_divide(_total, {len(trees.roots)})",
        "boosted": sigmoid(f"{literal(model.intercept)} + _total"),
    }
    if model.family not in probability_exprs:
        raise ValueError(
            f"Model {model.name!r} is of the unknown family {model.family!r}."
        )
    leaf_sums_df = df.withColumn(
        "_total", sum_leaf_values(trees, _input_array(model, supplied_cols))
    )
    return select(
        leaf_sums_df, df.columns, **{output_col: probability_exprs[model.family]}
    )


def score(df: DataFrame, model: SavedModel, supplied_cols: Sequence[str]) -> DataFrame:
    """Add ``fraud_probability`` and the predicted class ``fraud_prediction``."""
    return with_decision(with_probability(df, model, supplied_cols))


def score_with_models(
    df: DataFrame, models: Sequence[SavedModel], supplied_cols: Sequence[str]
) -> DataFrame:
    """Score ``df`` with all models in a single pass, returning one row per input row and ``model_name``."""
    scored_df = df
    for i, model in enumerate(models):
        scored_df = with_probability(scored_df, model, supplied_cols, f"_p{i}")
    scores_expr = rows(
        {"model_name": literal(model.name), PROBABILITY: f"_p{i}"}
        for i, model in enumerate(models)
    )
    return with_decision(
        scored_df.selectExpr(
            *map(quote_identifier, df.columns), f"inline({scores_expr})"
        )
    )


def loss_by_round(
    df: DataFrame, model: SavedModel, supplied_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean log loss on the labelled rows after each boosting round."""
    losses_df = log_loss_by_round(
        df.filter(IS_LABELLED),
        _build_tree_ensemble(model),
        model.intercept,
        _input_array(model, supplied_cols),
    )
    round_tree_pairs = list(enumerate(sorted({node.tree_no for node in model.nodes})))
    joined_df = losses_df.join(
        create_local_df(
            df.sparkSession, round_tree_pairs, "round_no bigint, tree_no int"
        ),
        "round_no",
    )
    return select(joined_df, ["tree_no", "n_rows", "log_loss"])


def explain(
    df: DataFrame, model: SavedModel, supplied_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Decompose each row's raw score into exact Shapley values, with the model's fill values as baseline.

    The raw score is the probability for forests and the log-odds otherwise. Returns the ``keep`` columns
    with ``base_score``, ``feature_name``, ``feature_value`` and ``contribution``, for each feature whose
    absolute contribution is at least ``MIN_CONTRIBUTION``.
    """
    baseline = np.array([feature.fill_value for feature in model.features])
    if model.family == "linear":
        coefficients = np.array(
            [feature.weight / feature.spread for feature in model.features]
        )
        base_score = model.intercept + coefficients @ (
            baseline - [feature.center for feature in model.features]
        )

        def compute_contributions(inputs: np.ndarray) -> np.ndarray:
            return coefficients * (inputs - baseline)

    else:
        trees = _build_tree_ensemble(model)
        intercept = model.intercept
        if model.family == "forest":
            trees = trees._replace(value=trees.value / max(1, len(trees.roots)))
            intercept = 0.0
        base_score = intercept + trees.total(baseline[None])[0]
        compute_contributions = partial(trees.shapley_values, baseline=baseline)

    def explain_batch(inputs):
        contributions = compute_contributions(as_matrix(inputs))
        return pa.ListArray.from_arrays(
            np.arange(0, contributions.size + 1, contributions.shape[1], np.int32),
            contributions.ravel(),
        )

    contributions_df = select(df, keep, _inputs=_input_array(model, supplied_cols))
    # Mark the UDF nondeterministic so Spark does not evaluate it a second time to filter out empty arrays.
    contributions_df = contributions_df.withColumn(
        "_shares",
        F.arrow_udf(explain_batch, "array<double>").asNondeterministic()("_inputs"),
    )
    exploded_df = contributions_df.selectExpr(
        "*", "posexplode(_shares) AS (_at, contribution)"
    )
    return select(
        exploded_df.filter(f"abs(contribution) >= {literal(MIN_CONTRIBUTION)}"),
        keep,
        base_score=literal(float(base_score)),
        feature_name=f"{string_array_literal(model.feature_names)}[_at]",
        feature_value="_inputs[_at]",
        contribution="contribution",
    )


def alignment_report(
    df: DataFrame, models: Sequence[SavedModel], supplied_cols: Sequence[str]
) -> DataFrame:
    """Report whether each feature of each model is supplied, with its imputed and non-zero counts."""
    entries = []
    for model in models:
        for position, feature in enumerate(model.feature_names, 1):
            expr = _supplied_feature_expr(feature, supplied_cols)
            entries.append(
                {
                    "model_name": literal(model.name),
                    "feature_name": literal(feature),
                    "feature_pos": str(position),
                    "supplied": literal(expr is not None),
                    "n_filled": f"count_if({expr or 0} IS NULL)",
                    "n_nonzero": f"count_if({expr or 0} <> 0)",
                }
            )
    return df.selectExpr(f"{rows(entries)} AS entries").selectExpr("inline(entries)")


def decision_changes(
    df: DataFrame,
    model: SavedModel,
    full_cols: Sequence[str],
    light_cols: Sequence[str],
) -> DataFrame:
    """Compare a model's predictions using ``full_cols`` with those using only ``light_cols``."""
    scored_df = df
    for variant, supplied_cols in {"full": full_cols, "light": light_cols}.items():
        renames = {
            PROBABILITY: f"{variant}_probability",
            "fraud_prediction": f"{variant}_prediction",
        }
        scored_df = score(scored_df, model, supplied_cols).withColumnsRenamed(renames)
    agg_exprs = {
        "n_rows": "count(*)",
        "n_fraud": f"count_if({LABEL} = 1)",
        "avg_full_probability": "avg(full_probability)",
        "avg_light_probability": "avg(light_probability)",
        "max_gap": "max(abs(full_probability - light_probability))",
    }
    return aggregate(scored_df, ["full_prediction", "light_prediction"], agg_exprs)


def prediction_summary(scored_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Add prediction counts and the flagged rate to each upload in ``headers_df``."""
    summary_df = headers_df.join(
        aggregate(scored_df, ["upload_id"], DECISION_COUNTS), "upload_id", "left"
    )
    fill_exprs = {name: f"coalesce({name}, 0)" for name in DECISION_COUNTS}
    return with_columns(
        summary_df, fill_exprs | {"flagged_rate": "try_divide(n_flagged, n_scored)"}
    )


def prediction_distribution(scored_df: DataFrame) -> DataFrame:
    """Return the count and fraction of rows for each predicted class."""
    counts_df = aggregate(scored_df, ["fraud_prediction"], {"n_rows": "count(*)"})
    return with_columns(counts_df, {"share": "n_rows / sum(n_rows) OVER ()"})
