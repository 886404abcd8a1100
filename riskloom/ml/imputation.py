"""Missing value imputation using one random forest per column."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml import Transformer
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import ROW_ID, SEED
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import (
    literal,
    names,
    quote_identifier,
    string_array_literal,
)
from riskloom.ml.matrix import repartition_deterministically, max_concurrent_fits
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.frames import (
    aggregate,
    aggregate_per_column,
    select,
    unpivot,
    with_columns,
)
from riskloom.operators.ordering import top_rows
from riskloom.operators.scaling import MedianImputer
from riskloom.sources import storage
from riskloom.workspace import materialize, run_concurrently

NUMERIC_BINS = 32


@dataclass(frozen=True)
class ImputerForestConfig:
    """Hyperparameters for each column's random forest.

    Only the ``levels`` most frequent values of a categorical column are encoded and can be imputed.
    Rarer values are left unchanged in the data and treated as missing when used as predictors.
    """

    trees: int = 50
    depth: int = 7
    min_leaf_rows: int = 5
    levels: int = 255
    seed: int = SEED


def count_nulls(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the null count for each of ``columns``, omitting columns without nulls."""
    null_counts = aggregate_per_column(
        df, columns, n_gaps=lambda column: f"count_if({column} IS NULL)"
    )
    return dict(null_counts.filter("n_gaps > 0").collect())


def _most_frequent_levels(
    train: DataFrame, columns: Sequence[str], count: int
) -> Vocabulary:
    if not columns:
        return Vocabulary({})
    values = unpivot(train, columns).filter("value IS NOT NULL")
    value_counts = aggregate(values, values.columns, {"n_rows": "count(*)"})
    top_levels = top_rows(
        value_counts, count, "n_rows DESC, value", ["column_name"], "place"
    ).collect()
    return Vocabulary(
        {
            c: sorted(row.value for row in top_levels if row.column_name == c)
            for c in columns
        }
    )


@dataclass(frozen=True)
class _PredictorEncoder:
    """Encodes predictors as numbers. Missing values get the median or code 0, never a forest prediction."""

    fill: MedianImputer
    vocabulary: Vocabulary

    def expressions(self) -> dict[str, str]:
        code_exprs = {
            column: f"double(coalesce(array_position({string_array_literal(levels)}, {quote_identifier(column)}), 0))"
            for column, levels in self.vocabulary.levels.items()
        }
        return {
            f"_as_number_{c}": sql
            for c, sql in (self.fill.expressions() | code_exprs).items()
        }

    def vector(self, target: str, n_examples: float = math.inf) -> Column:
        """Build a vector of all predictors except ``target``, with MLlib metadata for categorical features.

        MLlib rejects a categorical feature with more codes than training examples, so such a feature
        is marked as numeric instead.
        """
        columns = [
            column
            for column in (*self.fill.medians, *self.vocabulary.levels)
            if column != target
        ]
        n_codes = {
            c: len(levels) + 1
            for c, levels in self.vocabulary.levels.items()
            if 0 < len(levels) < n_examples
        }
        attributes = defaultdict(list)
        for idx, column in enumerate(columns):
            if column in n_codes:
                attributes["nominal"].append(
                    {"idx": idx, "name": column, "num_vals": n_codes[column]}
                )
            else:
                attributes["numeric"].append({"idx": idx, "name": column})
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(columns)}}
        values = F.expr(f"array({names(f'_as_number_{column}' for column in columns)})")
        return array_to_vector(values).alias("features", metadata=metadata)


def _grow(
    rows: DataFrame,
    predictors: _PredictorEncoder,
    target: str,
    n_examples: int,
    size: ImputerForestConfig,
) -> Transformer:
    levels = predictors.vocabulary.levels
    estimator_cls = RandomForestRegressor
    label = rows[quote_identifier(target)].alias("label")
    if target in levels:
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(levels[target]))}
        }
        estimator_cls = RandomForestClassifier
        label = rows[quote_identifier(target)].alias("label", metadata=label_metadata)
    estimator = estimator_cls(
        numTrees=size.trees,
        maxDepth=size.depth,
        minInstancesPerNode=size.min_leaf_rows,
        maxBins=max([NUMERIC_BINS, *(len(values) + 1 for values in levels.values())]),
        featureSubsetStrategy="onethird",
        seed=size.seed,
    )
    labeled_df = rows.filter(f"{quote_identifier(target)} IS NOT NULL")
    # Copying drops the training summary, whose SparkSession would be serialized with every prediction task.
    return estimator.fit(
        labeled_df.select(predictors.vector(target, n_examples), label)
    ).copy()


@dataclass(frozen=True)
class ForestImputer:
    """Imputes numeric columns with regression forests and categorical columns with classification forests.

    Only the specified predictors are used, so identifiers and the label cannot leak into imputed values.
    """

    predictors: _PredictorEncoder
    forests: Mapping[str, Transformer]
    ranges: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        targets: Sequence[str],
        numeric: Sequence[str],
        categorical: Sequence[str],
        size: ImputerForestConfig = ImputerForestConfig(),
    ) -> ForestImputer:
        """Fit one forest per target on the other predictors, using the rows where the target is present.

        ``targets`` must be a subset of the ``numeric`` and ``categorical`` predictors. Targets with no
        observed values are skipped. ``train`` is scanned several times.
        """
        spark = train.sparkSession
        if not targets:
            return cls(_PredictorEncoder(MedianImputer({}), Vocabulary({})), {}, {})
        encoder_tasks = [
            partial(MedianImputer.fit, train, numeric),
            partial(_most_frequent_levels, train, categorical, size.levels),
        ]
        median_imputer, vocabulary, n_rows = run_concurrently(
            spark, [*encoder_tasks, train.count]
        )
        predictors = _PredictorEncoder(median_imputer, vocabulary)

        predictor_exprs = predictors.expressions()
        label_exprs = {
            c: (
                f"nullif({predictor_exprs[f'_as_number_{c}']}, 0) - 1"
                if c in categorical
                else finite_or_null(quote_identifier(c))
            )
            for c in targets
        }
        encoded_df = materialize(
            repartition_deterministically(
                select(train, [ROW_ID], **predictor_exprs, **label_exprs), n_rows
            )
        )
        aggregations = {
            "n": "count({})".format,
            "low": "min({})".format,
            "high": "max({})".format,
        }
        target_stats = [
            stats
            for stats in aggregate_per_column(
                encoded_df, targets, **aggregations
            ).collect()
            if stats.n
        ]
        ranges = {stats.column_name: (stats.low, stats.high) for stats in target_stats}
        fit_tasks = [
            partial(_grow, encoded_df, predictors, stats.column_name, stats.n, size)
            for stats in target_stats
        ]
        forests = run_concurrently(spark, fit_tasks, max_concurrent_fits(spark, n_rows))
        return cls(predictors, dict(zip(ranges, forests)), ranges)

    def with_predictions(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_<column>`` for every column with a forest, whether or not its value is missing."""
        null_exprs = dict.fromkeys(self.predictors.fill.medians, "double(NULL)")
        null_exprs |= dict.fromkeys(self.predictors.vocabulary.levels, "string(NULL)")
        padded_df = with_columns(
            df,
            {
                column: sql
                for column, sql in null_exprs.items()
                if column not in df.columns
            },
        )
        predicted_df = with_columns(padded_df, self.predictors.expressions())
        for column, forest in self.forests.items():
            if column in self.predictors.vocabulary.levels:
                prediction_expr = f"{string_array_literal(self.predictors.vocabulary.levels[column])}[int(prediction)]"
            else:
                low, high = map(literal, self.ranges[column])
                prediction_expr = f"least(greatest(prediction, {low}), {high})"
            transformed_df = forest.transform(
                predicted_df.select("*", self.predictors.vector(column))
            )
            predicted_df = select(
                transformed_df,
                predicted_df.columns,
                **{f"predicted_{column}": prediction_expr},
            )
        return select(
            predicted_df,
            [*df.columns, *(f"predicted_{column}" for column in self.forests)],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add their count as ``n_filled``. Forests only run on missing values."""
        categorical_levels = self.predictors.vocabulary.levels
        observed_exprs = {
            c: (
                quote_identifier(c)
                if c in categorical_levels
                else finite_or_null(quote_identifier(c))
            )
            for c in self.forests
            if c in df.columns
        }
        imputed_exprs = {
            c: f"coalesce({sql}, {quote_identifier(f'predicted_{c}')})"
            for c, sql in observed_exprs.items()
        }
        n_filled = " + ".join(
            ["0", *(f"int({sql} IS NULL)" for sql in observed_exprs.values())]
        )
        imputed_df = with_columns(
            self.with_predictions(df), imputed_exprs | {"n_filled": n_filled}
        )
        return select(
            imputed_df,
            [*(name for name in df.columns if name != "n_filled"), "n_filled"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forests, then the preprocessing state, which also serves as the completion marker."""
        save_tasks = [
            partial(
                forest.write().overwrite().save,
                storage.check_overwritable(spark, f"{path}/forest-{idx}"),
            )
            for idx, forest in enumerate(self.forests.values())
        ]
        run_concurrently(spark, save_tasks)
        storage.write_json(
            spark,
            f"{path}/imputer.json",
            asdict(self.predictors) | {"ranges": self.ranges},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestImputer:
        """Load an imputer written by ``save``."""
        state = storage.read_json(spark, f"{path}/imputer.json")
        predictors = _PredictorEncoder(
            MedianImputer(**state["fill"]), Vocabulary(**state["vocabulary"])
        )

        def load_forest(idx: int, column: str) -> Transformer:
            is_categorical = column in predictors.vocabulary.levels
            model_cls = (
                RandomForestClassificationModel
                if is_categorical
                else RandomForestRegressionModel
            )
            return model_cls.load(f"{path}/forest-{idx}")

        forests = run_concurrently(
            spark,
            [partial(load_forest, *entry) for entry in enumerate(state["ranges"])],
        )
        return cls(predictors, dict(zip(state["ranges"], forests)), state["ranges"])


def holdout_predictions(
    imputer: ForestImputer, held_out: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the observed values of holdout rows with the imputer's predictions and the median baseline."""
    stack_args = [
        f"{literal(c)}, {finite_or_null(quote_identifier(c))}, {literal(imputer.predictors.fill.medians[c])}, "
        + (
            quote_identifier(f"predicted_{c}")
            if c in imputer.forests
            else "double(NULL)"
        )
        for c in columns
    ]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
    comparison_df = imputer.with_predictions(held_out).selectExpr(
        ROW_ID,
        f"{stack_expr} AS (column_name, actual_value, median_value, imputed_value)",
    )
    return comparison_df.filter(
        "actual_value IS NOT NULL AND imputed_value IS NOT NULL"
    )
