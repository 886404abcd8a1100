"""Classifier preprocessing: impute and standardize numeric columns, and one-hot encode categorical ones."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import (
    ElementwiseProduct,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row

from riskloom.columns import LABEL
from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators.encoding import Vocabulary, level_counts
from riskloom.operators.frames import aggregate, unpivot_finite_values, with_columns
from riskloom.operators.layout import make_safe_names
from riskloom.operators.scaling import MedianImputer
from riskloom.operators.splits import ClassCounts
from riskloom.workspace import run_concurrently

FEATURES = "features"

_MOMENT_AGGREGATES = {
    "n": "count(*)",
    "mean": "avg(value)",
    "variance": "var_pop(value)",
    "low": "min(value)",
    "high": "max(value)",
}


@dataclass(frozen=True)
class FeatureStats:
    """Median, mean and standard deviation per numeric column, and level frequencies per categorical column.

    Each categorical column is stored as a single code regardless of its cardinality, and is only
    expanded to a sparse vector for MLlib.
    """

    numeric: dict[str, Sequence[float]]
    shares: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        drop_first: Collection[str] = (),
    ) -> tuple[FeatureStats, ClassCounts]:
        """Compute feature statistics and class counts from labeled rows.

        Columns in ``drop_first`` have their first level dropped from the one-hot encoding.
        """
        aggregations = _MOMENT_AGGREGATES | {"ones": "count_if(value = 1)"}
        moments = aggregate(
            unpivot_finite_values(train, [*numeric, LABEL]),
            ["column_name"],
            aggregations,
        )
        imputer, value_counts, moments = run_concurrently(
            train.sparkSession,
            [
                partial(MedianImputer.fit, train, numeric),
                partial(level_counts, train, categorical),
                moments.collect,
            ],
        )
        moments = {row.column_name: row for row in moments}
        n_rows, n_fraud = (
            (moments[LABEL].n, moments[LABEL].ones) if LABEL in moments else (0, 0)
        )
        numeric_stats = {
            c: (median, *_imputed_mean_std(moments.get(c), median, n_rows))
            for c, median in imputer.medians.items()
        }
        encoded_levels = {
            column: sorted(counts)[column in drop_first :]
            for column, counts in value_counts.items()
        }
        frequencies = {
            c: {level: value_counts[c][level] / n_rows for level in levels}
            for c, levels in encoded_levels.items()
            if levels
        }
        return cls(numeric_stats, frequencies), {
            label: n for label, n in enumerate([n_rows - n_fraud, n_fraud]) if n
        }

    @property
    def feature_names(self) -> list[str]:
        """Sanitized, unique feature names: numeric features first, then one-hot indicators."""
        names = make_safe_names(list(self.numeric))
        return [
            *names,
            *Vocabulary(
                {c: list(levels) for c, levels in self.shares.items()}
            ).indicators(names),
        ]

    @property
    def level_counts(self) -> list[int]:
        """The number of indicators per categorical column, which is also its code for null or unseen levels."""
        return [len(levels) for levels in self.shares.values()]

    @property
    def columns(self) -> list[str]:
        """The columns added by ``prepare``: z-scores first, then category codes."""
        return [f"_input{idx}" for idx in range(len(self.numeric) + len(self.shares))]

    @property
    def array(self) -> str:
        """A SQL expression that combines ``columns`` into one array."""
        return f"array({', '.join(self.columns)})"

    @property
    def unit_scales(self) -> list[float]:
        """The factors that scale each feature to unit variance. Numeric features are already standardized."""
        frequencies = [
            frequency
            for levels in self.shares.values()
            for frequency in levels.values()
        ]
        return [1.0] * len(self.numeric) + [
            1 / math.sqrt(p * (1 - p)) if p < 1 else 0.0 for p in frequencies
        ]

    def absent_features(self, columns: Collection[str]) -> list[str]:
        """Return the features that default to 0 because their source column is not in ``columns``."""
        source_columns = [
            *self.numeric,
            *(column for column, levels in self.shares.items() for _ in levels),
        ]
        return [
            name
            for name, source in zip(self.feature_names, source_columns)
            if source not in columns
        ]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add ``columns``. Missing values get the median, and columns absent from ``df`` are 0 before scaling."""
        zscore_exprs = []
        for column, (median, mean, stddev) in self.numeric.items():
            imputed_expr = (
                f"coalesce({finite_or_null(quote_identifier(column))}, {literal(median)})"
                if column in df.columns
                else "0D"
            )
            zscore_exprs.append(
                f"({imputed_expr} - {literal(mean)}) / {literal(stddev)}"
            )
        prepared_df = with_columns(df, dict(zip(self.columns, zscore_exprs)))
        for (column, levels), code_col in zip(
            self.shares.items(), self.columns[len(zscore_exprs) :]
        ):
            string_df = with_columns(
                prepared_df,
                {
                    "_text": f"string({quote_identifier(column) if column in df.columns else 'NULL'})"
                },
            )
            prepared_df = StringIndexerModel.from_labels(
                list(levels), "_text", code_col, "keep"
            ).transform(string_df)
        return prepared_df.drop("_text")

    def with_vector(
        self, prepared_df: DataFrame, scales: Sequence[float] | None = None
    ) -> DataFrame:
        """Assemble the features into an MLlib vector column, multiplied elementwise by ``scales`` if given."""
        numeric_cols = self.columns[: len(self.numeric)]
        code_cols = self.columns[len(self.numeric) :]
        indicator_cols = [f"{code_col}_indicators" for code_col in code_cols]
        if code_cols:
            for code_col, n_levels in zip(code_cols, self.level_counts):
                prepared_df = prepared_df.withMetadata(
                    code_col, {"ml_attr": {"type": "nominal", "num_vals": n_levels + 1}}
                )
            prepared_df = (
                OneHotEncoder(inputCols=code_cols, outputCols=indicator_cols)
                .fit(prepared_df)
                .transform(prepared_df)
            )
        assembled_df = VectorAssembler(
            inputCols=[*numeric_cols, *indicator_cols], outputCol="_vector"
        ).transform(prepared_df)
        if scales is None or set(scales) == {1}:
            return assembled_df.withColumnRenamed("_vector", FEATURES)
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scales), inputCol="_vector", outputCol=FEATURES
        )
        return scaler.transform(assembled_df)


def _imputed_mean_std(
    moments: Row | None, median: float, n_rows: int
) -> tuple[float, float]:
    """Return a column's mean and population standard deviation (1 if constant) after median imputation."""
    if moments is None or moments.low == moments.high:
        return median, 1.0
    observed_fraction = moments.n / n_rows
    delta = moments.mean - median
    return (
        median + observed_fraction * delta,
        math.sqrt(
            observed_fraction
            * (moments.variance + (1 - observed_fraction) * delta * delta)
        )
        or 1.0,
    )
