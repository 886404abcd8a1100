"""Median imputation and standardization, fitted on training data and applied to new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators.frames import aggregate, unpivot_finite_values, with_columns
from riskloom.operators.learned import JsonSerializable
from riskloom.operators.selection import ValueIndex


@dataclass(frozen=True)
class MedianImputer(JsonSerializable):
    """Replaces null, NaN and infinite values with the column's exact training median."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> MedianImputer:
        """Compute each column's median, defaulting to 0 if it has no finite values."""
        medians = ValueIndex(
            unpivot_finite_values(train_df, columns), "value", ["column_name"]
        ).quantiles([0.5])
        return cls({column: medians.get((column,), [0.0])[0] for column in columns})

    def expressions(self) -> dict[str, str]:
        """Return the SQL imputation expression for each column."""
        return {
            c: f"coalesce({finite_or_null(quote_identifier(c))}, {literal(m)})"
            for c, m in self.medians.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute the columns and add ``n_filled``, the number of imputed values per row."""
        n_filled = " + ".join(
            f"int({finite_or_null(quote_identifier(column))} IS NULL)"
            for column in self.medians
        )
        return with_columns(df, self.expressions() | {"n_filled": n_filled})


@dataclass(frozen=True)
class Standardizer(JsonSerializable):
    """Computes z-scores from the training mean and *population* standard deviation (1 for constant columns).

    MLlib's ``StandardScaler`` uses the sample standard deviation and cannot pass missing values through.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> Standardizer:
        """Fit on finite values only. A column without any has no mean, and all its z-scores are null."""
        agg_exprs = {
            "mean": "IF(min(value) = max(value), min(value), avg(value))",
            "deviation": "IF(min(value) = max(value), 0D, stddev_pop(value))",
        }
        stats = aggregate(
            unpivot_finite_values(train_df, columns), ["column_name"], agg_exprs
        ).collect()
        return cls(
            dict.fromkeys(columns) | {row.column_name: row.mean for row in stats},
            dict.fromkeys(columns, 1.0)
            | {row.column_name: row.deviation or 1.0 for row in stats},
        )

    def z_score(self, column: str, value_expr: str) -> str:
        """Return SQL that standardizes ``value_expr`` using the statistics fitted for ``column``."""
        return f"({value_expr} - double({literal(self.means[column])})) / {literal(self.deviations[column])}"

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their z-scores; missing and non-finite values become null."""
        return with_columns(
            df,
            {
                c: self.z_score(c, finite_or_null(quote_identifier(c)))
                for c in self.means
            },
        )
