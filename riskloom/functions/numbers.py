"""Numeric SQL expressions, including safe handling of nulls, NaN, infinity and division by zero."""

from __future__ import annotations

from collections.abc import Sequence


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite (Spark orders NaN above infinity)."""
    return f"abs(double({value})) < double('inf')"


def finite_or_null(value: str) -> str:
    """Cast a value to double if it is finite, otherwise return null. Booleans become 1 and 0."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert ``log_odds`` to a probability."""
    return f"1 / (1 + exp(-({log_odds})))"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced tree, keeping the expression shallow even for thousands of terms."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
