"""SQL expressions for cleaning and parsing raw cell values in payment files.

Except for ``normalize_text`` and ``trim_whitespace``, these functions expect normalized text. The
generated SQL repeats its argument, so pass a column rather than an expensive expression.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import literal, format_literals

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Normalized strings that represent a missing value.
MISSING_MARKERS = ("", "unknown", "na", "n/a", "nan", "null", "none")

# Known misspellings of whole values, per column.
TYPO_CORRECTIONS = {
    "channel": {"weeb": "web"},
    "kyc_tier": {"standrd": "standard", "enhancd": "enhanced"},
}

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?\z"
_DATE_PATTERN = r"(?:19|20|21)[0-9]{2}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ t]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?\z"
)
_EARLIEST = "TIMESTAMP '1900-01-01 00:00:00Z'"
_LATEST = "TIMESTAMP '2199-12-31 23:59:59.999999Z'"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def normalize_text(text: str) -> str:
    """Trim and lowercase text."""
    return f"lower({trim_whitespace(text)})"


def nullify_markers(text: str, markers: Iterable[str] = MISSING_MARKERS) -> str:
    """Replace any value in ``markers`` with null."""
    return f"IF({text} IN ({format_literals(markers)}), NULL, {text})"


def replace_values(text: str, replacements: Mapping[str, str]) -> str:
    """Replace values that exactly match a key in ``replacements``."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in replacements.items()
    )
    return f"CASE {text} {cases} ELSE {text} END" if cases else text


def parse_number(text: str) -> str:
    """Parse a finite double, or return null. Stricter than a cast, which accepts ``1d`` and ``inf``."""
    return f"IF({text} RLIKE {literal(_NUMBER_PATTERN)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_flag(text: str) -> str:
    """Parse a boolean flag: 1 for ``true`` or numeric one, 0 for ``false`` or numeric zero, otherwise null."""
    value = f"try_cast({text} AS DOUBLE)"
    return (
        f"CASE WHEN {text} IN ('false', '0') THEN 0 WHEN {text} IN ('true', '1') THEN 1 "
        f"WHEN {text} RLIKE {literal(_NUMBER_PATTERN)} AND {value} IN (0, 1) THEN int({value}) END"
    )


def parse_timestamp(text: str, formats: Iterable[str] = ()) -> str:
    """Parse an ISO 8601 date or datetime as a timestamp, or return null. Values without an offset are UTC.

    The regex rejects values that a plain cast would accept, such as ``now`` or ``2024``.
    ``formats`` are fallback Spark datetime patterns without a time zone, tried in order. Only the
    years 1900 to 2199 are valid.
    """
    utc_suffix = (
        f"CASE WHEN length({text}) = 10 THEN ' 00:00:00Z' "
        f"WHEN endswith({text}, 'z') OR substr({text}, -6, 1) IN ('+', '-') THEN '' ELSE 'Z' END"
    )
    parsed_iso = f"try_cast(upper({text}) || {utc_suffix} AS TIMESTAMP)"
    attempts = [f"IF({text} RLIKE {literal(_TIMESTAMP_PATTERN)}, {parsed_iso}, NULL)"]
    for fmt in formats:
        parsed = f"try_to_timestamp({text} || ' Z', {literal(f'{fmt} X')})"
        attempts.append(
            f"IF({parsed} BETWEEN {_EARLIEST} AND {_LATEST}, {parsed}, NULL)"
        )
    return f"coalesce({', '.join(attempts)})"
