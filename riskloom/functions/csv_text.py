"""SQL expressions for parsing CSV file contents stored in a string column.

Spark's built-in CSV functions require one schema for all files and tolerate malformed quoting. Each
upload has its own header, and malformed lines must be distinguishable from valid ones.
"""

from __future__ import annotations

from riskloom.functions.sql import literal

_LINE_END_PATTERN = r"\r?\n"
_BOM_PATTERN = r"\A\ufeff"
# Possessive quantifiers keep matching linear-time and prevent stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z"


def lines(text: str) -> str:
    """Split a file into lines, removing the LF or CRLF endings."""
    return f"split({text}, {literal(_LINE_END_PATTERN)})"


def record_count(text: str) -> str:
    """Count the non-empty lines after the header."""
    return f"coalesce(array_size(filter({lines(text)}, (line, at) -> at > 0 AND line <> '')), 0)"


def extract_header(text: str) -> str:
    """Return the header line of a file, with any byte-order mark removed."""
    line = f"get(split({text}, {literal(_LINE_END_PATTERN)}, 2), 0)"
    return f"regexp_replace({line}, {literal(_BOM_PATTERN)}, '')"


def parse_fields(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all({line} || ',', {literal(f'({_FIELD_PATTERN}),')}, 1)"
    )
    return f"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE {literal(_VALID_LINE_PATTERN)} THEN transform(
                 {raw_fields},
                 f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f))
        END"""
