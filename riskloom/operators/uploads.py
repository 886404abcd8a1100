"""Header validation and record parsing for uploaded CSV files.

The input has one row per delivery: ``upload_id``, ``file_name``, ``received_at`` and ``csv_text``.
Deliveries with the same id are duplicates of one upload and count once. Each file is parsed using its
own header, and is accepted if the header has all expected columns; only the label is optional.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.columns import (
    KEY_COLUMNS,
    LABEL,
    RECORD_KEY,
    TIMESTAMP,
    UNLABELLED_COLUMNS,
    resolve_timestamp_column,
)
from riskloom.functions import cells, csv_text
from riskloom.functions.sql import literal, string_array_literal
from riskloom.operators.cleaning import (
    clean_text,
    apply_value_corrections,
    cast_key_columns,
    get_valid_payments,
)
from riskloom.operators.frames import (
    aggregate,
    with_columns_no_pushdown,
    select,
    spread,
    with_columns,
)
from riskloom.operators.joins import join_key_hash_list, build_key_hash_list
from riskloom.operators.profiling import TEXT_KIND, TEXT_KIND_COUNTS

IS_ACCEPTED = "missing_columns = ''"
LARGE_FILE_BYTES = 16 << 20

_HEADER_NAMES = "array_remove(array_distinct(header), '')"


def _payment_column_names(expected_cols: Sequence[str]) -> str:
    return string_array_literal(
        resolve_timestamp_column(expected_cols) if name == TIMESTAMP else name
        for name in UNLABELLED_COLUMNS
    )


def _with_header(uploads_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    header_line_df = with_columns(
        uploads_df, {"first_line": csv_text.extract_header("csv_text")}
    )
    header_expr = f"coalesce(IF(first_line = '', NULL, {csv_text.parse_fields('first_line')}), array())"
    required_array = string_array_literal(sorted(set(expected_cols) - {LABEL}))
    missing_expr = f"array_join(array_except({required_array}, header), ',')"
    return with_columns(
        with_columns_no_pushdown(header_line_df, {"header": header_expr}),
        {"missing_columns": missing_expr},
    )


def check_headers(uploads_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Return one row per upload with its ``missing_columns``, which is empty for accepted uploads."""
    headers_df = _with_header(uploads_df, expected_cols)
    return select(
        headers_df, ["upload_id", "file_name", "received_at", "missing_columns"]
    ).distinct()


def get_rejected_uploads(
    uploads_df: DataFrame, expected_cols: Sequence[str]
) -> DataFrame:
    """Return the uploads that fail header validation, with their missing columns."""
    return check_headers(uploads_df, expected_cols).filter(f"NOT {IS_ACCEPTED}")


def find_missing_columns(uploads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per upload, with the ``columns`` missing from its header as the sorted array ``lacking``."""
    missing_expr = f"array_except({string_array_literal(sorted(columns))}, header)"
    return select(
        _with_header(uploads_df, []), ["upload_id"], lacking=missing_expr
    ).distinct()


def header_differences(
    uploads_df: DataFrame, expected_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each ``missing`` or ``extra`` column in each upload's header."""

    def build_diff_expr(left: str, right: str, status: str) -> str:
        entry = f"struct(name AS column_name, '{status}' AS status)"
        return f"transform(array_except({left}, {right}), name -> {entry})"

    expected_array = string_array_literal(expected_cols)
    diff_expr = f"{build_diff_expr(expected_array, 'header', 'missing')} || {build_diff_expr(_HEADER_NAMES, expected_array, 'extra')}"
    differences_df = _with_header(uploads_df, expected_cols).selectExpr(
        "upload_id", f"inline({diff_expr})"
    )
    is_blocking = f"status = 'missing' AND column_name <> {literal(LABEL)}"
    return with_columns(differences_df.distinct(), {"blocking": is_blocking})


def parse_records(uploads_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Parse accepted uploads into one row per record, with its line, ``fields`` and ``malformed`` flag.

    Most files are parsed in the task that reads them. Only duplicate or very large uploads are
    repartitioned by line, so a single huge file is parsed in parallel. Instead of the header, each line
    carries the payment column indices (``places``) and the other columns' names and indices (``others``).
    """

    def build_index_expr(name: str) -> str:
        return f"int(array_position(header, {name})) - 1"

    payment_columns = _payment_column_names(expected_cols)
    layout_exprs = {
        "n_fields": "size(header)",
        "places": f"transform({payment_columns}, name -> {build_index_expr('name')})",
        "others": (
            f"transform(array_except({_HEADER_NAMES}, {payment_columns}),"
            f" name -> struct(name AS name, {build_index_expr('name')} AS place))"
        ),
    }

    def explode_lines(df: DataFrame) -> DataFrame:
        files_df = with_columns(
            _with_header(df, expected_cols).filter(IS_ACCEPTED), layout_exprs
        )
        metadata_cols = ["upload_id", "received_at", *layout_exprs]
        lines_df = files_df.selectExpr(
            *metadata_cols,
            f"posexplode({csv_text.lines('csv_text')}) AS (at, line_text)",
        )
        return select(
            lines_df.filter("at > 0 AND line_text <> ''"),
            [*metadata_cols, "line_text"],
            line_no="at + 1L",
        )

    def dedupe_and_repartition(df: DataFrame) -> DataFrame:
        return explode_lines(df.dropDuplicates(["upload_id"])).repartition(*RECORD_KEY)

    duplicate_keys = build_key_hash_list(uploads_df, ["upload_id"], "count(*) > 1")
    if duplicate_keys is None:
        records_df = dedupe_and_repartition(uploads_df)
    else:
        flagged_df = join_key_hash_list(
            spread(uploads_df), ["upload_id"], duplicate_keys, "left"
        )
        can_skip_shuffle = (
            f"_listed IS NULL AND octet_length(csv_text) <= {LARGE_FILE_BYTES}"
        )
        records_df = explode_lines(flagged_df.filter(can_skip_shuffle)).union(
            dedupe_and_repartition(flagged_df.filter(f"NOT ({can_skip_shuffle})"))
        )
    parsed_df = with_columns_no_pushdown(
        records_df, {"fields": csv_text.parse_fields("line_text")}
    )
    return with_columns(
        parsed_df, {"malformed": "fields IS NULL OR size(fields) <> n_fields"}
    )


def _cells(columns: Sequence[str]) -> dict[str, str]:
    return {
        name: f"get(fields, places[{UNLABELLED_COLUMNS.index(name)}])"
        for name in columns
    }


def raw_records(records_df: DataFrame) -> DataFrame:
    """Return well-formed records as strings, without the label. Non-payment columns go in ``extra_columns``."""
    extras_expr = f"filter(others, other -> other.name <> {literal(LABEL)})"
    return select(
        records_df.filter("NOT malformed"),
        [*RECORD_KEY, "received_at"],
        **_cells(UNLABELLED_COLUMNS),
        extra_columns=f"map_from_entries(transform({extras_expr}, e -> struct(e.name, get(fields, e.place))))",
    )


def clean_records(
    records_df: DataFrame, timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the well-formed records with a transaction id and a valid timestamp, cast and corrected."""
    return apply_value_corrections(
        get_valid_payments(
            raw_records(records_df).drop("extra_columns"), timestamp_formats
        )
    )


def rejected_records(
    records_df: DataFrame, timestamp_formats: Sequence[str] = ()
) -> DataFrame:
    """Return exactly the records dropped by ``clean_records``, with the first failed check as ``reason``."""
    key_exprs = _cells(KEY_COLUMNS)
    timestamp_text = cells.nullify_markers(cells.normalize_text(key_exprs[TIMESTAMP]))
    keyed_df = select(
        records_df,
        [*RECORD_KEY, "line_text", "malformed"],
        **key_exprs,
        stamp_text=timestamp_text,
    )
    reason_expr = """
        CASE WHEN malformed THEN 'malformed'
             WHEN transaction_id IS NULL THEN 'missing_transaction_id'
             WHEN stamp_text IS NULL THEN 'missing_timestamp'
             ELSE 'invalid_timestamp' END"""
    rejected_df = cast_key_columns(keyed_df, timestamp_formats).filter(
        f"malformed OR transaction_id IS NULL OR {TIMESTAMP} IS NULL"
    )
    return select(rejected_df, RECORD_KEY, reason=reason_expr, line_text="line_text")


def ingestion_status(
    uploads_df: DataFrame, expected_cols: Sequence[str], stored_df: DataFrame
) -> DataFrame:
    """Return each upload's status and its counts of stored and malformed records."""
    files_df = select(
        _with_header(uploads_df, expected_cols),
        ["upload_id", "file_name", "missing_columns"],
        n_lines=f"IF({IS_ACCEPTED}, {csv_text.record_count('csv_text')}, 0)",
    )
    return select(
        files_df.distinct().join(
            aggregate(stored_df, ["upload_id"], {"n_stored": "count(*)"}),
            "upload_id",
            "left",
        ),
        ["upload_id", "file_name"],
        status=f"IF({IS_ACCEPTED}, 'success', 'error')",
        missing_columns="missing_columns",
        n_records="coalesce(n_stored, 0)",
        n_malformed="n_lines - coalesce(n_stored, 0)",
    )


def column_types(uploads_df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Infer whether each column of each accepted upload is empty, numeric, boolean or text."""
    payment_columns = (
        f"zip_with({_payment_column_names(expected_cols)}, places,"
        " (name, place) -> struct(name AS name, place AS place))"
    )
    well_formed_df = parse_records(uploads_df, expected_cols).filter("NOT malformed")
    exploded_df = well_formed_df.selectExpr(
        "upload_id", "fields", f"inline({payment_columns} || others)"
    )
    values_df = select(
        exploded_df.filter("place >= 0"),
        ["upload_id"],
        column_name="name",
        value="get(fields, place)",
    )
    # Add one null per header column so files with no well-formed records still report their columns.
    accepted_df = _with_header(uploads_df, expected_cols).filter(IS_ACCEPTED)
    placeholders_df = accepted_df.selectExpr(
        "upload_id", f"explode({_HEADER_NAMES})", "string(NULL)"
    )

    group_cols = ["upload_id", "column_name"]
    counts_df = aggregate(
        clean_text(values_df, ["value"]).union(placeholders_df),
        group_cols,
        TEXT_KIND_COUNTS,
    )
    return select(
        counts_df,
        group_cols,
        kind=TEXT_KIND,
        n_values="n_values",
        n_not_numeric="n_not_numeric",
    )
