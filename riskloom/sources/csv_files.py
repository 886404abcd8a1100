"""Read and write CSV files with headers, preserving cell values exactly."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.columns import ROW_ID
from riskloom.functions.sql import quote_identifier
from riskloom.operators.cleaning import nullify_sentinels
from riskloom.operators.frames import aggregate, create_local_df, select, with_columns
from riskloom.sources.storage import check_overwritable
from riskloom.workspace import new_folder

# Values treated as null on an exact match. These are the defaults of pandas' CSV reader.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"


@dataclass(frozen=True)
class CsvLayout:
    """Line-handling options for reading CSV files.

    If no cell contains a line break, ``multi_line=False`` lets Spark split a large file across tasks.
    Set ``line_end`` to preserve carriage returns inside cells.
    """

    multi_line: bool = True
    line_end: str | None = None


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition, using LF line endings."""
    options = {"quoteAll": True, "lineSep": "\n", "timestampFormat": _TIMESTAMP_FORMAT}
    df.write.csv(
        check_overwritable(df.sparkSession, path),
        mode="overwrite",
        **_DIALECT,
        **options,
    )


def write_report_table(
    df: DataFrame, path: str, order: str | None = None, sep: str = ","
) -> None:
    """Overwrite ``path`` with a single delimited file. ``df`` should already be aggregated."""
    single_partition_df = df.repartition(1)
    output_df = (
        single_partition_df.sortWithinPartitions(order)
        if order
        else single_partition_df
    )
    output_df.write.csv(
        check_overwritable(df.sparkSession, path), mode="overwrite", sep=sep, **_DIALECT
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_end: str | None = None,
    multi_line: bool = True,
    numbered: bool = False,
) -> DataFrame:
    """Read CSV files that share a header, treating ``MISSING_TOKENS`` as nulls.

    Without a ``schema``, all columns are strings. See ``CsvLayout`` for ``line_end`` and ``multi_line``.
    ``numbered`` adds a ``row_id`` in file order, unless the files already have that column.
    """
    string_schema = schema and StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    reader = spark.read.options(**_DIALECT, multiLine=multi_line, enforceSchema=False)
    raw_df = reader.csv(path, schema=string_schema, lineSep=line_end)
    if numbered and ROW_ID not in raw_df.columns:
        raw_df = _with_row_id(raw_df)
    cast_exprs = {
        field.name: f"try_cast({quote_identifier(field.name)} AS {field.dataType.simpleString()})"
        for field in schema or []
    }
    return with_columns(nullify_sentinels(raw_df, markers=MISSING_TOKENS), cast_exprs)


def _with_row_id(scan_df: DataFrame) -> DataFrame:
    """Add a sequential ``row_id`` in file order without shuffling the rows.

    Each ID is the row's position within its file split plus the row count of all preceding splits.
    The parsed rows are materialized first, so the CSV is parsed only once and positions stay stable.
    """
    # Spark assigns file splits by size, so monotonically_increasing_id() alone does not follow file order.
    split_exprs = {
        "_path": "_metadata.file_path",
        "_split": "_metadata.file_block_start",
    }
    indexed_df = with_columns(
        scan_df, split_exprs | {"_seen": "monotonically_increasing_id()"}
    )
    scratch_dir = new_folder(scan_df.sparkSession, "csv")
    indexed_df.write.parquet(scratch_dir)
    stored_df = scan_df.sparkSession.read.schema(indexed_df.schema).parquet(scratch_dir)

    splits = sorted(
        aggregate(
            stored_df, list(split_exprs), {"first": "min(_seen)", "n_rows": "count(*)"}
        ).collect()
    )
    first_row_ids = accumulate((split.n_rows for split in splits), initial=1)
    offsets = [
        (path, start, row_id - min_id)
        for (path, start, min_id, _), row_id in zip(splits, first_row_ids)
    ]
    offsets = create_local_df(
        scan_df.sparkSession, offsets, "_path string, _split bigint, _shift bigint"
    )
    numbered_df = with_columns(
        stored_df.join(F.broadcast(offsets), list(split_exprs)),
        {ROW_ID: "_seen + _shift"},
    )
    return select(numbered_df, [ROW_ID, *scan_df.columns])
