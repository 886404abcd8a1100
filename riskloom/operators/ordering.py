"""Scalable row numbering, running totals and top-k for groups too large for one task.

A window function processes an entire group in one task. These operators instead split the data into
balanced range partitions, process them in parallel and propagate only per-partition subtotals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import over_clause, quote_identifier
from riskloom.operators.frames import (
    aggregate,
    create_local_df,
    repartition_by_size,
    select,
    with_columns,
)
from riskloom.sources.storage import check_overwritable
from riskloom.workspace import materialize, new_folder


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows globally using range partitioning, ascending with nulls last."""
    sort_keys = [F.asc_nulls_last(quote_identifier(name)) for name in order_by]
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def top_rows(
    df: DataFrame, k: int, order_by: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group by the SQL ordering ``order_by``, numbered from 1.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    return with_columns(
        df, {output_col: f"row_number() {over_clause(by, order_by)}"}
    ).filter(f"{quote_identifier(output_col)} <= {k}")


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
    path: str | None = None,
) -> DataFrame:
    """Add a 1-based row number and ``group_size`` per group. ``by`` must have low cardinality.

    The rows are written as sorted Parquet files; pass ``path`` to keep them.
    Each row number is then the row's index in its file plus an offset from the preceding files.
    """
    spark = df.sparkSession
    path = check_overwritable(spark, path) if path else new_folder(spark, "sorted")
    sort_rows(df, [*by, *order_by]).write.option("maxRecordsPerFile", 0).parquet(
        path, "overwrite"
    )
    sorted_df = spark.read.schema(df.schema).parquet(path)
    sorted_df = select(
        sorted_df, df.columns, _file="_metadata.file_name", _index="_metadata.row_index"
    )

    file_stats_df = aggregate(
        sorted_df, ["_file", *by], {"_shift": "min(_index)", "group_size": "count(*)"}
    )
    group_counts, offsets = Counter(), []
    for file, *group, start, size in sorted(
        file_stats_df.collect(), key=lambda row: _parse_task_number(row[0])
    ):
        offsets.append((file, tuple(group), group_counts[tuple(group)] - start + 1))
        group_counts[tuple(group)] += size
    records = [
        (file, *group, offset, group_counts[group]) for file, group, offset in offsets
    ]

    joined_df = sorted_df.join(
        F.broadcast(create_local_df(spark, records, file_stats_df.schema)),
        ["_file", *by],
    )
    return select(
        joined_df, [*df.columns, "group_size"], **{output_col: "_index + _shift"}
    )


def _parse_task_number(file_name: str) -> int:
    """Parse the task number from a part file name, e.g. 7 from ``part-00007-....parquet``."""
    return int(file_name.split("-")[1])


def with_bucket(
    df: DataFrame, value_expr: str, edges_col: str, max_edges: int, output_col: str
) -> DataFrame:
    """Add a bucket index: the number of entries in the sorted array ``edges_col`` that are <= ``value_expr``.

    The binary search is unrolled into one projection per step, so it runs as generated code.
    """
    search_df, bucket_expr = df, "0"
    for bit in reversed(range(max_edges.bit_length())):
        step = 1 << bit
        increment_expr = f"IF(get({quote_identifier(edges_col)}, {bucket_expr} + {step - 1}) <= {value_expr}, {step}, 0)"
        search_df = with_columns(
            search_df, {f"_search{bit}": f"{bucket_expr} + {increment_expr}"}
        )
        bucket_expr = f"_search{bit}"
    return select(search_df, df.columns, **{output_col: bucket_expr})


@dataclass(frozen=True)
class RunningTotal:
    """Specification of a cumulative sum of column ``amount``, output as column ``name``.

    ``descending`` sums in reverse order, and ``inclusive`` includes the current row. The sum resets
    whenever column ``restart`` changes; that column must be non-decreasing in the sort order.
    """

    name: str
    amount: str
    descending: bool = False
    inclusive: bool = True
    restart: str | None = None


def _window_sum(
    total: RunningTotal, partition_by: Sequence[str], order_col: str, inclusive: bool
) -> str:
    direction = "DESC" if total.descending else "ASC"
    frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    return f"sum({quote_identifier(total.amount)}) {over_clause(partition_by, f'{quote_identifier(order_col)} {direction} NULLS FIRST', frame)}"


def with_running_totals(
    df: DataFrame,
    order_col: str,
    totals: Sequence[RunningTotal],
    by: Sequence[str] = (),
    n_rows: int = 0,
    sum_ties: bool = False,
) -> DataFrame:
    """Add running totals ordered by the numeric ``order_col``. Each must sum a different column.

    ``order_col`` must be non-null and unique within a group, so aggregate ties first. The rows are
    range-partitioned and materialized, giving stable partitions that are balanced even for skewed values.
    Each is then summed by a regular window, seeded with an offset row holding the preceding partitions' subtotal.
    Given an ``n_rows`` estimate, the partition count scales with it instead of using the session default.
    With ``sum_ties``, tied rows are merged within their partition: amounts are summed and other columns dropped.
    """
    partitioned_df = repartition_by_size(df, [*by, order_col], n_rows, in_ranges=True)
    subtotal_exprs = {
        total.amount: f"sum({quote_identifier(total.amount)})" for total in totals
    }
    if sum_ties:
        partitioned_df = aggregate(partitioned_df, [*by, order_col], subtotal_exprs)
    partitioned_df = with_columns(partitioned_df, {"_part": "spark_partition_id()"})
    # The rename keeps a projection on top of the plan: Spark fails to plan a self-union of a bare checkpoint.
    materialized_df = materialize(partitioned_df).withColumnRenamed("_part", "_slice")
    restart_cols = sorted({total.restart for total in totals if total.restart})
    window_keys = [*by, *restart_cols, "_slice"]

    subtotals_df = aggregate(
        materialized_df,
        window_keys,
        {"_start": f"min({quote_identifier(order_col)})", **subtotal_exprs},
    )
    # Each group has only one subtotal per partition and restart value, regardless of its row count.
    if by:
        subtotals_df = subtotals_df.repartition(*map(quote_identifier, by))
    offset_exprs = {
        t.amount: _window_sum(t, [*by, t.restart] if t.restart else by, "_start", False)
        for t in totals
    }
    running_exprs = {
        t.name: f"coalesce({_window_sum(t, window_keys, order_col, t.inclusive)}, 0)"
        for t in totals
    }

    # Offset rows have a null ``order_col``, which sorts first in both directions.
    with_offsets_df = materialized_df.unionByName(
        select(subtotals_df, window_keys, **offset_exprs), allowMissingColumns=True
    )
    return (
        with_columns(
            repartition_by_size(with_offsets_df, window_keys, n_rows), running_exprs
        )
        .filter(f"{quote_identifier(order_col)} IS NOT NULL")
        .drop("_slice")
    )
