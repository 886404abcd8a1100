"""Materialize intermediate tables to shared storage to truncate lineage, survive executor loss and track size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from riskloom.operators.frames import union_all
from riskloom.operators.joins import (
    BUSY_KEY_ROWS,
    build_key_hash_list,
    salted_left_join,
)
from riskloom.session import apply_defaults
from riskloom.workspace import new_folder

MAX_BROADCAST_BYTES = 16 << 20
KEY_PARTS = 4

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maps each session with writes in progress to its original cleanup setting and number of active writes.
_WRITES: dict[SparkSession, tuple[str, int]] = {}
_WRITES_LOCK = Lock()


class MaterializedTable(NamedTuple):
    """A table written to storage, with its row count and estimated in-memory size in bytes."""

    frame: DataFrame
    rows: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_BYTES

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if small. Otherwise Spark shuffles it and splits skewed partitions."""
        return F.broadcast(self.frame) if self.is_small else self.frame


def look_up(df: DataFrame, table: MaterializedTable, key: Sequence[str]) -> DataFrame:
    """Left-join a lookup table with one row per key, broadcasting it if small and salting hot keys otherwise."""
    if table.is_small:
        return df.join(F.broadcast(table.frame), list(key), "left")
    return salted_left_join(
        df,
        table.frame,
        key,
        build_key_hash_list(df, key, f"count(*) > {BUSY_KEY_ROWS}"),
    )


def apply_in_batches(
    table: MaterializedTable,
    key: str,
    transform: Callable[[DataFrame, ScratchDir], DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Apply a ``transform`` that processes each ``key`` of the table independently.

    Large tables are hash-partitioned by key into sequential batches, so only one batch's shuffle files are on disk.
    """
    if table.is_small:
        return transform(table.frame, scratch)
    batches = (
        table.frame.filter(f"pmod(xxhash64({key}), {KEY_PARTS}) = {batch_id}")
        for batch_id in range(KEY_PARTS)
    )
    return union_all(
        scratch.store(transform(batch, scratch)).frame for batch in batches
    )


def keep(df: DataFrame, purpose: str) -> MaterializedTable:
    """Materialize ``df`` outside any scratch directory, so DataFrames returned to the caller can still read it."""
    return _materialize(df, new_folder(df.sparkSession, purpose))


class ScratchDir:
    """A temporary directory for one step's intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = apply_defaults(spark)
        self._numbers = count()
        self.folder = new_folder(spark, purpose)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def store(self, df: DataFrame) -> MaterializedTable:
        """Eagerly write ``df`` to this directory and read it back."""
        return _materialize(df, f"{self.folder}/{next(self._numbers)}")

    def uri(self) -> str:
        """Return the fully qualified directory URI, for readers unaware of Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toString()

    def _resolve(self):
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def _materialize(df: DataFrame, path: str) -> MaterializedTable:
    spark = df.sparkSession
    observation = Observation()
    row_bytes = sum(
        (_estimate_bytes(F.col(field.name), field.dataType) for field in df.schema),
        F.lit(8).cast("long"),
    )
    observed_df = df.observe(
        observation, F.count("*").alias("rows"), F.sum(row_bytes).alias("size")
    )
    with _shuffle_file_cleanup(spark):
        observed_df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path),
        observation.get["rows"],
        observation.get["size"] or 0,
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes, assuming array elements are numeric."""
    match kind.typeName():
        case "string" | "binary":
            return 8 + F.coalesce(F.octet_length(value), F.lit(0))
        case "array":
            return 16 + 8 * F.coalesce(F.array_size(value), F.lit(0)).cast("long")
        case "struct":
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(16),
            )
        case _:
            return F.lit(8)


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files once a write finishes. Spark would otherwise keep them until garbage collection."""
    with _WRITES_LOCK:
        original_setting, active_writes = _WRITES.get(
            spark, (spark.conf.get(_SHUFFLE_CLEANUP), 0)
        )
        _WRITES[spark] = original_setting, active_writes + 1
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _WRITES_LOCK:
            if active_writes := _WRITES.pop(spark)[1] - 1:
                _WRITES[spark] = original_setting, active_writes
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_setting)
