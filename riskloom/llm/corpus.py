"""Helpers for adding result columns to documents, directly or by joining to a bucketed copy without shuffling text."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote_identifier
from riskloom.operators.frames import spread
from riskloom.workspace import new_folder

# Each value of the ``home`` bucket key covers up to 2 ** PARTITION_BITS consecutive rows of one input partition.
PARTITION_BITS = 16

# Unless this is disabled, Spark shuffles a table bucketed by ``home`` when joining on ``home`` and ``row``.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def utf8_bytes(name: str) -> Column:
    """Return the UTF-8 bytes of ``text_or_empty(name)``."""
    return text_or_empty(name).cast("binary")


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it only once and replacing existing columns with the same names."""
    temp_col = temp_column_name(df)
    with_struct_df = df.select("*", F.explode(F.array(result)).alias(temp_col))
    field_names = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def source_partition_id(row_col: str = "row") -> Column:
    """Derive the ``home`` bucket key from a row id."""
    return F.shiftright(row_col, PARTITION_BITS).alias("home")


def write_bucketed(df: DataFrame, key: str, n_partitions: int, path: str) -> DataFrame:
    """Write ``df`` to a new path, bucketed by ``key``. Extra buckets make it less likely that partitions share one."""
    spark = df.sparkSession
    table_name = f"riskloom_corpus_{uuid.uuid4().hex}"
    if spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS_CONF, None) is None:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")
    n_buckets = min(
        2 * n_partitions, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.write.bucketBy(n_buckets, key).option(
        "parquet.compression.codec.zstd.level", 1
    )
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    bucketed_df = spark.table(table_name)
    # The resolved plan retains the file locations and bucket spec, so the catalog entry can be dropped.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@dataclass(frozen=True)
class Corpus:
    """Documents materialized once, without a shuffle, each with a ``row`` id that is stable across task retries.

    Null and duplicate document ids therefore need no special handling. The copy is bucketed by ``home``,
    so joining per-row results back shuffles only the results and never the text.
    ``frame`` contains ``home``, ``row``, the derived columns and the full input row as ``original``.
    """

    frame: DataFrame

    @classmethod
    def pin(cls, docs: DataFrame, **derived_cols: Column) -> Corpus:
        """Materialize ``docs`` and the given derived columns in the shared directory."""
        spark = docs.sparkSession
        fields_by_alias = {f"input_{i}": field for i, field in enumerate(docs.schema)}
        writable_fields = {
            name: field
            for name, field in fields_by_alias.items()
            if field.dataType.typeName() != "void"
        }
        indexed_df = (
            spread(docs)
            .select(
                F.monotonically_increasing_id().alias("row"),
                *[value.alias(name) for name, value in derived_cols.items()],
                *[
                    column(field.name).alias(name)
                    for name, field in writable_fields.items()
                ],
            )
            .select(source_partition_id(), "*")
        )

        n_partitions = max(
            docs.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        )
        bucketed_df = write_bucketed(
            indexed_df, "home", n_partitions, new_folder(spark, "corpus")
        )
        input_cols = [
            (F.col(name) if name in writable_fields else F.lit(None)).alias(f.name)
            for name, f in fields_by_alias.items()
        ]
        return cls(
            bucketed_df.select(
                "home", "row", *derived_cols, F.struct(*input_cols).alias("original")
            )
        )

    @staticmethod
    def input(name: str) -> Column:
        """Return an input column from the ``original`` struct."""
        return F.col("original").getField(name)

    @classmethod
    def bytes(cls, text_col: str) -> Column:
        """Return the UTF-8 bytes of an input column, treating null as empty."""
        return F.coalesce(cls.input(text_col).cast("string"), F.lit("")).cast("binary")

    @classmethod
    def rank(cls, id_col: str) -> Column:
        """Return a sort key struct that orders by ``id``, nulls last, with ``row`` as the tiebreaker."""
        return F.struct(
            cls.input(id_col).isNull().alias("unnamed"),
            cls.input(id_col).alias("id"),
            "row",
        )

    def joined(self, results_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``results_df``, which must be unique on ``row``. Only ``results_df`` is shuffled."""
        return self.frame.join(
            results_df.select(source_partition_id(), "*").hint("shuffle_hash"),
            ["home", "row"],
            how,
        )

    @staticmethod
    def restore(df: DataFrame, result: Column | None = None) -> DataFrame:
        """Select the original columns, then the fields of ``result``, which replace columns with the same names."""
        if result is None:
            return df.select("original.*")
        with_result_df = df.select("original", result.alias("result"))
        result_names = {
            name.lower() for name in with_result_df.schema["result"].dataType.names
        }
        passthrough_cols = [
            name
            for name in with_result_df.schema["original"].dataType.names
            if name.lower() not in result_names
        ]
        return with_result_df.select(
            *[Corpus.input(name).alias(name) for name in passthrough_cols], "result.*"
        )
