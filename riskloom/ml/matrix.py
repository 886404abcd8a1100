"""Partitioning and concurrency helpers for learners that make many passes over the training data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import ROW_ID

# Partition count and partition size both scale with the square root of the row count. Partition size
# ranges from this minimum up to the most rows that fit comfortably in an executor's cache.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 200_000


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Distribute rows evenly over a number of partitions that depends only on ``n_rows``.

    MLlib generates random numbers per partition. Partitioning and sorting by row ID makes a seeded
    fit reproducible on any cluster, regardless of input layout or task retries.
    """
    n_partitions = max(
        2,
        math.ceil(math.sqrt(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return df.repartition(n_partitions, ROW_ID).sortWithinPartitions(ROW_ID)


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many forests can be fitted concurrently on ``n_rows`` rows each.

    Each fit caches its own copy of the rows, with a bootstrap count per tree. One or two large fits
    saturate all cores, and more would only evict each other's cached data.
    """
    return math.ceil(
        2 * spark.sparkContext.defaultParallelism * MAX_ROWS_PER_TASK / max(1, n_rows)
    )
