"""Tests for processing a large table in batches."""

from riskloom.llm.scratch import (
    KEY_PARTS,
    MAX_BROADCAST_BYTES,
    ScratchDir,
    apply_in_batches,
)


def test_large_table_is_shuffled_in_batches_partitioned_by_key(spark):
    df = spark.range(4_000).selectExpr("nullif(id % 400, 0) AS key")
    batch_sizes = []

    def count_by_key(batch_df, scratch):
        batch_sizes.append(batch_df.count())
        return batch_df.groupBy("key").count()

    with ScratchDir(spark, "test") as scratch:
        large_table = scratch.store(df)._replace(size=MAX_BROADCAST_BYTES + 1)
        key_counts = apply_in_batches(
            large_table, "key", count_by_key, scratch
        ).collect()
    assert len(key_counts) == 400 and dict(key_counts) == dict.fromkeys(
        [None, *range(1, 400)], 10
    )
    assert len(batch_sizes) == KEY_PARTS and max(batch_sizes) < 1.5 * 4_000 / KEY_PARTS
