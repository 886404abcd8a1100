"""Split sizes, and the properties that the random choices must have."""

import math
from collections import Counter

import pytest

from riskloom.operators import splits
from riskloom.queries.splits import stratified_split, training_sample
from tests import brute_force
from tests.support import as_pandas, assert_same_rows, data_dir


def make_same_timestamp_df(spark, n, label="int(id % 4 = 0)"):
    return spark.range(n).selectExpr(
        "id AS row_id", "timestamp_micros(0) AS txn_timestamp", f"{label} AS is_fraud"
    )


@pytest.mark.parametrize(
    "n, sizes", [(0, (0, 0, 0)), (1, (0, 0, 1)), (20, (14, 3, 3)), (90, (62, 14, 14))]
)
def test_time_cuts_fall_at_exact_positions_even_within_one_instant(spark, n, sizes):
    found = [
        row.split_name
        for row in splits.with_time_split(make_same_timestamp_df(spark, n))
        .orderBy("row_id")
        .collect()
    ]
    assert (
        found == ["train"] * sizes[0] + ["validation"] * sizes[1] + ["test"] * sizes[2]
    )


@pytest.mark.parametrize("n, drawn", [(1, 0), (5, 2), (15, 4), (25, 8)])
def test_sample_size_is_rounded_half_to_even(spark, n, drawn):
    assert (
        splits.with_exact_sample(make_same_timestamp_df(spark, n))
        .where("in_sample")
        .count()
        == drawn
    )


def test_filters_cut_where_sorting_does(spark, odd_dir):
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet").select(
        "row_id", "txn_timestamp", "is_fraud"
    )
    by_filter = splits.with_time_split(payments).where("split_name IS NOT NULL")
    assert_same_rows(by_filter, splits.numbered_time_split(payments).drop("time_pos"))
    train = splits.get_training_rows(payments)
    assert_same_rows(
        splits.with_folds(train), splits.numbered_folds(train).drop("class_pos")
    )


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stratified_split_has_exact_sizes_and_equal_fraud_shares(spark, odd_dir, scale):
    folder = odd_dir if scale == "odd" else data_dir(scale)
    result = as_pandas(stratified_split(spark, folder))
    assert sorted(result.row_id) == sorted(
        brute_force.load_history_with_splits(folder).row_id
    )
    held_out = math.ceil(len(result) * 0.30)
    expected = {
        "train": len(result) - held_out,
        "test": math.ceil(held_out / 2),
        "validation": held_out // 2,
    }
    assert Counter(result.split_name) == expected
    for _, part in result.groupby("split_name"):
        assert abs(part.is_fraud.sum() - len(part) * result.is_fraud.mean()) <= 1
        assert (
            len(part) < 1000
            or 0.45 < (part.row_id < result.row_id.median()).mean() < 0.55
        )


def test_sample_is_spread_over_the_training_period(spark):
    train = brute_force.load_history_with_splits(data_dir("sf0.01")).query(
        "split_name == 'train'"
    )
    result = as_pandas(training_sample(spark, data_dir("sf0.01"))).merge(
        train, validate="1:1"
    )
    assert len(result) == len(train)
    assert result.in_sample.sum() == round(len(train) * 0.30)
    assert 0.45 < (result[result.in_sample].time_pos < len(train) / 2).mean() < 0.55


def test_random_choices_ignore_partitioning_but_follow_the_seed(spark):
    df = make_same_timestamp_df(spark, 200)
    for choose in (splits.with_stratified_split, splits.with_exact_sample):
        chosen = sorted(choose(df).collect())
        assert sorted(choose(df.repartition(7)).collect()) == chosen
        assert sorted(choose(df, seed=1).collect()) != chosen


def test_a_table_without_timestamps_or_fraud_is_split_at_random(spark):
    split = splits.with_split(
        make_same_timestamp_df(spark, 10, label="0").drop("txn_timestamp")
    )
    assert Counter(row.split_name for row in split.collect()) == {
        "train": 7,
        "validation": 1,
        "test": 2,
    }


def test_balanced_weights_give_each_class_half():
    assert splits.class_weights("balanced", {0: 3, 1: 1}) == {0: 2 / 3, 1: 2}
