"""Tests for fitting, saving and applying vocabularies, code tables, imputers and scalers."""

import re

import pytest
from riskloom.ml.inputs import FeatureStats
from riskloom.operators import encoding, joins
from riskloom.operators.cleaning import correct_categories
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.frames import create_local_df
from riskloom.operators.scaling import MedianImputer, Standardizer
from tests.support import as_pandas, assert_same_rows


def column(spark, values, dtype="string"):
    return create_local_df(spark, [(value,) for value in values], f"c {dtype}")


def test_first_level_null_and_unseen_values_encode_as_zeros(spark, tmp_path):
    Vocabulary.fit(column(spark, ["b", "a", None, "c"]), ["c"], drop_first=True).save(
        spark, f"{tmp_path}/v.json"
    )
    encoded = Vocabulary.load(spark, f"{tmp_path}/v.json").transform(
        column(spark, ["b", "a", None, "c", "new"])
    )
    assert as_pandas(encoded).to_dict("list") == {
        "c_b": [1, 0, 0, 0, 0],
        "c_c": [0, 0, 0, 1, 0],
    }


def test_indicator_names_do_not_collide_with_existing_columns(spark):
    df = create_local_df(spark, [("x", 5)], "c string, c_x int")
    assert Vocabulary.fit(df, ["c"]).transform(df).first().asDict() == {
        "c_x": 5,
        "c_x__2": 1,
    }


def test_high_cardinality_column_encodes_to_indices_and_sparse_vectors(spark):
    df = spark.range(12_001).selectExpr(
        "id",
        "int(id % 2) AS is_fraud",
        "IF(id < 12000, format_string('v%05d', id), NULL) AS c",
    )
    vocabulary = Vocabulary.fit(df, ["c"])
    indexed = vocabulary.with_slots(
        vocabulary.with_active_indicators(df, "active", "|")
    )
    assert (
        indexed.where("c_slot = id AND n_slots = 12000 AND active = 'c_' || c").count()
        == 12_000
    )
    stats, _ = FeatureStats.fit(df, [], ["c"])
    last_vector, null_vector = (
        row.features
        for row in stats.with_vector(stats.prepare(df.where("id >= 11999"))).collect()
    )
    assert (last_vector.size, list(last_vector.indices), list(null_vector.indices)) == (
        12_000,
        [11_999],
        [],
    )


@pytest.mark.parametrize("broadcast_rows", [0, 8, 10**6])
def test_encode_decode_round_trip(spark, odd_dir, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(encoding, "BUSY_KEY_ROWS", 40)
    columns = ["customer_id", "device_id", "channel"]
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet").select(
        "row_id", *columns
    )
    codes = encoding.build_code_table(payments, columns)
    encoded = encoding.encode_levels(payments, codes, columns)
    assert {dtype for _, dtype in encoded.dtypes} == {"bigint"}
    assert_same_rows(
        encoding.decode_levels(encoded, codes, columns), payments.fillna("nan")
    )


def test_z_scores_use_population_stddev_of_training_data(spark, tmp_path):
    Standardizer.fit(column(spark, [1.0, 3.0, None], "double"), ["c"]).save(
        spark, f"{tmp_path}/s.json"
    )
    scaled = Standardizer.load(spark, f"{tmp_path}/s.json").transform(
        column(spark, [1.0, 5.0, float("inf")], "double")
    )
    assert [row.c for row in scaled.collect()] == [-1, 3, None]


def test_saved_medians_impute_new_data(spark, tmp_path):
    MedianImputer.fit(column(spark, [1, 2, 10, 100], "int"), ["c"]).save(
        spark, f"{tmp_path}/m.json"
    )
    imputed = MedianImputer.load(spark, f"{tmp_path}/m.json").transform(
        column(spark, [None, 3], "int")
    )
    assert [tuple(row) for row in imputed.collect()] == [(6, 1), (3, 0)]
