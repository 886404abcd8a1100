"""Tests for CSV files, data dictionaries, model tables, batch tables and the checkpoint directory."""

from types import SimpleNamespace

import pytest

from riskloom import workspace
from riskloom.sources import saved_models, tables
from riskloom.sources.csv_files import MISSING_TOKENS, read_csv
from riskloom.sources.stages import write_stage
from tests.support import assert_same_rows

KEY_VALUE_SCHEMA = "k string, v int"


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_csv_stage_overwrites_previous_output_and_round_trips_typed_payments(
    spark, odd_dir, tmp_path
):
    payments = spark.read.parquet(f"{odd_dir}/payments.parquet")
    typed_df = payments.selectExpr(
        "row_id", "txn_timestamp", "nanvl(fee, NULL) AS fee", "new_device", "is_fraud"
    )
    write_stage(payments, str(tmp_path / "stage"), "csv")
    assert_same_rows(write_stage(typed_df, str(tmp_path / "stage"), "csv"), typed_df)


def test_write_stage_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_stage(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_only_exact_missing_tokens_become_null(spark, tmp_path):
    cells = [*MISSING_TOKENS, " NA", "Null", "unknown"]
    (tmp_path / "a.csv").write_text(
        "id,cell\r\n" + "".join(f"{n},{cell}\r\n" for n, cell in enumerate(cells))
    )
    actual = [row.cell for row in read_csv(spark, str(tmp_path / "a.csv")).collect()]
    assert actual == [None] * len(MISSING_TOKENS) + [" NA", "Null", "unknown"]


def test_row_ids_follow_file_order_across_files_and_splits(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "300"})
    (tmp_path / "a.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(1, 20)))
    (tmp_path / "b.csv").write_text("n\n" + "".join(f"{n}\n" for n in range(20, 300)))
    numbered_df = read_csv(spark, f"{tmp_path}/*.csv", multi_line=False, numbered=True)
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n, str(n)) for n in range(1, 300)
    ]


def test_read_dictionary_returns_trimmed_distinct_column_names(spark, tmp_path):
    (tmp_path / "dictionary.csv").write_text(
        'Column Name,Meaning\n b ,"one, two"\nA,\nb,\n,none\n'
    )
    assert tables.read_dictionary(spark, str(tmp_path / "dictionary.csv")) == ["A", "b"]


def test_missing_model_or_feature_names_raise_descriptive_errors(spark, odd_dir):
    path = f"{odd_dir}/saved_models.parquet"
    with pytest.raises(saved_models.ModelNotFoundError, match="no model 'missing'"):
        saved_models.load_models_by_name(spark, path, ["deployed", "missing"])
    with pytest.raises(saved_models.UnusableModelError, match="without feature names"):
        saved_models.load_models_by_name(spark, path, ["legacy"])
    with pytest.raises(saved_models.ModelNotFoundError, match="no model table"):
        saved_models.load_usable_models(spark, f"{odd_dir}/nowhere")
    assert saved_models.load_usable_models(spark, path)[1] == ["legacy"]


def fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(fake_session("yarn", {})[0])
    session, checkpoint_dirs = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_folder(session, "x").startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]
