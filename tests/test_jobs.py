"""Tests for batch job outputs, reports and idempotency."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from riskloom import cli
from riskloom.operators import scoring
from riskloom.operators.features import (
    BEHAVIOUR_FEATURES,
    LIGHT_INPUTS,
    with_light_features,
)
from riskloom.plans import history, score, train, uploads
from riskloom.queries import evaluation, uploads_sql
from riskloom.sources.saved_models import load_models_by_name
from riskloom.sources.tables import DataFolder
from tests import odd_tables
from tests.support import as_pandas, assert_same_rows, read_report_table, run_sql


@pytest.fixture
def data(odd_dir):
    return DataFolder(odd_dir)


def test_cli_ingests_csv_export(spark, data, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    export = tmp_path / "export.csv"
    export.write_text(
        "transaction_id,txn_timestamp,fee\nT1,2024-01-02,1\nt1,2024-01-01,2\nt2,never,3\n"
    )
    cli.main(
        [
            "ingest-export",
            "--export",
            str(export),
            "--dictionary",
            data.dictionary,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "channel" in json.loads(capsys.readouterr().out)["missing_columns"]
    assert [
        (row.row_id, row.fee) for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ] == [(1, 1)]


def test_history_scoring_reports_rejected_models_and_writes_loss_curve(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        evaluation, "new_folder", lambda spark, purpose: f"{tmp_path}/{purpose}"
    )
    scores = evaluation.predict_with_saved_models(spark, data.root)
    curve = evaluation.boosted_loss_by_round(spark, data.root)
    report = json.loads((tmp_path / "predictions/_report.json").read_text())
    assert report["refused_models"] == ["legacy"]
    assert report["zeroed_features"].keys() == set(as_pandas(scores).model_name)
    assert "email_age_days" in report["zeroed_features"]["deployed"]
    written = read_report_table(tmp_path / "loss-curve", "\t")
    assert list(written.log_loss) == pytest.approx(
        list(as_pandas(curve).sort_values("tree_no").log_loss)
    )


def test_cli_parses_hyperparameters_and_grids():
    config_json = '{"random_forest": {"trees": 7, "grid": {"depth": [2, 3]}}}'
    args = cli.build_parser().parse_args(
        ["train", "--features", "in", "--output", "out", "--candidates", config_json]
    )
    assert [
        (s.trees, s.depth) for s in args.candidates["random_forest"].settings()
    ] == [(7, 2), (7, 3)]


def test_metrics_are_exported_as_one_row(spark, data, tmp_path):
    metrics = train.export_metrics(
        spark.read.parquet(data.payments), str(tmp_path / "out"), "ip_risk_score"
    ).first()
    written = read_report_table(tmp_path / "out")
    assert list(written.columns) == ["ROC_AUC", "PR_AUC", "Precision", "Recall", "F1"]
    assert written.values.tolist() == [pytest.approx(metrics[2:])]


def test_ingests_only_valid_records_from_accepted_uploads_and_drops_label(
    spark, data, tmp_path
):
    status = as_pandas(
        uploads.ingest_uploads(
            spark, data.uploads, data.dictionary, str(tmp_path)
        ).table
    )
    ingested = pd.read_parquet(tmp_path / "records")
    non_empty_uploads = status.query("n_records > 0").set_index("upload_id")
    assert (
        ingested.upload_id.value_counts().to_dict()
        == non_empty_uploads.n_records.to_dict()
    )
    assert "is_fraud" not in ingested
    assert {name for extras in ingested.extra_columns for name, _ in extras} == {
        "memo",
        'odd, "name"',
    }


def test_light_features_reject_invalid_input_and_preserve_previous_output(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text(
        "txn_timestamp,new_device,memo\n2024-01-06T23:30:00-02:00,True,x\n"
    )
    (tmp_path / "bad.csv").write_text(
        "txn_timestamp,new_device,memo\nyesterday,True,x\n"
    )
    uploads.build_light_features(spark, f"{tmp_path}/good.csv", f"{tmp_path}/out")
    with pytest.raises(ValueError, match="1 unreadable txn_timestamp"):
        uploads.build_light_features(spark, f"{tmp_path}/bad.csv", f"{tmp_path}/out")
    row = spark.read.parquet(f"{tmp_path}/out").first()
    assert (
        row.txn_hour,
        row.txn_day_of_week,
        row.txn_month,
        row.new_device,
        row.memo,
    ) == (1, 6, 1, 1, "x")


def test_scoring_reports_rejections_zeroed_features_and_upload_summaries(
    spark, data, tmp_path
):
    report = score.score_uploads(
        spark, data.uploads, data.dictionary, data.models, str(tmp_path)
    ).report
    errors = as_pandas(run_sql(uploads_sql.INGEST_UPLOADS, data.root)).query(
        "status == 'error'"
    )
    rejected = pd.read_parquet(tmp_path / "refused")
    assert dict(zip(rejected.upload_id, rejected.missing_columns)) == dict(
        zip(errors.upload_id, errors.missing_columns)
    )
    assert {"txn_day", "txn_count_24h", "email_age_days", "is_fraud"} < set(
        report["zeroed_features"]
    )
    assert not {"txn_hour", "dest_currency_chf"} & set(report["zeroed_features"])
    dashboard = spark.read.parquet(f"{tmp_path}/dashboard").drop("received_at")
    assert_same_rows(dashboard, run_sql(uploads_sql.UPLOAD_DASHBOARD, data.root))
    assert pd.read_parquet(tmp_path / "preview").upload_id.value_counts().max() == 5


def test_aligned_features_are_non_null_and_match_model_order(spark, data):
    (model,) = load_models_by_name(spark, data.models, ["deployed"])
    records = with_light_features(
        uploads.UploadBatch.read(spark, data.uploads, data.dictionary).cleaned()
    )
    aligned = as_pandas(scoring.align_features(records, model, LIGHT_INPUTS))
    assert list(aligned.columns) == model.feature_names
    assert aligned.notna().all().all()
    assert not aligned.email_age_days.any()


@pytest.fixture
def earlier_uploads(tmp_path):
    table = odd_tables.uploads()
    pq.write_table(
        table.filter(pc.field("received_at") <= table["received_at"][1]),
        tmp_path / "earlier.parquet",
    )
    return str(tmp_path / "earlier.parquet")


def test_incremental_merge_is_idempotent_and_matches_full_merge(
    spark, data, earlier_uploads, tmp_path
):
    table_path = str(tmp_path / "history")
    with pytest.raises(FileNotFoundError):
        history.merge_uploads(spark, data.uploads, data.dictionary, table_path)
    history.init_history(spark, data.payments, table_path)
    upload_paths = (earlier_uploads, data.uploads, data.uploads)
    merges = [
        history.merge_uploads(spark, path, data.dictionary, table_path)
        for path in upload_paths
    ]
    assert [merge.report["inserted"] > 0 for merge in merges] == [True, True, False]
    expected = run_sql(uploads_sql.MERGE_UPLOADS_INTO_HISTORY, data.root)
    assert_same_rows(
        history.init_history(spark, data.payments, table_path).table.select(
            expected.column_names
        ),
        expected,
    )


def test_incremental_feature_refresh_is_idempotent_and_matches_full_refresh(
    spark, data, earlier_uploads, tmp_path
):
    table_path = str(tmp_path / "features")
    history.init_customer_features(spark, data.payments, table_path)
    for path in (earlier_uploads, data.uploads, data.uploads):
        result = history.refresh_customer_features(
            spark, path, data.dictionary, table_path
        )
    assert result.report["changes"] == {}
    columns = ["origin", "source_id", "line_no", *BEHAVIOUR_FEATURES, "change_kind"]
    assert_same_rows(
        result.table.select(columns),
        run_sql(uploads_sql.REFRESH_CUSTOMER_FEATURES, data.root),
    )
