"""Tests that a trained model scores consistently across jobs, including on incomplete inputs."""

import json

import pandas as pd
import pytest

from riskloom.columns import UNLABELLED_COLUMNS
from riskloom.ml.model import FraudModel
from riskloom.plans import score, train
from riskloom.queries.shared_sql import HISTORY_CTES, with_features
from riskloom.sources.saved_models import UnusableModelError
from riskloom.sources.tables import DataFolder
from tests import odd_tables
from tests.support import as_pandas, assert_same_rows, run_sql
from tests.tiny_models import TINY_CANDIDATES

# Synthetic payments for a customer that exists in the payment history.
RECORDS = [
    {
        "transaction_id": f"t{n}",
        "customer_id": "busy",
        "txn_timestamp": f"1970-01-0{n}",
        "fee": str(n),
        "channel": "web",
    }
    for n in range(1, 5)
]


def make_csv_text(columns=UNLABELLED_COLUMNS):
    return "".join(
        odd_tables.csv_line(line) + "\n"
        for line in [columns, *([r.get(c) for c in columns] for r in RECORDS)]
    )


@pytest.fixture(scope="module")
def model(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    train.fit_model(
        spark,
        DataFolder(odd_dir).payments,
        str(output_dir),
        "logistic",
        TINY_CANDIDATES,
    )
    return f"{output_dir}/model"


def test_stored_payment_scores_match_reloaded_model(spark, odd_dir, model, tmp_path):
    features_df = spark.createDataFrame(
        run_sql(f"WITH {HISTORY_CTES} {with_features('history')}", odd_dir)
    )
    scores = score.score_payments(
        spark, DataFolder(odd_dir).payments, model, str(tmp_path)
    ).table
    columns = ["row_id", "fraud_probability"]
    assert_same_rows(
        scores.select(columns),
        FraudModel.load(spark, model).score(features_df).select(columns),
    )


def test_missing_columns_are_zero_filled_and_nulls_are_imputed_with_median(
    spark, odd_dir, tmp_path
):
    train.fit_model(
        spark,
        DataFolder(odd_dir).payments,
        f"{tmp_path}/fit",
        "logistic",
        TINY_CANDIDATES,
        stored_inputs_only=True,
    )
    (tmp_path / "a.csv").write_text(
        make_csv_text(["fee", "txn_timestamp", "ip_risk_score", "transaction_id"])
    )
    (tmp_path / "no_keys.csv").write_text(make_csv_text(["fee"]))
    result = score.score_uploads_any_schema(
        spark, f"{tmp_path}/*.csv", f"{tmp_path}/fit/model", f"{tmp_path}/out"
    )
    trained_model = FraudModel.load(spark, f"{tmp_path}/fit/model")
    scores = as_pandas(result.table).sort_values("line_no")

    missing_features = sorted(
        set(trained_model.feature_names) - {"fee", "ip_risk_score"}
    )
    assert set(zip(scores.absent_features, scores.n_filled)) == {
        (",".join(missing_features), 1)
    }
    assert result.report["incomplete_uploads"] == 2
    imputed_inputs = pd.DataFrame(
        {
            "fee": [1.0, 2.0, 3.0, 4.0],
            "ip_risk_score": trained_model.inputs.numeric["ip_risk_score"][0],
        }
    )
    expected = trained_model.score(
        spark.createDataFrame(
            imputed_inputs.assign(**dict.fromkeys(missing_features, 0.0))
        )
    )
    assert list(scores.fraud_probability) == pytest.approx(
        list(as_pandas(expected).fraud_probability)
    )


def test_load_rejects_model_with_missing_artifacts_or_feature_names(
    spark, model, tmp_path
):
    with open(f"{model}/model.json") as file:
        manifest = json.load(file)
    for overrides, expected_message in [
        ({}, "incomplete"),
        ({"feature_names": []}, "without feature names"),
    ]:
        (tmp_path / "model.json").write_text(json.dumps(manifest | overrides))
        with pytest.raises(UnusableModelError, match=expected_message):
            FraudModel.load(spark, str(tmp_path))
