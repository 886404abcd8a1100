"""Tests for random forests after an ``Observation`` is used, which makes the SparkSession non-serializable."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskloom.ml.imputation import ForestImputer, ImputerForestConfig
from riskloom.ml.learners import ForestParams
from riskloom.ml.training import TrainingSet


@pytest.fixture(scope="module")
def payments(spark):
    """Create synthetic payments with high amounts labelled as fraud, and run an ``Observation`` on them."""
    df = spark.range(0, 200, numPartitions=2).selectExpr(
        "id AS row_id",
        "double(id % 10) AS amount",
        "IF(id % 7 = 0, NULL, IF(id % 10 < 5, 'web', 'mobile')) AS channel",
        "int(id % 10 >= 5) AS is_fraud",
    )
    df.observe(Observation(), F.count("*")).collect()
    return df


def test_forest_scores_after_observation(payments):
    scored = (
        TrainingSet.prepare(payments, ["amount"])
        .fit(ForestParams(3, 2))
        .score(payments)
        .collect()
    )
    assert len(scored) == 200 and all(
        row.fraud_prediction == row.is_fraud for row in scored
    )


def test_imputes_binary_category_after_observation(payments):
    imputer = ForestImputer.fit(
        payments, ["channel"], ["amount"], ["channel"], ImputerForestConfig(3, 2)
    )
    imputed = imputer.transform(payments).collect()
    assert {(row.is_fraud, row.channel) for row in imputed} == {
        (0, "web"),
        (1, "mobile"),
    }
