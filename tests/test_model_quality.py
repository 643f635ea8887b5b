"""Test the quality guarantees of the forests and the perceptron at the minimum table sizes where they apply."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import RandomForestRegressor

from cutline.estimators import forests as trainer
from cutline.estimators.forests import ForestSpec, train_forests
from cutline.plans import forests
from tests.support import index_by_key
from tests.test_models import column, to_spark_df


def rmse(errors) -> float:
    return np.sqrt(np.mean(np.square(errors)))


def fit_predict_least_squares(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    return x_test @ np.linalg.lstsq(x, y, rcond=1e-10)[0]


def test_leaf_size_uses_row_counts_and_weak_features_are_detected(spark, monkeypatch):
    monkeypatch.setattr(trainer, "GROVE_NODES", 150)
    rng, n = np.random.default_rng(0), 3000
    pdf = pd.DataFrame(
        {
            "id": range(n),
            "fold": 0,
            "a": rng.integers(3, size=n),
            "b": rng.integers(2, size=n),
        }
    )
    pdf["plain"], pdf["mixed"] = pdf.a, pdf.a + 0.08 * pdf.b + rng.normal(0, 0.01, n)
    specs = [
        ForestSpec("plain", ["a"], [], 10, 2, n_trees=20),
        ForestSpec("mixed", ["a", "b"], [], 10, 2, n_trees=25),
    ]
    result = train_forests(
        to_spark_df(spark, pdf), ["id"], specs, seed=1, cross_validate=False
    )
    for target, max_rmse in (("plain", 1e-9), ("mixed", 0.012)):
        assert (
            rmse(
                column(result.in_sample.where(f"target_name = '{target}'"), "predicted")
                - pdf[target]
            )
            < max_rmse
        )
    assert (
        index_by_key(result.importances, "target_name", "feature")["mixed", "b"][
            "importance"
        ]
        > 0.001
    )


def test_tree_batches_reuse_cached_feature_vectors(spark, monkeypatch, capsys):
    def explain_and_fit(estimator, vectors_df):
        vectors_df.explain()
        return original_fit(estimator, vectors_df)

    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", explain_and_fit)
    monkeypatch.setattr(trainer, "GROVE_NODES", 20)
    monkeypatch.setattr("cutline.estimators.cell_forest.MAX_CELLS", 4)
    pdf = pd.DataFrame(
        {
            "id": range(90),
            "fold": 0,
            "x": np.arange(90) % 5,
            "y": np.arange(90) % 5 * 2.0,
        }
    )
    result = train_forests(
        to_spark_df(spark, pdf),
        ["id"],
        [ForestSpec("y", ["x"], [], 5, 1, n_trees=6)],
        1,
        False,
    )
    plans = capsys.readouterr().out
    assert (
        plans.count("InMemoryTableScan") == 3
        and "Exchange" not in plans
        and "Sort" not in plans
    )
    np.testing.assert_allclose(column(result.in_sample, "predicted"), pdf.y)


def test_forests_train_on_two_rows(spark):
    pdf = pd.DataFrame(
        {
            "id": [0, 1],
            "fold": [0, 1],
            "x": [1.0, 2.0],
            "y": [3.0, 5.0],
            "is_high": [0, 1],
        }
    )
    specs = [
        ForestSpec("y", ["x"], ["fold"], 3, 1, n_trees=20),
        ForestSpec("is_high", ["x"], ["fold"], 3, 1, True, n_trees=20),
    ]
    held_out = index_by_key(
        train_forests(to_spark_df(spark, pdf), ["id"], specs, seed=1).held_out,
        "target_name",
        "id",
    )
    assert [
        held_out[target, row_id]["predicted"]
        for target in ("y", "is_high")
        for row_id in (0, 1)
    ] == [5, 3, 1, 0]
