"""Test cross-validated models against per-fold dense fits or known signals in synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cutline.estimators.forests import ForestSpec, train_forests
from cutline.plans import forests
from tests.support import run_reference_sql, group_by_key, records


def encode(
    train: pd.DataFrame,
    pdf: pd.DataFrame,
    numeric_cols: list[str],
    categorical_cols: list[str],
) -> np.ndarray:
    medians = train[numeric_cols].astype(float).median().fillna(0)
    train_values, values = (
        split[numeric_cols].astype(float).fillna(medians) for split in (train, pdf)
    )
    scale = train_values.std(ddof=0).where(train_values.nunique() > 1, 1)
    one_hot = [
        pdf[name].fillna("?").to_numpy()[:, None] == train[name].fillna("?").unique()
        for name in categorical_cols
    ]
    return np.column_stack(
        [np.ones(len(pdf)), (values - train_values.mean()) / scale, *one_hot]
    )


def fit_predict_ridge(x: np.ndarray, y: np.ndarray, x_test: np.ndarray) -> np.ndarray:
    return x_test @ np.linalg.solve(
        x.T @ x + np.diag(np.arange(x.shape[1]) > 0), x.T @ y
    )


def fit_predict_logistic(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    if len(set(y)) < 2:
        return np.full(len(x_test), np.nan)
    weights = 0.5 / np.where(y == 1, y.mean(), 1 - y.mean())
    penalty = np.diag(np.arange(x.shape[1]) > 0)
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ beta))
        beta -= np.linalg.solve(
            x.T * (weights * p * (1 - p)) @ x + penalty,
            x.T @ (weights * (p - y)) + penalty @ beta,
        )
    return 1 / (1 + np.exp(-x_test @ beta))


def predict_out_of_fold(
    pdf: pd.DataFrame,
    target: str,
    numeric_cols: list[str],
    categorical_cols: list[str],
    fit_predict,
) -> np.ndarray:
    predictions = np.full(len(pdf), np.nan)
    for fold in set(pdf.fold):
        train, test = pdf[pdf.fold != fold], pdf[pdf.fold == fold]
        features = [
            encode(train, split, numeric_cols, categorical_cols)
            for split in (train, test)
        ]
        predictions[pdf.fold == fold] = fit_predict(
            features[0], train[target].to_numpy(), features[1]
        )
    return predictions


def examples(n: int = 300) -> pd.DataFrame:
    """Generate data with a constant feature, missing ages, one partner in a third of rows, and single-fold levels."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            "fold": (np.arange(n) % 3).astype("int32"),
            "constant": 0.1,
        }
    )
    pdf["signal"], pdf["noise"] = rng.normal(size=n), 500 + 80 * rng.normal(size=n)
    pdf["age"] = np.where(rng.random(n) < 0.2, np.nan, rng.uniform(18, 60, n))
    pdf["pro_name"] = np.where(
        rng.random(n) < 1 / 3, "Pia", rng.choice(["Quin", "quin", "", "null"], n)
    )
    pdf["industry"] = rng.choice(["Film", "Song"], n)
    pdf.loc[[0, 3], ["pro_name", "industry"]] = "Newcomer", "Magic"
    pdf["actual"] = 2 * pdf.signal + (pdf.pro_name == "Pia") + 0.3 * rng.normal(size=n)
    pdf["label"] = (pdf.actual + rng.logistic(size=n) > 2).astype("int32")
    return pdf


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def column(predictions_df, name: str) -> np.ndarray:
    return predictions_df.orderBy("id").toArrow()[name].to_numpy()


@pytest.mark.parametrize("max_cells", [10, 1000])
def test_forests_recover_synthetic_signal(spark, monkeypatch, max_cells):
    monkeypatch.setattr("cutline.estimators.cell_forest.MAX_CELLS", max_cells)
    pdf = examples(900).assign(
        bent=lambda pdf: np.where(pdf.id % 10 == 0, np.nan, pdf.signal.abs())
    )
    specs = [
        ForestSpec(
            "bent",
            ["signal", "noise", "age"],
            ["pro_name"],
            max_depth=6,
            min_leaf=2,
            n_trees=30,
        ),
        ForestSpec(
            "label",
            ["signal", "noise", "age"],
            ["pro_name"],
            max_depth=6,
            min_leaf=2,
            n_trees=30,
            is_classifier=True,
        ),
    ]
    result = train_forests(to_spark_df(spark, pdf), ["id"], specs, seed=1)
    held_out = {
        name: pd.DataFrame(group)
        for name, group in group_by_key(result.held_out, "target_name").items()
    }
    assert (len(held_out["bent"]), len(held_out["label"])) == (810, 900)
    assert (
        held_out["bent"].predicted - held_out["bent"].actual
    ).std() < 0.5 * pdf.bent.std()
    assert (
        (held_out["label"].predicted - held_out["label"].actual) ** 2
    ).mean() < 0.7 * pdf.label.var()
    for importances in group_by_key(result.importances, "target_name").values():
        assert (
            max(importances, key=lambda row: row["importance"])["feature"] == "signal"
        )
        assert sum(row["importance"] for row in importances) == pytest.approx(1)


def validate_and_join_inputs(
    predictions_df,
    input_query: str,
    data_dir: str,
    join_keys: list[str],
    n_folds: int = 10**6,
) -> pd.DataFrame:
    """Join predictions to their input rows, asserting a one-to-one match and correct fold assignment."""
    expected = run_reference_sql(input_query, data_dir).to_pandas()
    actual = predictions_df.toArrow().to_pandas()
    joined_pdf = expected.merge(
        actual, on=join_keys, suffixes=("", "_again"), validate="1:1"
    )
    season_numbers = (
        pd.read_parquet(f"{data_dir}/season_pages.parquet")
        .set_index("season")
        .season_no
    )
    assert len(joined_pdf) == len(expected) == len(actual)
    assert (
        joined_pdf.fold == joined_pdf.season.map(season_numbers).fillna(0) % n_folds
    ).all()
    return joined_pdf


def assert_beats_baselines(pdf: pd.DataFrame) -> None:
    def auc(score: pd.Series) -> float:
        return (score.rank()[pdf.label == 1].mean() - (pdf.label.sum() + 1) / 2) / (
            1 - pdf.label
        ).sum()

    def log_loss(probability) -> float:
        return -np.log(np.where(pdf.label == 1, probability, 1 - probability)).mean()

    assert auc(pdf.probability) >= auc(pdf.judge_rank_norm) - 0.02
    assert log_loss(pdf.probability) < log_loss(pdf.label.mean())


def test_forest_features_have_no_target_leakage():
    for forest in [*forests.COMPARISON_FORESTS, *forests.DESIGN_FORESTS]:
        leaky_features = {
            "controversy_rate": "diff_weeks_percent_vs_rank",
            "robust_fail_rate": "robustness_score",
        }
        assert not {forest.target, leaky_features.get(forest.target)} & set(
            forest.numeric
        )


def test_importances_are_ranked_within_each_forest(spark, small_data):
    rows_by_forest = group_by_key(
        forests.forest_feature_importances(spark, small_data).orderBy(
            "importance_rank"
        ),
        "study",
        "target_name",
    )
    assert len(rows_by_forest) == 6
    for rows in map(records, rows_by_forest.values()):
        importances = [row["importance"] for row in rows]
        assert importances == sorted(importances, reverse=True)
        assert sum(importances) == pytest.approx(1)
