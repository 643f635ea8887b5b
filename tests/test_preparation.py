"""Test per-fold imputation, standardization, encoding and downstream ridge models against a pandas reference."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cutline.estimators import levels, preparation
from cutline.estimators.preparation import prepare_inputs
from cutline.execution import create_small_df
from tests.support import assert_same_rows
from tests.test_models import column, encode, examples, to_spark_df

NUMERIC = ["signal", "noise", "constant", "age"]
CATEGORIES = ["industry", "pro_name"]


def make_data_with_missing_values(n: int = 300) -> pd.DataFrame:
    """Generate data with missing categories, where the overall partner mode differs from fold 0's training mode."""
    pdf = examples(n)
    pdf.loc[(pdf.fold == 0) & (pdf.id > 10), "pro_name"] = "Uma"
    pdf.loc[pdf.id % 7 == 1, "pro_name"] = None
    pdf.loc[pdf.id % 11 == 2, "industry"] = None
    return pdf


def compute_mode(values: pd.Series) -> str | None:
    counts = Counter(values.dropna())
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def prepare_reference_folds(pdf: pd.DataFrame) -> list[dict]:
    prepared_rows = []
    for fold, test in pdf.groupby("fold"):
        train = pdf[pdf.fold != fold]
        z_scores = encode(train, test, NUMERIC, [])[:, 1:]
        for row, z in zip(
            test.to_dict("records"),
            np.where(np.abs(z_scores) < 1e-9, 0, z_scores).tolist(),
        ):
            prepared_rows.append(
                {
                    "id": row["id"],
                    "fold": fold,
                    **{f"{name}_z": z[i] for i, name in enumerate(NUMERIC)},
                }
            )
            for name in CATEGORIES:
                train_levels = sorted(set(train[name].dropna()))
                value = compute_mode(train[name]) if pd.isna(row[name]) else row[name]
                prepared_rows[-1] |= {
                    name: value,
                    f"{name}_index": (
                        train_levels.index(value) if value in train_levels else None
                    ),
                }
    return prepared_rows


def predict_out_of_fold_with_imputation(
    pdf: pd.DataFrame,
    target: str,
    numeric_cols: list[str],
    categorical_cols: list[str],
    fit_predict,
) -> np.ndarray:
    predictions = np.full(len(pdf), np.nan)
    for fold in set(pdf.fold):
        imputed_pdf = pdf.fillna(
            {
                name: compute_mode(pdf[name][pdf.fold != fold])
                for name in categorical_cols
            }
        )
        train, test = imputed_pdf[pdf.fold != fold], imputed_pdf[pdf.fold == fold]
        features = [
            encode(train, split, numeric_cols, categorical_cols)
            for split in (train, test)
        ]
        predictions[pdf.fold == fold] = fit_predict(
            features[0], train[target].to_numpy(), features[1]
        )
    return predictions


@pytest.mark.parametrize("is_large", [False, True])
def test_prepared_inputs_match_per_fold_reference(spark, monkeypatch, is_large):
    pdf = make_data_with_missing_values()
    if is_large:
        monkeypatch.setattr(preparation, "LEVELS_PER_BLOCK", 7)
        monkeypatch.setattr(preparation, "BROADCAST_CODES", 0)
        pdf["industry"] = pdf.industry + (pdf.id * 37 % 101).astype(str)
    assert_same_rows(
        prepare_inputs(to_spark_df(spark, pdf), ["id"], NUMERIC, CATEGORIES),
        prepare_reference_folds(pdf),
    )


def test_feature_without_training_values_is_not_imputed(spark):
    rows = [(1, 0, 30.0, "Film"), (2, 0, 50.0, None), (3, 1, None, None)]
    df = create_small_df(spark, rows, "id int, fold int, age double, industry string")
    prepared_rows = sorted(prepare_inputs(df, ["id"], ["age"], ["industry"]).collect())
    assert prepared_rows == [
        (1, 0, None, "Film", None),
        (2, 0, None, None, None),
        (3, 1, 0.0, "Film", 0),
    ]


def assert_optimal(
    pdf: pd.DataFrame, weights: dict, numeric_cols: list[str]
) -> np.ndarray:
    """Assert that each fold's regularized loss has zero gradient, and return the held-out predictions."""
    held_out = np.full(len(pdf), np.nan)
    for fold in set(pdf.fold):
        coefs = {
            (name, level): row["weight"]
            for (fold_id, name, level), row in weights.items()
            if fold_id == fold
        }
        predicted = coefs["Intercept", None] + sum(
            pdf[name].map(lambda level: coefs[name, level]) for name in CATEGORIES
        )
        is_train = pdf.fold != fold
        imputed_pdf = (
            pdf[numeric_cols]
            .astype(float)
            .fillna(pdf[numeric_cols][is_train].astype(float).median())
        )
        predicted += imputed_pdf @ np.array(
            [coefs[name, None] for name in numeric_cols]
        )
        residual, held_out[~is_train] = (pdf.actual - predicted)[is_train], predicted[
            ~is_train
        ]
        assert abs(residual.sum()) < 1e-6
        for name, values in imputed_pdf[is_train].items():
            assert residual @ values == pytest.approx(
                coefs[name, None] * values.var(ddof=0), rel=1e-5, abs=1e-6
            )
        for name in CATEGORIES:
            residual_sums = residual.groupby(pdf[name]).sum()
            np.testing.assert_allclose(
                residual_sums,
                [coefs[name, level] for level in residual_sums.index],
                atol=1e-6,
            )
    return held_out
