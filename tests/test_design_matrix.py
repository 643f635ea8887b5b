"""Test sparse design matrices and their cross products against the dense equivalents."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from cutline.estimators import levels, sparse
from cutline.execution import create_small_df
from cutline.operators.numbering import add_row_index


def make_edge_case_features(n: int = 200) -> pd.DataFrame:
    """Build features with zeros, numeric and categorical nulls, and levels differing only in case or whitespace."""
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            "height": rng.normal(size=n),
            "visits": rng.integers(0, 3, n),
        }
    )
    pdf["trade"] = rng.choice(["b", "B", "b ", "", "É", "\uffee", "😀"], n)
    pdf["floor"] = rng.choice([10, 9, -1], n)
    pdf.loc[3, "height"], pdf.loc[5, "trade"] = np.nan, None
    return pdf


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_index_is_ordered_across_partitions(spark, many_partitions):
    values = [None, *np.random.default_rng(0).permutation(500).tolist()]
    indexed_df, count = add_row_index(
        create_small_df(spark, zip(values), "value int"), ["value"], "place"
    )
    assert count == 501 and indexed_df.rdd.getNumPartitions() > 1
    assert dict(indexed_df.collect()) == {
        value: 0 if value is None else value + 1 for value in values
    }
    assert (
        add_row_index(create_small_df(spark, [], "value int"), ["value"], "place")[1]
        == 0
    )


def test_cross_products_skip_pairs_of_distinct_outcomes(spark):
    df = spark.range(1, 3).select(
        "id", sparse.from_dense(lit([1.0, 0.0, 2.0, 3.0]), 0).alias("z")
    )
    products_df = sparse.cross_products(df, "z", weight=col("id"), outcomes_from=2)
    assert sorted(products_df.collect()) == [
        (0, 0, 3),
        (0, 2, 6),
        (0, 3, 9),
        (2, 2, 12),
        (3, 3, 27),
    ]
