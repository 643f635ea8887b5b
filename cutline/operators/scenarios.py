"""Evaluate multiple parameter combinations in a single query plan."""

from collections.abc import Iterable, Mapping
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def parameter_grid(**params: Iterable) -> list[dict[str, Any]]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(params, values, strict=True)) for values in product(*params.values())
    ]


def expand_scenarios(
    df: DataFrame, scenarios: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Replicate each row per scenario, adding the scenario's values (literals or expressions) as columns.

    Scenarios are inlined in the query plan, which avoids a join and preserves partitioning.
    """
    structs = [
        struct(*(lit(value).alias(name) for name, value in scenario.items()))
        for scenario in scenarios
    ]
    return df.select("*", inline(array(*structs)))


def with_columns_evaluated_once(df: DataFrame, /, **columns: Any) -> DataFrame:
    """Add expensive columns, such as parsed text, so that downstream filters do not re-evaluate them."""
    return expand_scenarios(df, [columns])
