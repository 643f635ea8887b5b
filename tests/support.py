"""Test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutline.plans import sql
from cutline.sources.schemas import INPUT_SCHEMAS

DEFAULT_TIMESTAMP = datetime(2020, 1, 1, 12)
_id_counter = count(1000)


def make_score_sheet(season, name, results, *weeks, **fields) -> dict:
    """Build a score sheet row with an auto-incremented ID. Each week is one judge's score or a list of scores."""
    score_fields = {
        f"week{week}_judge{judge}_score": None if score is None else str(score)
        for week, scores in enumerate(weeks, 1)
        for judge, score in enumerate(
            scores if isinstance(scores, list) else [scores], 1
        )
    }
    key = {"sheet_id": next(_id_counter), "season": season, "celebrity_name": name}
    return {
        **key,
        "results": results,
        "sent_at": DEFAULT_TIMESTAMP,
        **score_fields,
        **fields,
    }


def make_estimate(
    season, week, name, share, low=None, high=None, mechanism="percent"
) -> dict:
    key = {
        "season": season,
        "week": week,
        "celebrity_name": name,
        "mechanism": mechanism,
    }
    share_stats = {"share_mean": share, "share_p05": low, "share_p95": high}
    return {
        "estimate_id": next(_id_counter),
        **key,
        **share_stats,
        "published_at": DEFAULT_TIMESTAMP,
    }


def make_trial(season, winner, rule="percent", size=2.0, **fields) -> dict:
    scenario = {
        "season": season,
        "rule_name": rule,
        "alpha": 0.5,
        "sigma_scale": 1.0,
        "outlier_mult": size,
    }
    return {
        "trial_id": next(_id_counter),
        **scenario,
        "replicate": 1,
        "winner": winner,
        "logged_at": DEFAULT_TIMESTAMP,
        **fields,
    }


def response(kind, subject, payload, status=200, **fields) -> dict:
    base_fields = {
        "kind": kind,
        "subject": subject,
        "http_status": status,
        "payload": payload,
    }
    return {
        "response_id": next(_id_counter),
        "fetched_at": DEFAULT_TIMESTAMP,
        **base_fields,
        **fields,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(INPUT_SCHEMAS[name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(sql.build_statement(name)).to_arrow_table()


def measure_shuffle_records(rows: DataFrame) -> list[int]:
    """Execute the plan and return the number of records written by each shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    rows.collect()
    return list(iter_shuffle_counts(rows._jdf.queryExecution().executedPlan()))


def records(rows: DataFrame | pa.Table | list) -> list[dict]:
    if isinstance(rows, DataFrame):
        return [row.asDict(recursive=True) for row in rows.collect()]
    return rows if isinstance(rows, list) else rows.to_pylist()


def index_by_key(rows: DataFrame | pa.Table | list, *key_cols: str) -> dict:
    """Return a mapping from key to row, asserting that keys are unique."""
    groups = group_by_key(rows, *key_cols)
    assert all(len(group) == 1 for group in groups.values())
    return {key: group[0] for key, group in groups.items()}


def group_by_key(rows: DataFrame | pa.Table | list, *key_cols: str) -> dict:
    groups = {}
    for row in records(rows):
        groups.setdefault(
            (
                row[key_cols[0]]
                if len(key_cols) == 1
                else tuple(row[col] for col in key_cols)
            ),
            [],
        ).append(row)
    return groups


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats within a relative tolerance."""

    def sort_rows(rows: Sequence[dict]) -> list[dict]:
        def sort_key(row: dict) -> list:
            values = [row[name] for name in sorted(row)]
            non_floats = [
                repr(value) for value in values if not isinstance(value, float)
            ]
            return [
                non_floats,
                [round(value, 6) for value in values if isinstance(value, float)],
            ]

        return sorted(rows, key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 100)
        return left == right

    actual = sort_rows(records(actual))
    expected = sort_rows(records(expected))
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert left.keys() == right.keys()
        assert all(
            values_match(left[name], right[name]) for name in left
        ), f"\n{left}\n{right}"
