"""Find columns that match a pattern across many Parquet files without merging their schemas.

Only footers are read and only matching columns are inspected, so other columns may have incompatible types.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from cutline.execution import run_concurrently, create_small_df

# Up to this many footers are read on the driver to avoid a Spark job. Larger lists are split into tasks of this size.
FILES_PER_TASK = 64
# The names and Spark types of a file's matching columns.
ColumnTypes = tuple[tuple[str, str], ...]


def literal_path(uri: str) -> str:
    """Decode and escape a file URI listed by Spark so that readers treat it as a literal path, not a glob."""
    return escape_glob(unquote(uri))


def escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _read_footer_types(uri: str, pattern: str) -> str | None:
    """Return the Parquet types of the matching columns as JSON, or None if PyArrow cannot read the file."""
    try:
        filesystem, path = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
        parquet_schema = pq.read_metadata(path, filesystem=filesystem).schema
    except (OSError, pa.ArrowException):
        return None
    matching_columns = (
        column for column in parquet_schema if re.fullmatch(pattern, column.path)
    )
    return json.dumps(
        {
            column.path: f"{column.physical_type} {column.logical_type}"
            for column in matching_columns
        }
    )


def _group_by_footer_types(
    uris: Iterable[str], pattern: str
) -> list[tuple[str | None, list[str]]]:
    groups = defaultdict(list)
    for uri in uris:
        groups[_read_footer_types(uri, pattern)].append(uri)
    return list(groups.items())


def _group_by_footer_types_distributed(
    spark: SparkSession, uris: Sequence[str], pattern: str
) -> list[tuple[str | None, list[str]]]:
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types, groups = zip(
                *_group_by_footer_types(batch["uri"].to_pylist(), pattern), strict=True
            )
            yield pa.record_batch(
                {"types": pa.array(types, pa.string()), "uris": list(groups)}
            )

    uris_df = create_small_df(spark, zip(uris), "uri string").repartition(
        -(-len(uris) // FILES_PER_TASK), "uri"
    )
    return uris_df.mapInArrow(
        read_footers, "types string, uris array<string>"
    ).collect()


def _resolve_column_types(
    spark: SparkSession, stored_types: str | None, example: str, pattern: str
) -> ColumnTypes:
    """Return the matching columns' Spark types, inferring them from `example` unless all are known to be strings."""
    if stored_types is not None and set(json.loads(stored_types).values()) <= {
        "BYTE_ARRAY String"
    }:
        return tuple((name, "string") for name in json.loads(stored_types))
    dtypes = spark.read.parquet(literal_path(example)).dtypes
    return tuple((name, dtype) for name, dtype in dtypes if re.fullmatch(pattern, name))


def group_files_by_schema(
    spark: SparkSession, uris: Sequence[str], pattern: str
) -> dict[ColumnTypes, list[str]]:
    """Group files by the names and types of the columns that match the pattern.

    Nothing larger than the file list is collected to the driver. On filesystems that PyArrow cannot access, each
    footer requires one small Spark job.
    """
    uris_by_types = defaultdict(list)
    unresolved_uris = []
    for types, group in (
        _group_by_footer_types(uris, pattern)
        if len(uris) <= FILES_PER_TASK
        else _group_by_footer_types_distributed(spark, uris, pattern)
    ):
        (unresolved_uris if types is None else uris_by_types[types]).extend(group)
    groups = [*uris_by_types.items(), *((None, [uri]) for uri in unresolved_uris)]
    schemas = run_concurrently(
        spark,
        [
            partial(_resolve_column_types, spark, types, group[0], pattern)
            for types, group in groups
        ],
    )
    files_by_schema = defaultdict(list)
    for schema, (_, group) in zip(schemas, groups, strict=True):
        files_by_schema[schema] += group
    return dict(files_by_schema)
