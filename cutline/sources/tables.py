"""Readers for the input tables. Each `NAME.parquet` file or directory is read with its declared schema."""

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cutline.execution import create_small_df, stack
from cutline.sources.footers import escape_glob, group_files_by_schema, literal_path
from cutline.sources.schemas import INPUT_SCHEMAS, SCORE_COLUMN_PATTERN, SCORE_COLUMNS

_SHEETS_TABLE = "score_sheets"
# By default, Spark silently ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def sheet_schema(
    source_columns: Iterable[str], column_types: Mapping[str, str] | None = None
) -> str:
    """Return the declared score sheet schema, extended with any extra week and judge columns in the source.

    Score columns are strings unless overridden in `column_types`.
    """
    extra_columns = {
        name for name in source_columns if re.fullmatch(SCORE_COLUMN_PATTERN, name)
    } - set(SCORE_COLUMNS)
    schema = ", ".join(
        [
            INPUT_SCHEMAS[_SHEETS_TABLE],
            *(f"{name} string" for name in sorted(extra_columns)),
        ]
    )
    for name, data_type in (column_types or {}).items():
        schema = schema.replace(f"{name} string", f"{name} {data_type}")
    return schema


def _read_sheets(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the declared columns and every file's score columns, with scores as strings. Other columns are ignored.

    Files with numeric score columns are scanned separately, once per combination of column types.
    """
    declared_df = spark.read.schema(INPUT_SCHEMAS[_SHEETS_TABLE]).parquet(*paths)
    schemas = group_files_by_schema(
        spark, declared_df.inputFiles(), SCORE_COLUMN_PATTERN
    )
    scans = defaultdict(list)
    names = {name for schema in schemas for name, _ in schema}
    for schema, files in schemas.items():
        scans[frozenset(field for field in schema if field[1] != "string")] += files
    if not any(scans):
        return (
            declared_df
            if names <= set(SCORE_COLUMNS)
            else spark.read.schema(sheet_schema(names)).parquet(*paths)
        )

    def scan_files(types: dict[str, str], files: list[str]) -> DataFrame:
        reader = spark.read.schema(sheet_schema(names, types))
        if len(scans) > 1 and len(paths) == 1:
            # Set basePath to preserve the partition values encoded in subdirectory names.
            reader = reader.option("basePath", paths[0])
        df = reader.parquet(*(paths if len(scans) == 1 else map(literal_path, files)))
        return df.select(
            *(
                col(name).cast("string") if name in types else name
                for name in df.columns
            )
        )

    return stack(scan_files(dict(types), files) for types, files in scans.items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    return (
        _read_sheets(spark, path)
        if name == _SHEETS_TABLE
        else spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's existing and newly arriving files, regardless of their age.

    A stream's schema is fixed at startup, so score sheets return only `source_file`; load them with `with_all_scores`.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, but a glob pattern can also match a single file.
    df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return (
        df.select(col("_metadata.file_path").alias("source_file"))
        if name == _SHEETS_TABLE
        else df
    )


def with_all_scores(batch_df: DataFrame) -> DataFrame:
    """Read the score sheets in a micro-batch, including every score column in its source files.

    This collects the batch's file paths, which the stream's metadata log already holds on the driver.
    """
    files = [
        literal_path(path)
        for (path,) in batch_df.select("source_file").distinct().collect()
    ]
    spark = batch_df.sparkSession
    return (
        _read_sheets(spark, *files)
        if files
        else create_small_df(spark, [], INPUT_SCHEMAS[_SHEETS_TABLE])
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` and `FileSystem` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    hadoop_path, fs = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is, or directly contains, anything other than Spark part files and markers."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return False
    return not all(
        status.getPath().getName().startswith(("part-", "_", "."))
        for status in fs.listStatus(hadoop_path)
    )
