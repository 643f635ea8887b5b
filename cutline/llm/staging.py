"""Helpers for checkpointing intermediate results and joining on skewed keys."""

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from cutline.execution import materialize, new_run_dir, get_partition_count
from cutline.functions.randomness import random_stream, uniform
from cutline.sources.tables import resolve_hadoop_path

# A hash table with this many narrow rows takes tens of megabytes.
BROADCAST_ROWS = 300_000
# Target rows per task when coalescing the small partitions of a narrow checkpoint.
ROWS_PER_TASK = 20_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setting_locks = defaultdict(threading.RLock)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. A lock serializes threads that override the same key."""
    with _setting_locks[name]:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint and have Spark clean up upstream shuffle files immediately.

    Peak disk usage of a multi-step job is then that of its largest step rather than the sum of all steps.
    """
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        # Spark reads this config when a DataFrame is created, so create a new one.
        df_with_cleanup = rows.select("*")
    return materialize(df_with_cleanup)


def _checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    checkpointed_df = checkpoint(rows)
    n_rows = checkpointed_df.count()
    # Never coalesce to one partition: Spark would skip the shuffle and run the next aggregation or join in one task.
    return checkpointed_df.coalesce(2 + n_rows // ROWS_PER_TASK), n_rows


def checkpoint_narrow(rows: DataFrame) -> DataFrame:
    """Checkpoint narrow rows (ids, keys, counts) at full parallelism, then coalesce based on the row count."""
    return _checkpoint_and_count(rows)[0]


def is_broadcastable(checkpointed_df: DataFrame) -> bool:
    """Return whether a narrow, checkpointed DataFrame is small enough to broadcast."""
    return checkpointed_df.count() <= BROADCAST_ROWS


def prepare_join_side(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for a join on non-skewed keys, adding a broadcast hint if it is small enough."""
    checkpointed_df, n_rows = _checkpoint_and_count(rows)
    return broadcast(checkpointed_df) if n_rows <= BROADCAST_ROWS else checkpointed_df


def salt_expr(rows: DataFrame, column: str) -> Column:
    """Derive a deterministic salt from a non-key column to spread rows with the same key across all partitions."""
    return pmod(xxhash64(column), lit(get_partition_count(rows.sparkSession)))


def skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table to `rows` on a potentially skewed key.

    A small lookup table is broadcast. Otherwise `rows` is salted by its `salt_by` column, and each lookup row is
    replicated only for the salt values that occur with its key.
    """
    checkpointed_df, n_lookup_rows = _checkpoint_and_count(lookup_df)
    if n_lookup_rows <= BROADCAST_ROWS:
        return rows.join(broadcast(checkpointed_df), key, how)
    salt_column = unique_column_name(rows, "salt")
    salted_df = rows.withColumn(salt_column, salt_expr(rows, salt_by))
    salted_lookup_df = (
        salted_df.select(key, salt_column).distinct().join(checkpointed_df, key)
    )
    return salted_df.join(salted_lookup_df, [key, salt_column], how).drop(salt_column)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_at_most(rows: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample approximately `limit` rows by key, never more. Return all rows if the input is within the limit."""
    n_rows = rows.count()
    if n_rows <= limit:
        return rows
    random_value = uniform(random_stream(seed, "training sample", key))
    return rows.filter(random_value < limit / n_rows).orderBy(random_value).limit(limit)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that tasks resolve it to the same location as Spark."""
    hadoop_path, filesystem = resolve_hadoop_path(spark, str(path))
    return filesystem.makeQualified(hadoop_path).toUri().toString()


@contextmanager
def folder_or_scratch(spark: SparkSession, folder: str | None) -> Iterator[str]:
    """Yield `folder` if given, or a new scratch directory on shared storage. Only the latter is deleted on exit."""
    if folder is not None:
        yield str(folder).rstrip("/")
        return
    scratch_dir = new_run_dir(spark)
    hadoop_path, filesystem = resolve_hadoop_path(spark, scratch_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        filesystem.delete(hadoop_path, True)
