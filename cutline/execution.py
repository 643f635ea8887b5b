"""Spark execution helpers for partitioning, checkpointing, caching and size-limited collects."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LEVELS = 1_000_000
_MAX_CONCURRENT_ACTIONS = 12
_IMPLAUSIBLE_SIZE_BYTES = 10**60
_folder_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir and urlsplit(configured_dir).path not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _get_local_dir(sc.master))
        return configured_dir or sc.getCheckpointDir()


def _get_local_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="cutline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for jobs with no directory configured."""
    return f"{get_shared_dir(spark).rstrip('/')}/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint that survives executor loss.

    A checkpoint retains Spark's size estimate, and joins multiply these estimates. In iterative jobs the big-integer
    arithmetic would soon take longer than the job itself, so implausibly large estimates are discarded.
    """
    get_shared_dir(spark := rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (
        checkpointed_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        < _IMPLAUSIBLE_SIZE_BYTES
    ):
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_df._jdf.rdd(), checkpointed_df._jdf.schema()
        ),
        spark,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a cluster-wide stage: the larger of shuffle partitions and default parallelism.

    Spark's default of 200 is meant for a cluster, so local mode uses its core count unless the setting is explicit.
    """
    sc = spark.sparkContext
    conf_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(conf_key, "1")
        if sc.master.startswith("local")
        else spark.conf.get(conf_key)
    )
    return max(int(shuffle_partitions), sc.defaultParallelism)


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across the whole cluster.

    Intended for compute-heavy stages with small inputs. Adaptive query execution considers only data size and would
    coalesce the partitions, which an explicit partition count prevents.
    """
    return rows.repartition(get_partition_count(rows.sparkSession), *keys)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that has fewer input files than the cluster has cores. Use before expensive parsing."""
    has_few_files = (
        len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_by_keys(df, *keys) if has_few_files else df


def run_concurrently[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = _MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it has at most `max_rows` rows."""
    checkpointed_df = materialize(rows)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def collect_if_small(rows: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    return collected if len(collected) <= max_rows else None


def collect_levels(rows: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Collect a column's sorted distinct non-null values, for fitting one model or model term per value."""
    if (
        collected := collect_if_small(
            rows.select(column).dropna().distinct(), max_levels
        )
    ) is None:
        raise ValueError(
            f"{column} has more than {max_levels} distinct values, too many for this model"
        )
    return sorted(row[0] for row in collected)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
