"""Merge-on-read upserts on plain Parquet, with a cost that scales with the size of the change.

Keys are hashed into buckets by their leading column. Each write adds a versioned directory containing only the changed
keys, partitioned by bucket, and readers take the latest version of each key. Lookups scan only the buckets for their
keys, and a bucket is compacted only after it accumulates many changes. A directory is committed once Spark writes its
`_SUCCESS` marker, so an interrupted write is invisible to readers and safe to retry.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from cutline.execution import (
    cached,
    collect_if_small,
    create_small_df,
    get_partition_count,
)
from cutline.operators.revisions import revision_key
from cutline.sources.results import SUCCESS_MARKER_OPTIONS
from cutline.sources.tables import find_paths

CHANGES_PER_SNAPSHOT = 16
_MAX_PUSHDOWN_KEYS = 200
_METADATA_FIELDS = [
    StructField("_version", LongType()),
    StructField("_present", BooleanType()),
]


class UpsertTable:
    """A table that supports upserts by key. Keys must be non-null, and a key may have multiple rows.

    Assumes a single writer with increasing version numbers. The first write fixes the bucket count, which defaults
    to the cluster's parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
        n_buckets: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.changes_per_snapshot = changes_per_snapshot
        stored_bucket_counts = (
            int(folder.rpartition("-")[2]) for _, _, folder in self._folders()
        )
        self.n_buckets = next(
            stored_bucket_counts, n_buckets or get_partition_count(spark)
        )
        self._listings: dict[tuple[int, str], list[str]] = {}

    def _folders(self) -> list[tuple[int, str, str]]:
        """Return the version, kind and path of each committed directory, in write order."""
        folders = []
        for marker in sorted(find_paths(self.spark, self.path, "*-*/_SUCCESS")):
            folder = marker.removesuffix("/_SUCCESS")
            version, kind, *n_buckets = folder.rpartition("/")[2].split("-")
            if not n_buckets:
                raise ValueError(
                    f"{self.path} was written without buckets; start again in a new folder"
                )
            folders.append((int(version), kind, folder))
        return folders

    def _buckets(self, before_version: int | None = None) -> dict[int, list[str]]:
        """Map each bucket to its partition paths, starting from its latest snapshot."""
        buckets = {}
        for version, kind, folder in self._folders():
            if before_version is None or version < before_version:
                if (version, kind) not in self._listings:
                    self._listings[version, kind] = find_paths(
                        self.spark, folder, "key_bucket=*"
                    )
                for partition_path in self._listings[version, kind]:
                    bucket = int(partition_path.rpartition("=")[2])
                    buckets[bucket] = [
                        *([] if kind == "snapshot" else buckets.get(bucket, [])),
                        partition_path,
                    ]
        return buckets

    def _bucket(self) -> Column:
        leading_key = col(self.key[0]).cast(self.schema[self.key[0]].dataType)
        return pmod(xxhash64(leading_key), lit(self.n_buckets)).alias("key_bucket")

    def next_version(self) -> int:
        return max((version for version, _, _ in self._folders()), default=-1) + 1

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        storage_schema = StructType([*self.schema, *_METADATA_FIELDS])
        if not paths:
            return create_small_df(self.spark, [], storage_schema.simpleString())
        return (
            self.spark.read.schema(storage_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _current(self, bucket_paths: Collection[list[str]]) -> DataFrame:
        df = self._scan([paths[0] for paths in bucket_paths])
        if change_paths := [path for paths in bucket_paths for path in paths[1:]]:
            changes_df = self._scan(change_paths)
            unchanged_df = df.join(changes_df, self.key, "left_anti")
            if any(paths[2:] for paths in bucket_paths):
                max_version = F.max("_version").over(Window.partitionBy(*self.key))
                changes_df = changes_df.withColumn(
                    "_present", col("_present") & (col("_version") == max_version)
                )
            df = unchanged_df.unionByName(changes_df)
        return df.filter("_present").select(*self.schema.names)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(self._buckets().values())

    def matching(
        self, keys_df: DataFrame, before_version: int | None = None
    ) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, which must include the leading key column.

        If `before_version` is set, read the table as it was before that version. Small key sets are also pushed down
        as a filter, which lets Parquet skip most of a bucket.
        """
        leading_keys_df = keys_df.select(self.key[0], self._bucket()).distinct()
        key_rows = collect_if_small(leading_keys_df, _MAX_PUSHDOWN_KEYS)
        bucket_ids = {
            row.key_bucket
            for row in key_rows
            or leading_keys_df.select("key_bucket").distinct().collect()
        }
        df = self._current(
            [
                paths
                for bucket, paths in self._buckets(before_version).items()
                if bucket in bucket_ids
            ]
        )
        if key_rows is not None:
            df = df.filter(col(self.key[0]).isin([row[0] for row in key_rows]))
        return df.join(keys_df, keys_df.columns, "left_semi").select(*self.schema.names)

    def _write(
        self, version: int, kind: str, df: DataFrame, tombstones_df: DataFrame | None
    ) -> DataFrame:
        df = df.select(*self.schema.names, lit(True).alias("_present"))
        if tombstones_df is not None:
            df = df.unionByName(
                tombstones_df.withColumn("_present", lit(False)),
                allowMissingColumns=True,
            )
        folder = f"{self.path}/{version:012d}-{kind}-{self.n_buckets}"
        versioned_df = df.select(
            "*", lit(version).cast("bigint").alias("_version"), self._bucket()
        )
        sorted_df = versioned_df.hint("rebalance", "key_bucket").sortWithinPartitions(
            "key_bucket", self.key[0]
        )
        writer = sorted_df.write.mode("overwrite").options(
            partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy("key_bucket").parquet(folder)
        self._listings.pop((version, kind), None)
        return self._current([[folder]])

    def replace(
        self, version: int, df: DataFrame, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Replace all existing rows for the keys in `df` and return the rows as written.

        Keys in `keys_df` that have no rows in `df` are deleted. Buckets with many changes are then compacted into a
        snapshot, which supersedes their older directories and bounds the number that a reader opens.
        """
        written_df = self._write(version, "changes", df, keys_df)
        buckets = self._buckets(version + 1)
        if to_compact := {
            bucket: paths
            for bucket, paths in buckets.items()
            if len(paths) > self.changes_per_snapshot
        }:
            # Write the tombstones again so that a bucket with no remaining rows still gets a snapshot.
            tombstones_df = (
                None
                if keys_df is None
                else keys_df.filter(self._bucket().isin(*to_compact))
            )
            self._write(
                version, "snapshot", self._current(to_compact.values()), tombstones_df
            )
        return written_df

    def upsert_newer(
        self, version: int, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Upsert and return the rows that have a new key or a newer revision. Expects one row per key."""
        if not self._buckets(version):
            return self.replace(version, df)
        revision = revision_key(order_by)
        with cached(df):
            stored = self.matching(df.select(*self.key), version).select(
                *self.key, revision.alias("_known")
            )
            upserts = df.join(stored, self.key, "left").filter(
                col("_known").isNull() | (revision > col("_known"))
            )
            return self.replace(version, upserts)
