"""Exact deduplication through an extendible-hash index on shared files (Fagin and others, 1979).

A text's key is its hash. The directory maps the leading bits of a key to a bucket; an overfull bucket is split by one
more bit, and the directory doubles whenever a bucket needs more bits than it has. It is grown from the keys alone,
before any text is compared. The owner of each range of buckets then chains the different texts of a key, telling them
apart by their bytes, and each link of a chain is one group of copies. A key with many rows reaches its owner over
several lanes, each of which sends every distinct text once. Only texts whose key occurs more than once are stored or
shuffled. All of it is done with built-in functions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cutline.execution import repartition_by_keys, stack, get_partition_count
from cutline.llm.corpus import filter_kept_documents, texts_by_id
from cutline.llm.staging import (
    skew_join,
    folder_or_scratch,
    checkpoint,
    checkpoint_narrow,
)

BUCKET_BYTES = 2**18
_ENTRY_BYTES = 64
# A text counts for at most this share of a bucket, as if the rest lay on overflow pages. Otherwise any two huge texts
# would have to be parted, and the directory would grow with the square of their number.
_LARGEST_SHARE = 1 / 4
# Splits are worked out this many bits further at a time.
_BITS_PER_PASS = 4


class HashDirectory(NamedTuple):
    """`slots` has the `bucket`, and its `local_depth`, for each value of a key's leading `depth` bits."""

    slots: DataFrame
    depth: int
    key_bits: int

    def route(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Adds the bucket of each row's key."""
        slotted = rows.withColumn("slot", shiftright("key", self.key_bits - self.depth))
        return skew_join(
            slotted, self.slots.select("slot", "bucket"), "slot", spread_by
        ).drop("slot")


def _entry_size(text: str) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("long") + _ENTRY_BYTES


def _overfull_prefixes(
    loads: DataFrame, bucket_bytes: int, key_bits: int, deepest: int
) -> DataFrame:
    """The prefixes of up to `deepest` bits that have too much for one bucket, and more than one key."""
    return checkpoint_narrow(
        loads.groupBy(shiftright("key", key_bits - deepest).alias("cell"))
        .agg(F.sum("load").alias("load"), count("*").alias("n_keys"))
        .withColumn("local_depth", explode(sequence(lit(0), lit(deepest))))
        .groupBy(
            "local_depth",
            expr(f"shiftright(cell, {deepest} - local_depth)").alias("prefix"),
        )
        .agg(((F.sum("load") > bucket_bytes) & (F.sum("n_keys") > 1)).alias("splits"))
        .filter("splits")
        .drop("splits")
    )


def _build_directory(
    keys: DataFrame, bucket_bytes: int, key_bits: int
) -> HashDirectory:
    """The directory after all keys are inserted into one empty bucket, which splits until every part fits.

    A bucket is split exactly if its keys overfill it, whatever the order of insertion. The loads of all key prefixes
    thus give every split at once, and the deepest split gives the number of doublings.
    """
    stored_bytes = when(
        col("n_rows") > 1, least("largest", lit(bucket_bytes * _LARGEST_SHARE))
    )
    loads = keys.select("key", coalesce(stored_bytes, lit(_ENTRY_BYTES)).alias("load"))
    deepest = int(
        (loads.agg(F.sum("load")).first()[0] or 0) // bucket_bytes
    ).bit_length()
    while True:
        deepest = min(key_bits, deepest + _BITS_PER_PASS)
        overfull = _overfull_prefixes(loads, bucket_bytes, key_bits, deepest)
        if (depth := overfull.agg(F.max("local_depth") + 1).first()[0] or 0) <= deepest:
            break
    first = keys.sparkSession.range(0, 1, 1, 1).select(
        lit(0).alias("local_depth"), col("id").alias("prefix")
    )
    halves = overfull.selectExpr(
        "local_depth + 1 AS local_depth",
        "explode(array(2 * prefix, 2 * prefix + 1)) prefix",
    )
    # Every doubling after a bucket's last split doubles the slots that point to it.
    n_slots = expr(f"shiftleft(1L, {depth} - local_depth)")
    slots = (
        stack([first, halves])
        .exceptAll(overfull)
        .select("local_depth", (col("prefix") * n_slots).alias("bucket"))
        .withColumn("slot", explode(sequence("bucket", col("bucket") + n_slots - 1)))
    )
    return HashDirectory(slots, depth, key_bits)


def _compute_key_stats(keyed: DataFrame, bucket_bytes: int) -> DataFrame:
    """Per key: its `n_rows`, the size of its `largest` text, and the `n_lanes` that its rows fill."""
    n_lanes = least(
        ceil(F.sum(_entry_size("text")) / bucket_bytes),
        count("*"),
        lit(get_partition_count(keyed.sparkSession)),
    )
    figures = {
        "n_rows": count("*"),
        "largest": F.max(_entry_size("text")),
        "n_lanes": n_lanes,
    }
    return checkpoint_narrow(
        keyed.groupBy("key").agg(
            *(figure.alias(name) for name, figure in figures.items())
        )
    )


def _assign_lanes(
    keyed: DataFrame, keys: DataFrame, directory: HashDirectory
) -> DataFrame:
    """Each document in a lane of its bucket, with the `delegate` that stands for its bytes there.

    Where the key is shared, the delegate keeps the text as its `witness`.
    """
    probes = skew_join(
        keyed,
        keys.filter("n_rows > 1").select("key", "n_lanes"),
        "key",
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "key",
        sha2("text", 256).alias("text_sha256"),
        when(col("n_lanes").isNotNull(), col("text")).alias("witness"),
        pmod(xxhash64("doc_id"), coalesce("n_lanes", lit(1))).alias("lane"),
    )
    same_bytes = Window.partitionBy("bucket", "lane", "key", "witness")
    return checkpoint(
        repartition_by_keys(directory.route(probes, "doc_id"), "bucket", "lane")
        .withColumns(
            {
                "delegate": F.max("doc_id").over(same_bytes),
                "n_copies": count("*").over(same_bytes),
            }
        )
        .withColumn("witness", when(col("doc_id") == col("delegate"), col("witness")))
    )


def _resolve_hash_chains(laned: DataFrame) -> DataFrame:
    """The entries of the buckets. Each owner task takes a range of them, and compares bytes along each key's chain."""
    owned = laned.filter("doc_id = delegate").repartitionByRange(
        get_partition_count(laned.sparkSession), "bucket"
    )
    return (
        owned.withColumn(
            "link",
            dense_rank().over(Window.partitionBy("bucket", "key").orderBy("witness")),
        )
        .groupBy("bucket", "key", "link")
        .agg(
            F.first("witness").alias("witness"),
            F.max("delegate").alias("keep_id"),
            F.sum("n_copies").alias("group_size"),
            collect_list("delegate").alias("delegates"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 62,
) -> DataFrame:
    """Per document: `keep_id`, the largest id with the very same text, `group_size`, `kept` and `text_sha256`.

    Null and empty texts are one group. Ids follow `corpus.one_per_id`, so a repeated row is not its own copy. The
    result is exact for any `key_bits`; fewer only make the chains longer. The index is kept, as the tables `directory`
    and `buckets`, only if `index_dir` is given. An empty table gives no rows.
    """
    if not 1 <= key_bits <= 62:
        raise ValueError("key_bits must be from 1 to 62")
    keyed = texts_by_id(docs).withColumn(
        "key", shiftrightunsigned(xxhash64("text"), 64 - key_bits)
    )
    keys = _compute_key_stats(keyed, bucket_bytes)
    with folder_or_scratch(docs.sparkSession, index_dir) as folder:

        def stored(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return rows.sparkSession.read.schema(rows.schema).parquet(
                f"{folder}/{name}"
            )

        directory = _build_directory(keys, bucket_bytes, key_bits)
        laned = _assign_lanes(
            keyed, keys, directory._replace(slots=stored("directory", directory.slots))
        )
        buckets = stored("buckets", _resolve_hash_chains(laned))
        answers = buckets.select(
            explode("delegates").alias("delegate"), "keep_id", "group_size"
        )
        kept = (col("doc_id") == col("keep_id")).alias("kept")
        return checkpoint(
            laned.join(answers, "delegate").select(
                "doc_id", "keep_id", "group_size", kept, "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Of each group of equal texts the document with the largest id, with all its columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
