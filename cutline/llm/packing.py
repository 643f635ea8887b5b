"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only the length histogram is collected to the driver. Column generation turns it into packing patterns. The pieces of
each length are then ranked, and a piece's rank determines its pattern and sequence.
"""

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from cutline.execution import create_small_df, get_partition_count
from cutline.llm.cutting_stock import OPTIMALITY_GAP, coarsen_sizes, plan_bins
from cutline.llm.staging import checkpoint
from cutline.llm.tokens import ID_BYTES

SEQUENCE_LENGTH = 4096
# The linear program has one constraint per size. Beyond this many lengths, rarer ones are rounded up to a nearby size.
N_SIZES = 512


def split_into_pieces(
    tokenized: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids`.

    Only documents longer than `sequence_length` are split.
    """
    n_tokens = (F.length("ids") / ID_BYTES).cast("long")
    non_empty = tokenized.select("doc_id", "ids", n_tokens.alias("doc_tokens")).filter(
        "doc_tokens > 0"
    )
    starts = explode(
        sequence(lit(0), col("doc_tokens") - 1, lit(sequence_length))
    ).alias("start")
    length = least(col("doc_tokens") - col("start"), lit(sequence_length)).alias(
        "length"
    )
    ids = substring(
        "ids", (col("start") * ID_BYTES + 1).cast("int"), sequence_length * ID_BYTES
    ).alias("ids")
    return non_empty.select("*", starts).select(
        "doc_id", "start", length, "doc_tokens", ids
    )


def _rank_pieces(pieces: DataFrame, demand: dict[int, int]) -> DataFrame:
    """Rank the pieces of each size from 0. Frequent sizes are salted into buckets (`lane`) with consecutive ranges."""
    bucket_rows = (
        sum(demand.values()) // (4 * get_partition_count(pieces.sparkSession)) + 1
    )
    bucket_counts = [(size, -(-count // bucket_rows)) for size, count in demand.items()]
    salted = pieces.join(
        broadcast(
            create_small_df(
                pieces.sparkSession, bucket_counts, "size long, n_lanes long"
            )
        ),
        "size",
    )
    salted = salted.withColumn(
        "lane", pmod(xxhash64("piece.doc_id", "piece.start"), "n_lanes")
    )
    rank_offset = F.sum("count").over(Window.partitionBy("size").orderBy("lane")) - col(
        "count"
    )
    # Small enough to broadcast: at most four buckets per task, plus one per size.
    offsets = broadcast(
        salted.groupBy("size", "lane")
        .count()
        .select("size", "lane", rank_offset.alias("ahead"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("size", "lane").orderBy("piece.doc_id", "piece.start")
        )
        - 1
    )
    return salted.join(offsets, ["size", "lane"]).select(
        "piece", "size", (col("ahead") + local_rank).alias("rank")
    )


def _build_slots(
    plan: list[tuple[dict[int, int], int]],
) -> list[tuple[int, int, int, int, int]]:
    """Return (size, first rank, last rank, pieces per sequence, first sequence id) for each size in each pattern."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        for size, copies in pattern.items():
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + copies * n_sequences - 1,
                    copies,
                    first_sequence,
                )
            )
            next_rank[size] += copies * n_sequences
        first_sequence += n_sequences
    return slots


def pack(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    n_sizes: int = N_SIZES,
    gap: float = OPTIMALITY_GAP,
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset`, so that the pieces of a sequence are contiguous.

    Pieces must have `doc_id`, `start` and a `length` from 1 to `sequence_length`, as returned by `split_into_pieces`;
    any other length raises a ValueError. Extra columns are passed through, and existing columns with the output names
    are overwritten. Every row is assigned, and pieces of equal length are assigned by id, so the result is
    deterministic for the same settings. Empty input gives empty output.
    """
    spark, length = pieces.sparkSession, col("length")
    valid_length = when(length.between(1, sequence_length), length.cast("long"))
    checkpointed = checkpoint(
        pieces.select(struct("*").alias("piece"), valid_length.alias("length"))
    )
    histogram = dict(checkpointed.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {sequence_length}"
        )

    sizes = coarsen_sizes(histogram, n_sizes)
    demand = Counter()
    size_map = {length: sizes[bisect_left(sizes, length)] for length in histogram}
    for length, count in histogram.items():
        demand[size_map[length]] += count
    sized = checkpointed.join(
        broadcast(create_small_df(spark, size_map.items(), "length long, size long")),
        "length",
    )
    schema = (
        "size long, first_rank long, last_rank long, copies long, first_sequence long"
    )
    slots = broadcast(
        create_small_df(
            spark, _build_slots(plan_bins(demand, sequence_length, gap)), schema
        )
    )
    assigned = (
        _rank_pieces(sized, demand)
        .join(slots, "size")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    assigned = assigned.withColumn(
        "offset", F.sum("piece.length").over(sequence_window) - col("piece.length")
    )
    piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def build_sequences(
    packed: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per `sequence_id` with `input_ids`, `doc_ids` and `lengths`.

    Each sequence is padded to `sequence_length`, unless its length is already a power of two.
    """

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), "<i4")
        n_pads = 0 if len(ids).bit_count() == 1 else sequence_length - len(ids)
        return np.pad(ids, (0, n_pads), constant_values=pad_id)

    def build_input_ids(rows: pa.Array) -> pa.Array:
        return pa.array(
            [concat_and_pad(parts) for parts in rows.to_pylist()], pa.list_(pa.int32())
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            arrow_udf(build_input_ids, "array<int>")("pieces.ids").alias("input_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
