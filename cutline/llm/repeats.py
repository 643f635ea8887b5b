"""Exact substring deduplication: use suffix arrays to remove passages that occur earlier in the corpus.

A single suffix array over the whole corpus is infeasible, so the text is sharded such that identical byte windows are
always co-located. Each window selects an *anchor*, a long substring determined only by its content. Identical windows
select identical anchors, so all windows of an anchor go to the same shard, and windows with a unique anchor can be
skipped. Hashes are used only for partitioning: duplicates are confirmed by comparing bytes.
"""

from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    lag,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cutline.execution import get_shared_dir, repartition_by_keys, stack
from cutline.llm.batches import (
    sliding_int_view,
    binary_values,
    split_by_bytes,
    changes,
    mix64,
    iter_rows,
)
from cutline.llm.corpus import texts_by_id
from cutline.llm.induced_sort import PADDING, SuffixSorter
from cutline.llm.spill import SpillManager
from cutline.llm.staging import (
    is_broadcastable,
    qualify_path,
    checkpoint,
    checkpoint_narrow,
)

# An anchor is a hot key if its count exceeds these thresholds, globally or within one batch respectively.
CROWD, _LOCAL_CROWD = 256, 32
_PIECE_WINDOWS = 2**15
_BATCH_BYTES = 2**22
_SCAN_BYTES = 2**15
_DEDUP_CACHE_BYTES = 2**24
_PIECE_KEY = ["doc_id", "start"]
_SEGMENT_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "size": pa.int32(),
        "data": pa.binary(),
    }
)


def _split_into_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Cast texts to bytes and split long ones into overlapping pieces, with each window in exactly one piece."""
    encoded = texts.select("doc_id", col("text").cast("binary").alias("data")).where(
        F.length("data") >= length
    )
    starts = explode(
        sequence(lit(0), F.length("data") - length, lit(_PIECE_WINDOWS))
    ).alias("start")
    piece = substring("data", col("start") + 1, _PIECE_WINDOWS + length - 1).alias(
        "data"
    )
    return encoded.select("*", starts).select(*_PIECE_KEY, piece)


def _anchor_offsets(four_grams: np.ndarray, n_windows: int, choices: int) -> np.ndarray:
    """Return the anchor offsets of the next `n_windows` windows, using mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The anchor is determined by the window's 4-byte minimizer, so adjacent windows usually share an anchor.
    """
    window_starts = np.arange(n_windows, dtype=np.uint16)
    width = 3 * choices
    minima = four_grams[: n_windows + width - 1] * np.uint32(0x9E3779B1) & np.uint32(
        0xFFFF0000
    )
    minima |= np.arange(len(minima), dtype=np.uint32)
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    min_positions = minima.astype(np.uint16)
    return min_positions - (min_positions - window_starts) // choices * choices


def _find_anchors(
    batches: Iterable[pa.RecordBatch], length: int, choices: int, crowd: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor. Each window has `choices` possible anchor offsets."""
    anchor_bytes = length - choices + 1
    for batch in split_by_bytes(batches, "data", _BATCH_BYTES):
        pieces = binary_values(batch["data"])
        data = b"".join([*pieces, bytes(length)])
        sizes = np.array([len(piece) for piece in pieces])
        in_bounds = np.repeat(
            np.tile([True, False], len(sizes)),
            np.c_[sizes - length + 1, np.full(len(sizes), length - 1)].ravel(),
        )
        run_starts = []
        anchor_starts = []
        four_grams = sliding_int_view(data, 4)
        for scan_start in range(0, len(in_bounds), _SCAN_BYTES):
            mask = in_bounds[scan_start : scan_start + _SCAN_BYTES]
            offsets = _anchor_offsets(four_grams[scan_start:], len(mask), choices)
            boundaries = np.flatnonzero(changes(offsets) | changes(mask))
            run_starts.append(scan_start + boundaries)
            anchor_starts.append(
                np.where(
                    mask[boundaries],
                    scan_start + offsets[boundaries].astype(np.int64),
                    -1,
                )
            )
        run_starts = np.concatenate(run_starts)
        anchor_starts = np.concatenate(anchor_starts)
        run_starts = run_starts[changes(anchor_starts)]
        anchor_starts = anchor_starts[changes(anchor_starts)]
        window_counts = np.diff(run_starts, append=len(in_bounds))[anchor_starts >= 0]
        run_starts = run_starts[anchor_starts >= 0]
        anchor_starts = anchor_starts[anchor_starts >= 0]

        hashes = np.zeros(len(anchor_starts), np.uint64)
        eight_grams = sliding_int_view(data, 8)
        for byte_offset in [*range(0, anchor_bytes - 8, 8), anchor_bytes - 8]:
            hashes = mix64(hashes + eight_grams[anchor_starts + byte_offset])
        piece = np.searchsorted(np.cumsum(sizes), run_starts, "right")
        # Periodic text repeats the same anchor. Collapse the repeats into one run that counts as two occurrences.
        runs = np.flatnonzero(changes(hashes) | changes(piece))
        weights, hashes, piece = (
            np.minimum(np.diff(runs, append=len(hashes)), 2),
            hashes[runs],
            piece[runs],
        )
        _salt_hot_anchors(hashes, weights, crowd)
        columns = {
            "anchor": hashes.view(np.int64),
            "doc_id": batch["doc_id"].take(piece),
            "start": batch["start"].take(piece),
            "first": (run_starts[runs] - (np.cumsum(sizes) - sizes)[piece]).astype(
                np.int32
            ),
            "windows": np.add.reduceat(window_counts, runs).astype(np.int32),
            "weight": weights.astype(np.int32),
        }
        yield pa.record_batch(columns)


def _salt_hot_anchors(hashes: np.ndarray, weights: np.ndarray, crowd: int) -> None:
    """Salt anchors that are hot within a single batch, in place, to avoid sending all their rows to one task.

    Each affected row gets a weight above `crowd`, so it still counts as hot after salting. One row per anchor keeps
    the original hash, so that matching rows from other batches are also marked as hot.
    """
    sorted_hashes = np.sort(hashes)
    hot_hashes = np.unique(
        sorted_hashes[_LOCAL_CROWD:][
            sorted_hashes[_LOCAL_CROWD:] == sorted_hashes[:-_LOCAL_CROWD]
        ]
    )
    if len(hot_hashes):
        hot_rows = np.flatnonzero(
            hot_hashes.take(np.searchsorted(hot_hashes, hashes), mode="clip") == hashes
        )
        weights[hot_rows] = crowd + 1
        rows_to_salt = np.delete(
            hot_rows, np.unique(hashes[hot_rows], return_index=True)[1]
        )
        hashes[rows_to_salt] = mix64(
            hashes[rows_to_salt] + rows_to_salt.astype(np.uint64)
        )


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the planned segments from pieces sorted in corpus order.

    A segment this task has already seen is a duplicate. It is emitted without its bytes and merged with adjacent
    duplicates into one span, so a common passage costs only one row per document.
    """
    seen, seen_bytes = set(), 0
    for batch in split_by_bytes(batches, "data", _BATCH_BYTES):
        rows = []
        for doc_id, start, data, *ranges in iter_rows([batch]):
            last_duplicate = None
            for offset, size, owner in zip(*ranges, strict=True):
                segment = data[offset : offset + size]
                span = {"doc_id": doc_id, "start": start + offset, "size": size}
                if segment not in seen:
                    seen.add(segment)
                    seen_bytes += size
                    rows.append(span | {"owner": owner, "data": segment})
                elif (
                    last_duplicate
                    and span["start"]
                    <= last_duplicate["start"] + last_duplicate["size"]
                ):
                    last_duplicate["size"] = (
                        span["start"] + size - last_duplicate["start"]
                    )
                else:
                    rows.append(last_duplicate := span)
        yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
        if seen_bytes > _DEDUP_CACHE_BYTES:
            seen, seen_bytes = set(), 0


def _find_candidate_segments(
    pieces: DataFrame, length: int, choices: int, crowd: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct text segments that may contain a repeat, and the spans of their later duplicates.

    A segment's `owner` is its partition key and identifies one of the pieces containing its anchors. Adjacent anchors
    usually share an owner, so a long passage stays in one segment. Each run of a hot anchor becomes a separate
    segment with a null owner.
    """
    # Sort so that a retried task gets the same batches, and therefore the same salts.
    anchors = pieces.sortWithinPartitions(*_PIECE_KEY).mapInArrow(
        partial(_find_anchors, length=length, choices=choices, crowd=crowd),
        "anchor long, doc_id long, start int, first int, windows int, weight int",
    )
    by_anchor = Window.partitionBy("anchor")
    by_piece = Window.partitionBy(*_PIECE_KEY).orderBy("first")
    repeated_anchors = (
        anchors.withColumns(
            {
                "weight": F.sum("weight").over(by_anchor),
                "owner": F.min(xxhash64(*_PIECE_KEY)).over(by_anchor),
            }
        )
        .where(col("weight") > 1)
        .select(
            *_PIECE_KEY,
            "first",
            "windows",
            when(col("weight") <= crowd, col("owner")).alias("owner"),
        )
    )
    first, owner = col("first"), col("owner")
    extends_segment = (lag(first + col("windows")).over(by_piece) == first) & (
        lag(owner).over(by_piece) == owner
    )
    ranges = checkpoint(
        repeated_anchors.withColumn(
            "opening", when(extends_segment, None).otherwise(first)
        )
        .withColumn("first", F.max("opening").over(by_piece))
        .groupBy(*_PIECE_KEY, "first", "owner")
        .agg((F.sum("windows") + length - 1).cast("int").alias("size"))
        .groupBy(*_PIECE_KEY)
        .agg(sort_array(collect_list(struct("first", "size", "owner"))).alias("cuts"))
    )
    with_ranges = pieces.join(ranges.hint("merge"), _PIECE_KEY).sortWithinPartitions(
        *_PIECE_KEY
    )
    segments = with_ranges.select(
        *_PIECE_KEY, "data", "cuts.first", "cuts.size", "cuts.owner"
    ).mapInArrow(_extract_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    # A segment now has at most `crowd` rows, or about one per task. Known duplicates each get their own partition key.
    by_content = Window.partitionBy(
        "owner", coalesce("data", concat_ws(" ", *_PIECE_KEY).cast("binary"))
    ).orderBy(*_PIECE_KEY)
    segments = checkpoint(
        segments.withColumn(
            "data", when(count("data").over(by_content) == 1, col("data"))
        )
    )
    return segments.dropna(subset="data").drop("size"), segments.where(
        "data IS NULL"
    ).select(*_PIECE_KEY, "size")


def _find_duplicate_windows(
    sorter: SuffixSorter, ends: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the positions of windows that duplicate an earlier one, ignoring windows that cross a segment boundary.

    Identical windows are adjacent in the suffix array. A group can span batches, so the earliest position of the last
    group is carried over to the next batch.
    """
    carryover = np.empty(0, np.int64)
    for positions, lcp in sorter.descending():
        is_group_start = np.append(np.ones(len(carryover), bool), lcp < length)
        group_ids = np.cumsum(is_group_start)
        positions = np.append(carryover, positions)
        idx = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], False)))
        idx = idx[
            positions[idx] + length
            <= ends[np.searchsorted(ends, positions[idx], "right")]
        ]
        group_starts = np.flatnonzero(changes(group_ids[idx]))
        min_positions = np.minimum.reduceat(positions[idx], group_starts)
        carryover = min_positions[group_ids[idx[group_starts]] == group_ids[-1]]
        yield positions[idx][
            positions[idx]
            > np.repeat(min_positions, np.diff(group_starts, append=len(idx)))
        ]


def _search_shard(
    segments: Iterator[tuple], length: int, spill: SpillManager
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in one shard. Segments must be grouped by owner, in corpus order within each group."""
    doc_ids = array("q")
    starts = array("q")
    sizes = array("q")

    def read_segments() -> Iterator[np.ndarray]:
        for _, doc_id, start, data in segments:
            doc_ids.append(doc_id)
            starts.append(start)
            sizes.append(len(data))
            yield np.frombuffer(data, np.uint8)

    sorter = SuffixSorter(
        spill.column(chain(read_segments(), [PADDING])), length, spill
    )
    ends = np.cumsum(sizes)
    shard_to_doc_offsets = np.asarray(starts) - (ends - sizes)
    duplicates = (
        positions << 32 for positions in _find_duplicate_windows(sorter, ends, length)
    )
    for packed in sorter.in_order(duplicates, sorter.size):
        positions = packed >> 32
        runs = np.flatnonzero(changes(positions - np.arange(len(positions))))
        segment_idx = np.searchsorted(ends, positions[runs], "right")
        columns = {
            "doc_id": np.asarray(doc_ids)[segment_idx],
            "start": (positions[runs] + shard_to_doc_offsets[segment_idx]).astype(
                np.int32
            ),
            "size": (np.diff(runs, append=len(positions)) + length - 1).astype(
                np.int32
            ),
        }
        yield pa.record_batch(columns)


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    length: int,
    shard_bytes: int,
    folder: str,
    memory_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Group segments into shards of about `shard_bytes`, never splitting an owner, and search each shard in turn."""
    owner_groups = groupby(
        iter_rows(split_by_bytes(batches, "data", _BATCH_BYTES)), itemgetter(0)
    )

    def iter_shard(segments: Iterator[tuple]) -> Iterator[tuple]:
        size = 0
        while segments:
            for segment in segments:
                size += len(segment[-1])
                yield segment
            _, segments = (
                next(owner_groups, (None, None)) if size < shard_bytes else (None, None)
            )

    for _, first_group in owner_groups:
        with SpillManager(folder, memory_bytes) as spill:
            yield from _search_shard(iter_shard(first_group), length, spill)


def _merge_spans(spans: DataFrame) -> DataFrame:
    by_doc = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("end", col("start") + col("size"))
        .withColumn(
            "opening", when(col("start") <= prev_max_end, None).otherwise(col("start"))
        )
        .withColumn("start", F.max("opening").over(by_doc))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
    )


def find_repeated_spans(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2**21,
    memory_bytes: int = 2**26,
    crowd: int = CROWD,
) -> DataFrame:
    """Find the maximal byte ranges covered by windows of `length` bytes that also occur earlier in the corpus.

    Returns `doc_id`, `start` and `end` (exclusive), with offsets in UTF-8 bytes. Earlier means in a document with a
    smaller id, or at a smaller offset in the same document. Windows may overlap but never cross documents. Texts that
    are null, empty or shorter than `length` have no spans, and the first of several identical texts is not treated
    as a duplicate of the others. Ids are handled as in `corpus.deduplicate_by_id`.

    Each task sorts about `shard_bytes` at a time, and its queues spill to the shared directory above `memory_bytes`.
    Segments around a hot anchor, one that occurs more than `crowd` times, are repartitioned by whole windows in a
    second pass. This bounds skew: no owner gets more than `crowd` copies of one piece, however common a passage is.
    """
    if not 16 <= length <= _SCAN_BYTES // 2:
        raise ValueError(f"length must be from 16 to {_SCAN_BYTES // 2}")
    spark = docs.sparkSession
    segments, duplicates = _find_candidate_segments(
        _split_into_pieces(texts_by_id(docs), length), length, (length - 3) // 3, crowd
    )
    hot_segments = segments.where(col("owner").isNull()).drop("owner")
    if hot_segments.count():
        refined_segments, refined_duplicates = _find_candidate_segments(
            hot_segments, length, 1, crowd
        )
        partition_key = coalesce("owner", xxhash64(substring("data", 1, length)))
        segments = stack(
            [
                segments.dropna(subset="owner"),
                refined_segments.withColumn("owner", partition_key),
            ]
        )
        duplicates = stack([duplicates, refined_duplicates])

    spill_dir = qualify_path(spark, get_shared_dir(spark))
    search = partial(
        _search_shards,
        length=length,
        shard_bytes=shard_bytes,
        folder=spill_dir,
        memory_bytes=memory_bytes,
    )
    shards = repartition_by_keys(segments, "owner").sortWithinPartitions(
        "owner", *_PIECE_KEY
    )
    repeated_spans = shards.mapInArrow(search, "doc_id long, start int, size int")
    return checkpoint_narrow(_merge_spans(stack([repeated_spans, duplicates])))


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    def strip_spans(data: bytes, offsets: list[int]) -> bytes:
        return b"".join(
            data[start:end]
            for start, end in zip(
                [0, *offsets[1::2]], [*offsets[::2], None], strict=True
            )
        )

    return pa.array(
        map(strip_spans, binary_values(texts), bounds.to_pylist()), pa.binary()
    )


def remove_repeats(docs: DataFrame, length: int = 100, **tuning: int) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from each document.

    Returns `doc_id`, `n_bytes`, the `removed` spans, the `kept` bytes and their decoded `text`. A span can split a
    multi-byte character, so `kept` may not be valid UTF-8; in `text`, invalid sequences are replaced with U+FFFD.
    Empty input produces no rows.
    """
    texts = texts_by_id(docs)
    spans = find_repeated_spans(texts, length, **tuning)
    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed")
    )
    joined = texts.join(
        broadcast(doc_spans) if is_broadcastable(spans) else doc_spans.hint("merge"),
        "doc_id",
        "left",
    )
    joined = joined.withColumn("removed", coalesce("removed", F.array()))
    bounds = flatten(
        transform("removed", lambda span: F.array(span["start"], span["end"]))
    )
    remaining_bytes = arrow_udf(_remove_spans, "binary")("text", bounds).alias("kept")
    result = joined.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        remaining_bytes,
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))
