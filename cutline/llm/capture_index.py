"""Global index of web archive captures, ordered by URL key and timestamp using an external merge sort.

Each capture is a CDXJ line, `key timestamp json`, so lines can be compared bytewise. Each task sorts its partition
into a run. The runs are range-partitioned, and one task per range merges its slice of every run with a loser tree
(Knuth, volume 3, section 5.4.1), buffering one block per run. Range boundaries can fall within a URL's captures, so
hot URLs are spread across tasks and do not cause skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from cutline.execution import get_shared_dir, get_partition_count
from cutline.llm.batches import iter_rows
from cutline.llm.corpus import lower_ascii, text_or_empty
from cutline.llm.spans import let
from cutline.llm.spill import SpillManager
from cutline.llm.staging import qualify_path, checkpoint

FAN_IN = 128
_BLOCK_LINES, _BATCH_LINES = 256, 10_000
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33
# Spark's default JSON timestamp formats truncate to milliseconds.
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_INDEX_COLUMNS = ["url_key", "timestamp", "position", "capture_no"]


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style sort key, such as `com,example)/a?x=1&y=2`.

    Lowercases the URL, sorts its query parameters, and strips the scheme, user info, `www`, default port and fragment.
    """

    def to_surt(normalized_url: Column) -> Column:
        pattern = (
            r"://(?:[^/?#@]*+@)?(?:www[0-9]*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
        )
        host, port, path, query = (
            regexp_extract(normalized_url, pattern, group) for group in (1, 2, 3, 4)
        )
        sorted_query = array_join(sort_array(split(query, "&")), "&")
        key = concat(
            array_join(reverse(split(host, r"\.")), ","),
            when(port.isin(":80", ":443"), "").otherwise(port),
            lit(")"),
            when(path == "", "/").otherwise(path),
            when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
        )
        return when(normalized_url.contains("://"), key).otherwise(normalized_url)

    return let(regexp_replace(lower_ascii(url), r"[\x00-\x20]", "%20"), to_surt)


def loser_tree_merge(runs: Sequence[Iterator[bytes]]) -> Iterator[bytes]:
    """Perform a k-way merge of sorted runs using a loser tree.

    Each internal node stores the loser of its comparison, so a new line is compared only along its leaf-to-root path.
    """
    n_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * n_runs
    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )
    winner = winners[1] if runs else None
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(runs[winner], None), (winner + n_runs) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_runs(
    runs: Iterable[Iterable[bytes]], spill_manager: SpillManager, fan_in: int
) -> Iterator[bytes]:
    """Buffer incoming runs in the spill manager, then merge `fan_in` at a time until one remains."""

    def spill_run(lines: Iterable[bytes]) -> Iterator[bytes]:
        blocks = [
            spill_manager.put(np.frombuffer(b"\n".join(chunk), np.uint8))
            for chunk in batched(lines, _BLOCK_LINES)
        ]
        return (
            line
            for block in blocks
            for line in spill_manager.take(block).tobytes().split(b"\n")
        )

    pending_runs = [spill_run(run) for run in runs]
    while len(pending_runs) > fan_in:
        pending_runs = [
            spill_run(loser_tree_merge(group))
            for group in batched(pending_runs, fan_in)
        ]
    return loser_tree_merge(pending_runs)


def _merge_range(
    batches: Iterable[pa.RecordBatch], folder: str, memory_bytes: int, fan_in: int
) -> Iterator[pa.RecordBatch]:
    """Merge one range partition's runs, numbering the lines within the partition and within each URL key."""
    runs = (
        (line for _, line in rows)
        for _, rows in groupby(iter_rows(batches), lambda row: row[0] >> _ROW_BITS)
    )
    shard = TaskContext.get().partitionId()
    with SpillManager(folder, memory_bytes) as spill_manager:
        records = (
            line.decode().split(" ", 2)
            for line in merge_runs(runs, spill_manager, fan_in)
        )
        url_groups = (
            enumerate(group, 1)
            for _, group in groupby(records, lambda record: record[0])
        )
        numbered_rows = (
            (*record, capture_no)
            for group in url_groups
            for capture_no, record in group
        )
        for chunk in batched(
            ((shard, position, *row) for position, row in enumerate(numbered_rows)),
            _BATCH_LINES,
        ):
            column_names = [
                "shard",
                "position",
                "url_key",
                "timestamp",
                "json",
                "capture_no",
            ]
            yield pa.record_batch(list(zip(*chunk, strict=True)), column_names)


def build_capture_index(
    captures_df: DataFrame, fan_in: int = FAN_IN, memory_bytes: int = 2**26
) -> DataFrame:
    """Sort and index captures globally across partitions. Requires a `url` and an ISO `date` in UTC.

    Adds or overwrites `url_key`, `timestamp` (14 digits), `position` (zero-based global index) and `capture_no`
    (one-based row number per URL key). Ties are broken by the JSON serialization of the other columns, and duplicate
    rows are kept. A null URL maps to an empty key and a null date to an all-zero timestamp, so both sort first.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    spark = captures_df.sparkSession
    captures_df = captures_df.drop(*_INDEX_COLUMNS)
    timestamp = rpad(regexp_replace(text_or_empty("date"), "[^0-9]", ""), 14, "0")
    line = concat_ws(
        " ",
        url_key(text_or_empty("url")),
        timestamp,
        to_json(struct("*"), _EXACT_TIMES),
    ).cast("binary")
    lines_df = captures_df.select(line.alias("line")).sortWithinPartitions("line")
    runs_df = checkpoint(
        lines_df.select(monotonically_increasing_id().alias("place"), "line")
    )

    folder = qualify_path(spark, get_shared_dir(spark))
    merge_fn = partial(
        _merge_range, folder=folder, memory_bytes=memory_bytes, fan_in=fan_in
    )
    # A shuffle does not preserve row order, so sort by `place` to restore each run's slice.
    ranges_df = runs_df.repartitionByRange(
        get_partition_count(spark), "line", "place"
    ).sortWithinPartitions("place")
    schema = "shard long, position long, url_key string, timestamp string, json string, capture_no long"
    merged_df = checkpoint(ranges_df.mapInArrow(merge_fn, schema))

    # Each shard's last row gives the next shard's offsets: the cumulative counts of lines and of that key's captures.
    last_rows_df = merged_df.groupBy("shard").agg(
        F.max(struct("position", "url_key", "capture_no")).alias("last")
    )
    shard_window = Window.orderBy("shard")
    key_window = Window.partitionBy("last.url_key").orderBy("shard")
    offsets_df = last_rows_df.select(
        lead("shard").over(shard_window).alias("shard"),
        F.sum(col("last.position") + 1).over(shard_window).alias("lines_before"),
        col("last.url_key").alias("open_key"),
        F.sum("last.capture_no").over(key_window).alias("captures_before"),
    )
    capture_offset = when(
        col("url_key") == col("open_key"), col("captures_before")
    ).otherwise(0)
    return (
        merged_df.join(broadcast(offsets_df), "shard", "left")
        .withColumns(
            {
                "position": col("position") + coalesce("lines_before", lit(0)),
                "capture_no": col("capture_no") + capture_offset,
                "capture": from_json("json", captures_df.schema, _EXACT_TIMES),
            }
        )
        .select(*_INDEX_COLUMNS, "capture.*")
    )
