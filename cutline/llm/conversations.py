"""Repair conversation structure with minimum-cost edits and record an audit trail.

Spark groups the turns, detects faults and applies the edits. The repair UDFs receive one digit per turn, never text.

A conversation of typical length is a single *part*. Longer ones are split into parts that are repaired in parallel.
Each part is first reduced to its cost-vector and state transitions, and only these are composed sequentially, so the
result is identical to repairing the unsplit conversation.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    element_at,
    expr,
    get,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from cutline.execution import stack
from cutline.llm.batches import iter_rows
from cutline.llm.corpus import text_or_empty
from cutline.llm.edit_tables import (
    INITIALS,
    OTHER,
    SPOILT,
    START,
    STATES,
    TRUNCATED,
    BlockTables,
    EditCosts,
)
from cutline.llm.spans import let
from cutline.llm.staging import skew_join, checkpoint, checkpoint_narrow
from cutline.operators.numbering import add_row_index

PART_TURNS = 1024
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURN = ["turn", "role", "text"]
_PART = ["conv_id", "part"]
_VALID_TRANSITIONS = ("su", "ua", "au")
_STEP_TYPE = pa.struct(
    {"letter": pa.string(), "role": pa.string(), "source": pa.int32()}
)
_REPAIR = pa.struct({"steps": pa.list_(_STEP_TYPE), "cost": pa.int64()})
_NUMBERS = pa.list_(pa.int32())
_MAX_LONG = 2**63 - 1


def _memoized_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Build a UDF that calls `func` once per distinct row in a batch, since most conversations share a few patterns."""

    def apply(*columns: pa.Array) -> pa.Array:
        row_to_index = {}
        indices = [
            row_to_index.setdefault(row, len(row_to_index))
            for row in zip(*(column.to_pylist() for column in columns))
        ]
        return pa.array([func(*row) for row in row_to_index], return_type).take(indices)

    return arrow_udf(apply, from_arrow_type(return_type))


def _aggregate_turns(turns: DataFrame, *group_keys: str) -> DataFrame:
    """Collect each part's sorted `turns`, their `faults` (first match only) and the `symbols` for `BlockTables`."""

    def detect_faults(contents: Column) -> Column:
        def classify_turn(turn: Column, index: Column) -> Column:
            return (
                when(~turn["text"].rlike(r"[^\x20\x09-\x0D]"), "blank")
                .when(
                    turn["is_repeat"]
                    | (array_position(contents, contents[index]) <= index),
                    "duplicate",
                )
                .when(~turn["text"].rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
            )

        return transform("turns", classify_turn)

    def encode_turn(turn: Column, fault: Column) -> Column:
        role_cases = (
            when(turn["role"].startswith(letter), index)
            for index, letter in enumerate(INITIALS)
        )
        role_code = coalesce(*role_cases, lit(OTHER))
        return (
            when(fault.isNull(), role_code)
            .when(fault == "truncated", role_code + TRUNCATED)
            .otherwise(SPOILT)
        )

    return (
        turns.groupBy(*group_keys)
        .agg(sort_array(collect_list(struct(*_TURN, "is_repeat"))).alias("turns"))
        .withColumn(
            "faults", let(arrays_zip("turns.role", "turns.text"), detect_faults)
        )
        .withColumn(
            "symbols",
            array_join(
                zip_with("turns", "faults", encode_turn).cast("array<string>"), ""
            ),
        )
    )


def _map_ordered_parts(
    parts: DataFrame,
    order_by: Column,
    func: Callable[..., Iterator[tuple]],
    template: DataFrame,
) -> DataFrame:
    """Stream each conversation's sorted parts through `func(conv_id, rows)`; output rows use `template`'s schema."""
    schema = to_arrow_schema(template.schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            for chunk in batched(func(conv_id, rows), PART_TURNS):
                yield pa.record_batch(list(zip(*chunk, strict=True)), schema=schema)

    return (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", order_by)
        .mapInArrow(process_partition, template.schema)
    )


def _prefix_scan(
    parts: DataFrame,
    output_column: str,
    mapping: Column,
    initial: int,
    order_by: Column,
) -> DataFrame:
    """Add an exclusive prefix scan per conversation, applying each preceding part's `mapping` in turn to `initial`."""

    def scan_parts(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        value = initial
        for _, part, transitions in rows:
            yield conv_id, part, value
            value = transitions[value]

    values = _map_ordered_parts(
        parts.select(*_PART, mapping),
        order_by,
        scan_parts,
        parts.select(*_PART, lit(0).alias(output_column)),
    )
    return checkpoint(parts.join(values, _PART))


def _split_long_conversations(
    turns: DataFrame, tables: BlockTables, part_turns: int
) -> DataFrame:
    """Split conversations into parts that can be repaired independently.

    Each part has its preceding turn (`before`), its starting `state` and the id of the cost vector `after` it.
    """
    # Give duplicate turns a unique tiebreaker so the sort can spread them across range partitions.
    turns_with_id = checkpoint(turns.withColumn("copy", monotonically_increasing_id()))
    indexed, _ = add_row_index(turns_with_id, ["conv_id", *_TURN, "copy"], "place")
    indexed = indexed.withColumn(
        "content", sha2(to_json(struct("conv_id", "role", "text")), 256)
    )
    first_occurrences = (
        indexed.groupBy("content")
        .agg(when(F.count("*") > 1, F.min("place")).alias("first_place"))
        .dropna()
    )
    derived_columns = {
        "part": expr(f"place DIV {part_turns}"),
        "is_repeat": expr("place > first_place"),
    }
    parts = checkpoint(
        _aggregate_turns(
            skew_join(
                indexed, first_occurrences, "content", "place", "left"
            ).withColumns(derived_columns),
            *_PART,
        )
    )

    def compute_end_states(symbols: str, after_id: int) -> list[int]:
        return [
            tables.trace(symbols, state, after_id, is_last=False)[2] for state in STATES
        ]

    summaries = parts.select(
        *_PART,
        "symbols",
        element_at("turns", -1).dropFields("text", "is_repeat").alias("last"),
    )
    summaries = _prefix_scan(
        summaries,
        "after",
        _memoized_udf(tables.crossing, _NUMBERS)("symbols"),
        0,
        desc("part"),
    )
    summaries = _prefix_scan(
        summaries,
        "state",
        _memoized_udf(compute_end_states, _NUMBERS)("symbols", "after"),
        START,
        asc("part"),
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    boundary_columns = {
        "before": lag("last").over(part_window),
        "is_last": lead("part").over(part_window).isNull(),
    }
    return parts.join(summaries.drop("symbols").withColumns(boundary_columns), _PART)


def _clamp_to_long(value: Column) -> Column:
    return least(value, lit(_MAX_LONG)).cast("long")


def _repair_parts(parts: DataFrame, tables: BlockTables) -> DataFrame:
    def plan_repair(symbols: str, state: int, after_id: int, is_last: bool) -> tuple:
        edits, cost, _ = tables.trace(symbols, state, after_id, is_last)
        source_indices = iter(range(len(symbols)))
        return [
            (*edit, None if edit.letter == "I" else next(source_indices))
            for edit in edits
        ], cost

    def sum_adjacent_pairs(
        field: str, metric: Callable[[Column, Column], Column]
    ) -> Column:
        values = col("turns")[field]
        pair_metrics = zip_with(
            array_prepend(values, col("before")[field]), values, metric
        )
        return aggregate(
            array_compact(pair_metrics),
            lit(0).cast("decimal(38)"),
            lambda acc, x: acc + x,
        )

    def count_skipped_turns(previous: Column, current: Column) -> Column:
        return when(previous < current, current.cast("decimal(20)") - previous - 1)

    def is_illegal_transition(previous: Column, current: Column) -> Column:
        return (
            ~concat(previous.substr(1, 1), current.substr(1, 1)).isin(
                *_VALID_TRANSITIONS
            )
        ).cast("int")

    def count_faults(fault_type: str) -> Column:
        return (
            size(F.filter("faults", lambda fault: fault == fault_type))
            .cast("long")
            .alias(fault_type)
        )

    def build_message(step: Column) -> Column:
        source = get("turns", step["source"])
        role = coalesce(step["role"], source["role"])
        text = coalesce(source["text"], lit(""))
        return struct(
            source["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    return parts.withColumn(
        "repair",
        _memoized_udf(plan_repair, _REPAIR)("symbols", "state", "after", "is_last"),
    ).select(
        *_PART,
        "is_whole",
        _clamp_to_long(sum_adjacent_pairs("turn", count_skipped_turns)).alias("gaps"),
        *map(count_faults, ("blank", "duplicate", "truncated")),
        sum_adjacent_pairs("role", is_illegal_transition).cast("long").alias("illegal"),
        "repair.cost",
        array_join("repair.steps.letter", "").alias("audit"),
        transform(
            F.filter("repair.steps", lambda step: step["letter"] != "D"), build_message
        ).alias("messages"),
    )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), part_turns: int = PART_TURNS
) -> DataFrame:
    """Return each conversation's repaired `messages` and audit, given rows of `conv_id`, `turn`, `role` and `text`.

    After repair, a conversation is empty or its role initials are an optional `s` followed by pairs of `u` and `a`. A
    turn is `blank` if it has only ASCII whitespace, otherwise a `duplicate` if its role and text occurred earlier,
    otherwise `truncated` unless it ends in `.`, `!` or `?`. Blank and duplicate turns are always deleted. Other turns
    can be kept, deleted or reassigned to the user or assistant, and an empty user or assistant turn with a null turn
    number can be inserted. `audit` holds the initials of the minimum-cost edits, with ties broken alphabetically.
    `gaps` counts skipped turn numbers, capped at the maximum long, and `illegal` counts invalid role transitions.

    A conversation longer than `part_turns` turns is returned as multiple rows, sequenced by `part`, with `is_whole`
    set to false; `summarize_repairs` aggregates them. Turns are sorted by number (nulls first), role and text, so a
    repeated row counts as a duplicate. Null roles and texts are treated as empty. Rows with a null `conv_id` are
    dropped, other columns are ignored, and empty input returns no rows.
    """
    tables = BlockTables(costs)
    turn_number = col("turn").cast("long").alias("turn")
    turns = turns.select(
        "conv_id",
        turn_number,
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = turns.dropna(subset="conv_id")
    long_conv_ids = checkpoint_narrow(
        turns.groupBy("conv_id").count().where(col("count") > part_turns).drop("count")
    )
    part_dfs = []
    if not long_conv_ids.isEmpty():
        split_df = _split_long_conversations(
            skew_join(turns, long_conv_ids, "conv_id", "turn", "left_semi"),
            tables,
            part_turns,
        )
        part_dfs.append(split_df.withColumn("is_whole", lit(False)))
        turns = skew_join(turns, long_conv_ids, "conv_id", "turn", "left_anti")

    single_part_defaults = {
        "part": 0,
        "state": START,
        "after": 0,
        "is_last": True,
        "is_whole": True,
    }
    whole_df = _aggregate_turns(turns.withColumn("is_repeat", lit(False)), "conv_id")
    whole_df = whole_df.withColumn(
        "before", lit(None).cast("struct<turn: long, role: string>")
    )
    part_dfs.append(
        whole_df.withColumns(
            {name: lit(value) for name, value in single_part_defaults.items()}
        )
    )
    return stack(
        _repair_parts(df.withColumn("part", col("part").cast("long")), tables)
        for df in part_dfs
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, `audit` and the SHA-256 of its repaired `role:text` lines.

    Hashing is sequential, so the parts of a long conversation are streamed in order through a single task.
    """
    lines = array_join(
        transform(
            "messages", lambda message: concat_ws(":", message["role"], message["text"])
        ),
        "\n",
    )
    whole_df = parts.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2(lines, 256).alias("repaired_sha256")
    )

    def merge_parts(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        totals, audits, digest, separator = (
            [0] * len(COUNT_COLUMNS),
            [],
            hashlib.sha256(),
            b"",
        )
        for _, _, *counts, audit, text in rows:
            totals = [
                min(total + count, _MAX_LONG)
                for total, count in zip(totals, counts, strict=True)
            ]
            audits.append(audit)
            if text:
                digest.update(separator + text)
                separator = b"\n"
        yield conv_id, *totals, "".join(audits), digest.hexdigest()

    split_df = parts.where("NOT is_whole").select(
        *_PART, *COUNT_COLUMNS, "audit", lines.cast("binary").alias("lines")
    )
    return stack(
        [whole_df, _map_ordered_parts(split_df, asc("part"), merge_parts, whole_df)]
    )
