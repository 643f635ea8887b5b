"""Column expressions for span arrays. Each span has a `kind`, plus `start` and exclusive `end` code point offsets."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    element_at,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), body)[0]


def cumulative_aggregate(
    values: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Return 0 followed by the running aggregate of `values`. Works in blocks because each append copies the array."""

    def append_block(totals: Column, block_start: Column) -> Column:
        block = aggregate(
            F.slice(values, block_start + 1, _BLOCK_SIZE),
            array(element_at(totals, -1)).cast("array<int>"),
            lambda acc, x: concat(acc, array(merge(element_at(acc, -1), x))),
        )
        return concat(totals, F.slice(block, 2, _BLOCK_SIZE))

    block_starts = sequence(lit(0), size(values), lit(_BLOCK_SIZE))
    return aggregate(block_starts, array(lit(0)).cast("array<int>"), append_block)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with `[kind]`. Overlapping spans are merged and use the first span's kind."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(segment, "")).otherwise("")

        def redact_segment(span: Column, index: Column) -> Column:
            redacted = concat(
                slice_text(max_ends[index], span["start"]),
                lit("["),
                span["kind"],
                lit("]"),
            )
            return when(span["start"] >= max_ends[index], redacted)

        trailing_text = slice_text(element_at(max_ends, -1), size(chars))
        return concat(
            array_join(transform(sorted_spans, redact_segment), ""), trailing_text
        )

    def apply_redactions(sorted_spans: Column) -> Column:
        running_max = let(
            sorted_spans["end"], lambda ends: cumulative_aggregate(ends, greatest)
        )
        return let(
            running_max,
            lambda max_ends: let(
                split(text, ""),
                lambda chars: rebuild_text(chars, sorted_spans, max_ends),
            ),
        )

    fields = ("start", "end", "kind")
    spans_by_start = sort_array(
        transform(
            spans, lambda span: struct(*(span[name].alias(name) for name in fields))
        )
    )
    return when(size(spans) > 0, let(spans_by_start, apply_redactions)).otherwise(text)
