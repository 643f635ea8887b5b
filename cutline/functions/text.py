"""Parsers for manually entered text. Invalid input yields null; regexes guard casts because failed casts are slow."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    collect_list,
    lit,
    regexp_extract,
    rint,
    sort_array,
    when,
)

from cutline.functions.numeric import null_as_zero

INTEGER = r"\A *[+-]?[0-9]+ *\z"
PLAIN_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+) *\z"
# Marks are summed in fixed point (units of 1e-12) so that equal totals tie exactly, regardless of summation order.
UNITS_PER_MARK = 1e12


def mark(cell: Column) -> Column:
    """Parse a judge's mark as an optionally signed decimal. `N/A`, `NaN`, `8,5` and exponents yield null."""
    return when(cell.rlike(PLAIN_DECIMAL), cell.cast("double"))


def to_fixed_point(marks: Column) -> Column:
    return rint(marks * UNITS_PER_MARK)


def sum_of_marks(cells: Column) -> Column:
    """Sum the valid marks in an array of cells, exact to 12 decimal places. Return null if there are none."""

    def add_mark(acc: Column, cell: Column) -> Column:
        return when(
            cell.rlike(PLAIN_DECIMAL),
            null_as_zero(acc) + to_fixed_point(cell.cast("double")),
        ).otherwise(acc)

    return aggregate(cells, lit(None).cast("double"), add_mark) / UNITS_PER_MARK


def parse_whole_number(cell: Column, data_type: str) -> Column:
    """Cast a digits-only string to `data_type`. Return null on invalid input or overflow."""
    return when(cell.rlike(r"\A[0-9]+\z"), cell.try_cast(data_type))


def empty_as_null(text: Column) -> Column:
    return when(text != "", text)


def exit_type(results: Column) -> Column:
    return (
        when(results.contains("Eliminated"), "eliminated")
        .when(results.contains("Withdrew"), "withdrew")
        .otherwise("unknown")
    )


def announced_week(results: Column) -> Column:
    return empty_as_null(regexp_extract(results, r"(?U)Week\s+([0-9]+)", 1)).try_cast(
        "int"
    )


def calendar_date(text: Column) -> Column:
    """Parse a year-month-day string, returning null for invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), text.try_cast("date")
    )


def concat_names(name: Column, condition: Column) -> Column:
    """Aggregate function: return a round's names that match `condition`, pipe-delimited in code point order."""
    return array_join(sort_array(collect_list(when(condition, name))), "|")
