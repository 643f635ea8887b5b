"""Column expressions for parsing infobox fields and dates from wiki markup."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substring_index,
    trim,
    when,
)

MONTHS = "january february march april may june july august september october november december".split()

# (pattern, replacement) pairs, applied in order.
_CLEANUPS = (
    (r"(?s)<!--.*?-->", ""),
    (r"(?i)<ref[^>]*/>", ""),
    (r"(?is)<ref[^>]*>.*?</ref>", ""),
    (r"<br(?: ?/)?>", " "),
    (r"\[\[(?:[^\]|]*\|)?([^\]]+)\]\]", "$1"),
    (r"(?s)\{\{.*?\}\}", ""),
    (r"&nbsp;", " "),
    (r"(?U)\s+", " "),
)
_DATE_TEMPLATE = r"(?i)\{\{ *(?:start|end) *date(?: *and *age)? *\| *([0-9]{4} *\| *[0-9]{1,2} *\| *[0-9]{1,2})(?![0-9])"
_DAY_MONTH_YEAR = r"\A([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"
_MONTH_DAY_YEAR = r"\A([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})\z"


def _field_line_pattern(name_pattern: str) -> str:
    return rf"(?imd)^\| *({name_pattern} *=.*)"


def field_lines(page: Column) -> Column:
    """Extract the `name = value` part of every field line, in page order."""
    return regexp_extract_all(page, lit(_field_line_pattern(r"\w+")), 1)


def field_name(line: Column) -> Column:
    return lower(rtrim(substring_index(line, "=", 1)))


def field_value(line: Column) -> Column:
    return btrim(regexp_extract(line, r"(?s)=(.*)", 1), lit(" \t\r"))


def infobox_field(page: Column, name: str) -> Column:
    """Return the value of the first field matching `name` case-insensitively, or an empty string if there is none."""
    return field_value(regexp_extract(page, _field_line_pattern(rf"\Q{name}\E"), 1))


def clean_markup(value: Column) -> Column:
    """Strip wiki markup and normalize whitespace, leaving the display text."""
    for pattern, replacement in _CLEANUPS:
        value = regexp_replace(value, pattern, replacement)
    return trim(value)


def date_text(raw_value: Column, clean_value: Column) -> Column:
    """Normalize a date to a year-month-day string.

    Uses the first date template, falling back to the formats `March 9, 2012`, `9 March 2012` and `2012-03-09`.
    """
    template_date = regexp_replace(
        regexp_extract(raw_value, _DATE_TEMPLATE, 1), r" *\| *", "-"
    )
    day_first = regexp_replace(clean_value, _MONTH_DAY_YEAR, "$2 $1 $3")
    day, month, year = (
        regexp_extract(day_first, _DAY_MONTH_YEAR, group) for group in (1, 2, 3)
    )
    month_number = find_in_set(lower(month), lit(",".join(MONTHS))).cast("string")
    return (
        when(template_date != "", template_date)
        .when(clean_value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), clean_value)
        .otherwise(concat_ws("-", year, month_number, day))
    )
