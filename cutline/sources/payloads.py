"""Parse stored API responses. Malformed payloads produce no rows or a rejected row and never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    from_json,
    get,
    length,
    lit,
    lpad,
    map_values,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from cutline.functions.numeric import null_as_zero
from cutline.functions.text import calendar_date, empty_as_null
from cutline.operators.scenarios import with_columns_evaluated_once

SEARCH_KINDS = ("search_show", "search_name")
# Maps output column names to census response fields.
CENSUS_FIELDS = {"state_name": "NAME", "state_code": "state", "population": "P1_001N"}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REVISION_SCHEMA = "struct<slots: struct<main: struct<`*`: string, content: string>>>"
_PAGE_SCHEMA = (
    f"query struct<pages: map<string, struct<revisions: array<{_REVISION_SCHEMA}>>>>"
)


def _is_json(payload: Column) -> Column:
    """Check that the payload is one complete JSON value. Spark alone would accept a truncated value's valid prefix."""
    wrapped = concat(lit('{"body":'), payload, lit(',"whole":true}'))
    return from_json(wrapped, "whole boolean", _STRICT_JSON_OPTIONS)[
        "whole"
    ].eqNullSafe(True)


def _parse_json(payload: Column, schema: str) -> Column:
    return when(_is_json(payload), from_json(payload, schema, _STRICT_JSON_OPTIONS))


def _filter_successful_responses(responses_df: DataFrame, *kinds: str) -> DataFrame:
    return responses_df.filter(
        col("kind").isin(*kinds)
        & (col("http_status") == 200)
        & col("subject").isNotNull()
    )


def page_text(payload: Column) -> Column:
    """Extract the markup of the first revision from the first page that has revisions."""
    pages = map_values(_parse_json(payload, _PAGE_SCHEMA)["query"]["pages"])
    revisions = get(F.filter(pages, lambda page: size(page["revisions"]) > 0), 0)[
        "revisions"
    ]
    main_slot = get(revisions, 0)["slots"]["main"]
    return coalesce(main_slot["*"], main_slot["content"])


def search_results(responses_df: DataFrame) -> DataFrame:
    """Return one row per successful search with its hit `titles` in order. Missing titles are null."""
    hits = from_json(
        "payload",
        "query struct<search: array<struct<title: string>>>",
        _STRICT_JSON_OPTIONS,
    )["query"]["search"]
    searches_df = _filter_successful_responses(responses_df, *SEARCH_KINDS).filter(
        _is_json(col("payload"))
    )
    titles = transform(hits, lambda hit: empty_as_null(hit["title"]))
    return searches_df.select("response_id", "kind", "subject", titles.alias("titles"))


def view_entries(responses_df: DataFrame) -> DataFrame:
    """Explode successful page-view responses into one row per entry with a valid date. Missing counts default to 0."""
    items = _parse_json(
        col("payload"), "items array<struct<timestamp: string, views: bigint>>"
    )["items"]
    timestamp = col("entry.timestamp")
    date_str = when(
        timestamp.rlike(r"\A[0-9]{8}00\z"),
        concat_ws(
            "-", timestamp.substr(1, 4), timestamp.substr(5, 2), timestamp.substr(7, 2)
        ),
    )
    return (
        _filter_successful_responses(responses_df, "views")
        .select(
            "response_id",
            "subject",
            "fetched_at",
            posexplode(items).alias("entry_no", "entry"),
        )
        .select(
            col("subject").alias("article"),
            calendar_date(date_str).alias("view_date"),
            null_as_zero(col("entry.views")).alias("view_count"),
            "fetched_at",
            "response_id",
            "entry_no",
        )
        .filter(col("view_date").isNotNull())
    )


def census_rows(responses_df: DataFrame) -> DataFrame:
    """Parse each census response (header plus records) into typed rows, or one `rejected` row if any part is invalid."""
    census_df = (
        responses_df.filter(col("kind") == "census")
        .select(
            "response_id",
            when(col("http_status") == 200, col("payload")).alias("payload"),
        )
        .distinct()
    )
    table = col("table")
    header = get(table, 0)
    records = F.slice(table, 2, size(table))

    def get_field(record: Column, column: str) -> Column:
        return get(
            record, array_position(header, CENSUS_FIELDS[column]).cast("int") - 1
        )

    def is_valid_record(record: Column) -> Column:
        has_valid_population = get_field(record, "population").rlike(r"\A[0-9]{1,18}\z")
        return ((size(record) == size(header)) & has_valid_population).eqNullSafe(True)

    def parse_record(record: Column) -> Column:
        state_code = get_field(record, "state_code")
        return struct(
            get_field(record, "state_name").alias("state_name"),
            when(length(state_code) < 2, lpad(state_code, 2, "0"))
            .otherwise(state_code)
            .alias("state_code"),
            get_field(record, "population").cast("bigint").alias("population"),
        )

    has_required_fields = (
        size(array_except(lit(list(CENSUS_FIELDS.values())), header)) == 0
    )
    parsed_rows = when(
        has_required_fields & forall(records, is_valid_record),
        transform(records, parse_record),
    )
    position = col("position")
    return (
        with_columns_evaluated_once(
            census_df, table=_parse_json(col("payload"), "array<array<string>>")
        )
        .select("response_id", posexplode_outer(parsed_rows).alias("position", "row"))
        .select(
            "response_id",
            null_as_zero(position + 1).alias("row_no"),
            when(position.isNull(), "rejected").otherwise("ok").alias("status"),
            "row.*",
        )
    )
