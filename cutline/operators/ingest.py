"""Extract typed score records from source files with varying delimiters, columns and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    size,
    struct,
    transform,
    transform_values,
    when,
)

from cutline.functions.text import PLAIN_DECIMAL, mark, sum_of_marks, parse_whole_number
from cutline.keys import NAME
from cutline.operators.scenarios import with_columns_evaluated_once
from cutline.sources.schemas import SCORE_COLUMN_PATTERN, SCORE_COLUMNS

# Maps broadcasters' source headers to canonical column names.
HEADER_RENAMES = {
    "ballroom_partner": "pro_name",
    "celebrity_homecountry/region": "celebrity_homecountry_region",
}
ATTRIBUTE_TYPES = {
    "season": "bigint",
    NAME: "string",
    "pro_name": "string",
    "celebrity_industry": "string",
    "celebrity_homestate": "string",
    "celebrity_homecountry_region": "string",
    "celebrity_age_during_season": "int",
    "results": "string",
    "placement": "int",
}
RECORD_KEY = ["file_id", "record_no"]


def _canonical_column_name(header: Column) -> Column:
    return coalesce(
        *(when(header == source, target) for source, target in HEADER_RENAMES.items()),
        header,
    )


def extract_score_records(parsed_files: DataFrame) -> DataFrame:
    """Explode readable files into one row per record, with `marks` mapping score column names to raw values.

    Column positions are resolved by name once per file. For duplicate column names, the first occurrence is used.
    """

    def column_index(name: Column) -> Column:
        return array_position("names", name).cast("int") - 1

    score_names = array_distinct(
        F.filter("names", lambda name: name.rlike(rf"\A{SCORE_COLUMN_PATTERN}\z"))
    )
    files = with_columns_evaluated_once(
        parsed_files.withColumn("names", transform("header", _canonical_column_name)),
        attribute_at=transform(lit(list(ATTRIBUTE_TYPES)), column_index),
        score_at=transform(
            score_names,
            lambda name: struct(name.alias("name"), column_index(name).alias("at")),
        ),
    )

    def extract_fields(record: Column, index: Column) -> Column:
        cells = transform(
            "score_at",
            lambda score: struct(score["name"], get(record, score["at"]).alias("cell")),
        )
        return struct(
            (index + 1).alias("record_no"),
            transform("attribute_at", lambda position: get(record, position)).alias(
                "attributes"
            ),
            map_from_entries(
                F.filter(cells, lambda entry: entry["cell"].rlike(PLAIN_DECIMAL))
            ).alias("marks"),
        )

    def parse_attribute(index: int, data_type: str) -> Column:
        cell = col("attributes")[index]
        return cell if data_type == "string" else parse_whole_number(cell, data_type)

    records = files.select(
        "file_id", inline(transform("records", extract_fields))
    ).withColumns(
        {
            name: parse_attribute(index, data_type)
            for index, (name, data_type) in enumerate(ATTRIBUTE_TYPES.items())
        }
    )
    return records.select(
        *RECORD_KEY,
        when(col("season").isNull() | col(NAME).isNull(), "rejected")
        .otherwise("ok")
        .alias("status"),
        *ATTRIBUTE_TYPES,
        size("marks").alias("n_scores"),
        sum_of_marks(map_values("marks")).alias("score_sum"),
        "marks",
    )


def to_wide_scores(records: DataFrame) -> DataFrame:
    """Convert accepted records to wide format, with one numeric column per week and judge.

    Scores outside `SCORE_COLUMNS` are kept in the `other_scores` map.
    """
    scores = transform_values("marks", lambda _, cell: mark(cell))
    other_scores = map_filter("scores", lambda name, _: ~name.isin(SCORE_COLUMNS))
    return (
        records.filter(col("status") == "ok")
        .withColumn("scores", scores)
        .withColumn("other_scores", other_scores)
        .selectExpr(
            *RECORD_KEY,
            *ATTRIBUTE_TYPES,
            *(f"scores['{name}'] as {name}" for name in SCORE_COLUMNS),
            "other_scores",
        )
    )
