"""Corpus table readers, and the text and id handling shared by all operators."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    md5,
    struct,
    to_json,
    translate,
)

from cutline.execution import ensure_parallelism
from cutline.llm.staging import prepare_join_side, checkpoint
from cutline.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read(spark, data_dir, "documents"), "doc_id")


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and return one row per id.

    Among rows with the same id, the one whose content sorts last is kept, regardless of input order. The duplicate
    check reads only the id column, so full rows are not shuffled when ids are already unique.
    """
    df = df.filter(col(id_column).isNotNull())
    if not df.groupBy(id_column).count().filter("count > 1").count():
        return df
    sort_key = struct(text_or_empty(content_column), md5(to_json(struct("*"))))
    return checkpoint(
        df.groupBy(id_column)
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select a unique, non-null `doc_id` and its `text`, replacing null text with an empty string."""
    return deduplicate_by_id(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per document id with all columns, excluding documents whose `kept` flag is false.

    `keep_flags` must have exactly one row per document id.
    """
    if docs.count() != keep_flags.count():
        docs = deduplicate_by_id(docs)
    dropped_ids = prepare_join_side(
        keep_flags.filter(~col("kept")).select(col("doc_id").alias("dropped_id"))
    )
    return docs.join(
        dropped_ids, docs["doc_id"] == dropped_ids["dropped_id"], "left_anti"
    )
