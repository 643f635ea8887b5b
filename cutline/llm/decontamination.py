"""Detect benchmark contamination in training documents using phrase queries against a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
)

from cutline.llm.corpus import filter_kept_documents, text_or_empty
from cutline.llm.postings import SAMPLE_DOCUMENTS, PositionalIndex, words
from cutline.llm.staging import skew_join, folder_or_scratch, checkpoint_narrow

WINDOW_WORDS = 10


def _build_window_queries(benchmark: DataFrame, size: int) -> DataFrame:
    """Build one phrase query per distinct word window (n-gram), with the ids of the items that contain it."""
    items = benchmark.select("item_id", words(text_or_empty()).alias("words")).filter(
        F.size("words") > 0
    )
    window_start = explode(
        sequence(lit(1), greatest(F.size("words") - size + 1, lit(1)))
    ).alias("first")
    return checkpoint_narrow(
        items.select("*", window_start)
        .groupBy(F.slice("words", "first", size).alias("words"))
        .agg(collect_set(col("item_id").cast("string")).alias("item_ids"))
        .withColumn("query_id", monotonically_increasing_id())
    )


def find_overlap_in_index(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Compute `find_overlap` from an existing index, for example to check a new benchmark."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    queries = _build_window_queries(benchmark, window_words)
    query_items = queries.select(
        "query_id",
        F.size("words").alias("size"),
        explode_outer("item_ids").alias("item_id"),
    )
    matches = skew_join(
        index.phrase_matches(queries), query_items, "query_id", "doc_id"
    )

    end = col("start") + col("size")
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    hits = (
        matches.withColumn("newly_hit", n_newly_covered)
        .groupBy("doc_id")
        .agg(
            F.sum("newly_hit").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    filled_columns = {
        "n_hit": coalesce("n_hit", lit(0)),
        "item_ids": coalesce("item_ids", array()),
    }
    return index.lengths().join(hits, "doc_id", "left").withColumns(filled_columns)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_dir: str | None = None,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    The result has `n_words`, `n_hit` (the number of words covered by any benchmark window) and the matching
    `item_ids` as sorted strings.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Null and empty texts
    in either input have no words. An item with a null id counts towards `n_hit` but is not listed, and a duplicate
    item is listed once. Documents are deduplicated as in `corpus.deduplicate_by_id`. The index is retained, as
    `postings`, only if `index_dir` is set. An empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    with folder_or_scratch(docs.sparkSession, index_dir) as base_dir:
        # Index tiers cost more to build than they save in a single search, so skip them for a temporary index.
        index = PositionalIndex.build(
            docs, f"{base_dir}/postings", SAMPLE_DOCUMENTS if index_dir else 0
        )
        return checkpoint_narrow(find_overlap_in_index(index, benchmark, window_words))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    return filter_kept_documents(
        docs,
        find_overlap(docs, benchmark, window_words).withColumn(
            "kept", col("n_hit") == 0
        ),
    )
