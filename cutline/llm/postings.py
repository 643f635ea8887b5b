"""Build and query a positional inverted index of a corpus using only Spark built-in functions."""

import string
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    split,
    translate,
    when,
)

from cutline.execution import create_small_df
from cutline.functions.randomness import random_stream, uniform
from cutline.llm.corpus import texts_by_id
from cutline.llm.staging import is_broadcastable, skew_join, setting, checkpoint_narrow

SAMPLE_DOCUMENTS = 2000
# The table of common terms is broadcast, so both their number and their length are bounded.
COMMON_TERMS, _LONGEST_COMMON_TERM = 4**7 - 1, 64

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
# Words are never empty, so the empty string is a safe end-of-document sentinel.
_END_MARKER = ""
_RARE_SHARDS, _END_SHARD = 8, -1
_COMMON_TERMS_SCHEMA = "rank int, term string"
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MATCH_COLUMNS = ["query_id", "doc_id", "start"]


def words(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _find_common_terms(texts: DataFrame, sample_documents: int) -> DataFrame:
    """Return the most frequent terms in a sample of the texts, each with its 1-based `rank`."""
    fraction = sample_documents / max(texts.count(), 1)
    sample = texts.filter(
        uniform(random_stream(0, "index layout", "doc_id")) < fraction
    )
    terms = sample.select(explode(words(col("text"))).alias("term"))
    counts = (
        terms.filter(length("term") <= _LONGEST_COMMON_TERM)
        .groupBy("term")
        .count()
        .filter("count > 1")
    )
    top_terms = counts.orderBy(desc("count"), "term").limit(COMMON_TERMS).collect()
    return create_small_df(
        texts.sparkSession,
        enumerate((row["term"] for row in top_terms), 1),
        _COMMON_TERMS_SCHEMA,
    )


def _with_shards(rows: DataFrame, common: DataFrame) -> DataFrame:
    """Add each term's `rank` (null for rare terms) and `shard`. Ranks 1-3, 4-15, 16-63 and so on each form a shard."""
    tier = shiftright(length(F.bin("rank")) - 1, 1)
    shard_lookup = common.withColumn("shard", _RARE_SHARDS + tier)
    hash_shard = when(col("term") == _END_MARKER, _END_SHARD).otherwise(
        pmod(F.hash("term"), lit(_RARE_SHARDS))
    )
    return rows.join(broadcast(shard_lookup), "term", "left").withColumn(
        "shard", coalesce("shard", hash_shard)
    )


def _lookup_postings(
    postings: DataFrame, terms: DataFrame, candidate_docs: DataFrame | None = None
) -> DataFrame:
    """Return the postings for `terms`, optionally restricted to `candidate_docs`.

    Joining on ids is cheaper than joining on terms, so the id filter runs first unless it is too large to broadcast.
    """

    def filter_by_terms(df: DataFrame) -> DataFrame:
        return skew_join(
            df, terms.select("term").distinct(), "term", "doc_id", "left_semi"
        )

    if candidate_docs is None:
        return filter_by_terms(postings)
    doc_ids = checkpoint_narrow(candidate_docs.select("doc_id").distinct())
    if is_broadcastable(doc_ids):
        return filter_by_terms(postings.join(broadcast(doc_ids), "doc_id", "semi"))
    return filter_by_terms(postings).join(doc_ids, "doc_id", "semi")


class PositionalIndex:
    """A persisted index of postings, each with a `term`, `doc_id` and 0-based word `position`.

    Common terms, whose posting lists make up most of the index, are partitioned into frequency tiers. Other terms are
    hash-partitioned, and end-of-document markers have a dedicated shard. A query reads only the shards that contain
    its terms, so it can start from rare terms without scanning the long posting lists.

    Each task streams its documents into one file per shard. Postings are therefore neither shuffled nor sorted, and
    the posting list of a frequent term is spread over many files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.schema(
            "term string, doc_id long, position int, shard int"
        ).parquet(f"{path}/lists")
        self.common = spark.read.schema(_COMMON_TERMS_SCHEMA).parquet(f"{path}/common")

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, sample_documents: int = SAMPLE_DOCUMENTS
    ) -> Self:
        """Index every word of every text and write the index to a new directory.

        Frequency tiers are estimated from about `sample_documents` texts. They affect where a posting list is stored
        and when it is read, but never the query results. Passing 0 disables tiering, which speeds up the build but
        slows down every query.

        Null texts have no words, and ids are handled as in `corpus.deduplicate_by_id`. Empty input gives an empty index.
        """
        spark = docs.sparkSession
        texts = texts_by_id(docs)
        common = (
            _find_common_terms(texts, sample_documents)
            if sample_documents
            else create_small_df(spark, [], _COMMON_TERMS_SCHEMA)
        )
        common.write.parquet(f"{path}/common")
        terms = concat(words(col("text")), array(lit(_END_MARKER)))
        postings = _with_shards(
            texts.select("doc_id", posexplode(terms).alias("position", "term")), common
        )
        # Spark falls back to sorting once a task has this many files open, so set the limit above the shard count.
        with setting(
            spark, _MAX_WRITERS_CONF, str(_RARE_SHARDS + COMMON_TERMS.bit_length() + 2)
        ):
            postings.drop("rank").write.partitionBy("shard").parquet(f"{path}/lists")
        return cls(spark, path)

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for every document, including those with no words."""
        end_markers = self.postings.filter(col("shard") == _END_SHARD)
        return end_markers.select(
            "doc_id", col("position").cast("long").alias("n_words")
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Return `query_id`, `doc_id` and `start` for each exact phrase match of `words`, including overlapping ones."""
        return self._intersect(
            queries.select("query_id", posexplode("words").alias("offset", "term")), 0
        )

    def proximity_matches(self, queries: DataFrame, span: int) -> DataFrame:
        """Return `query_id`, `doc_id` and `start` for each window of `span` words containing all the query's `words`."""
        if span < 1:
            raise ValueError("span must be positive")
        terms = queries.select(
            "query_id", lit(0).alias("offset"), explode("words").alias("term")
        )
        return self._intersect(terms, span - 1)

    def _shards_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings, pruned to the shards that contain any of the terms."""
        shards = (
            terms.filter(col("term") != _END_MARKER)
            .agg(collect_set("shard"))
            .first()[0]
        )
        return self.postings.filter(col("shard").isin(shards)).drop("shard")

    def _intersect(self, terms: DataFrame, slop: int) -> DataFrame:
        """Return the start positions where every query term occurs at its offset, or up to `slop` words later.

        The posting list of a query's rarest term generates the candidates, and the second rarest filters out most of
        them. The long lists of common terms are then read only for the remaining documents. With tiering enabled,
        the other lists are short, so they are read once and reused in every step.
        """

        def apply_slop(df: DataFrame) -> DataFrame:
            window_starts = sequence(
                greatest(col("position") - slop, lit(0)), "position"
            )
            return (
                df.withColumn("position", explode(window_starts)).distinct()
                if slop
                else df
            )

        sharded_terms = checkpoint_narrow(_with_shards(terms.distinct(), self.common))
        is_rare = col("rank").isNull()
        rare_postings = _lookup_postings(
            self._shards_of(sharded_terms.filter(is_rare)),
            sharded_terms.filter(is_rare),
        )
        if has_tiers := not self.common.isEmpty():
            rare_postings = checkpoint_narrow(rare_postings)

        def read_postings(step: DataFrame) -> DataFrame:
            return (
                rare_postings.unionByName(self._shards_of(step.filter(~is_rare)))
                if has_tiers
                else self._shards_of(step)
            )

        by_rarity = desc_nulls_first("rank"), asc_nulls_first("count"), "term", "offset"
        rarity = row_number().over(Window.partitionBy("query_id").orderBy(*by_rarity))
        term_counts = skew_join(
            sharded_terms,
            rare_postings.groupBy("term").count(),
            "term",
            "query_id",
            "left",
        )
        ranked_terms = checkpoint_narrow(
            term_counts.withColumn("rarity", rarity).drop("count")
        )

        rarest_terms = ranked_terms.filter("rarity = 1")
        candidates = apply_slop(
            skew_join(read_postings(rarest_terms), rarest_terms, "term", "doc_id")
        )
        start = (col("position") - col("offset")).alias("start")
        matches = checkpoint_narrow(
            candidates.select("query_id", "doc_id", start).filter(col("start") >= 0)
        )
        for step in (
            ranked_terms.filter("rarity = 2"),
            ranked_terms.filter("rarity > 2"),
        ):
            postings = apply_slop(
                _lookup_postings(read_postings(step), step, matches)
            ).withColumn("is_there", lit(True))
            probes = skew_join(matches, step, "query_id", "doc_id", "left")
            matches = checkpoint_narrow(
                probes.withColumn("position", col("start") + col("offset"))
                .join(postings, ["doc_id", "position", "term"], "left")
                .groupBy(*_MATCH_COLUMNS)
                .agg((count("is_there") == count("term")).alias("is_whole"))
                .filter("is_whole")
                .select(*_MATCH_COLUMNS)
            )
        return matches
