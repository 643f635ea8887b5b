"""Data selection with importance resampling, or DSIR (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted, one on the target documents and one on the full raw corpus. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top k gives a weighted sample without replacement.

The method assumes fixed-length examples. This module scores whole documents, so it normalizes the log ratio to that
fixed length to avoid length bias.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log

from cutline.functions.randomness import random_stream, uniform
from cutline.llm.batches import binary_values, split_by_bytes, extend_hash, token_hashes
from cutline.llm.corpus import filter_kept_documents, texts_by_id
from cutline.llm.staging import prepare_join_side, sample_at_most, checkpoint
from cutline.operators.quantiles import exact_quantiles

N_BUCKETS = 10_000
MAX_TARGETS = 200_000
# A document counts as target-like unless its mean log ratio per n-gram is more than this many nats below zero.
TOLERANCE = 0.25
# The n-gram count of a 128-token example, and a pseudocount that prevents extreme weights for very short texts.
_EXAMPLE_FEATURES, _NEUTRAL_FEATURES = 255, 10
# Tokens are runs of alphanumerics or runs of symbols. Case is preserved because all-caps text signals low quality.
_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
# Prior strength in n-grams per bucket. Keeps the target model close to the raw model when there are few targets.
_PRIOR_PER_BUCKET = 5
_BATCH_BYTES = 2**20


def _buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every unigram and bigram.

    All immediately repeated bigrams map to the same bucket, so repetition counts as a single feature.
    """
    unigrams, row_offsets = token_hashes(binary_values(texts), _BYTE_CLASSES)
    row_ids = np.repeat(np.arange(len(texts)), np.diff(row_offsets))
    bigrams = extend_hash(unigrams[:-1], unigrams[1:])
    bigrams[2:][(bigrams[2:] == bigrams[:-2]) & (row_ids[3:] == row_ids[:-3])] = 0
    is_same_row = row_ids[:-1] == row_ids[1:]
    buckets = (np.concatenate([unigrams, bigrams[is_same_row]]) >> 32) * n_buckets >> 32
    return buckets.view(np.int64), np.concatenate([row_ids, row_ids[1:][is_same_row]])


def _count_features(
    batches: Iterable[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * n_buckets, np.int64)
    for batch in split_by_bytes(batches, "text", _BATCH_BYTES):
        buckets, row_ids = _buckets(batch["text"], n_buckets)
        is_target = batch["is_target"].is_valid().to_numpy(zero_copy_only=False)
        counts += np.bincount(2 * buckets + is_target[row_ids], minlength=len(counts))
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def fit_log_ratios(
    texts: DataFrame, target_ids: DataFrame, n_buckets: int = N_BUCKETS
) -> np.ndarray:
    """Return each bucket's log probability ratio between the target documents and the full corpus."""
    flagged = texts.join(
        prepare_join_side(target_ids.withColumn("is_target", lit(True))),
        "doc_id",
        "left",
    )
    partial_counts = flagged.select("text", "is_target").mapInArrow(
        partial(_count_features, n_buckets=n_buckets), "cell long, n long"
    )
    counts = np.zeros(2 * n_buckets)
    for cell, total in partial_counts.groupBy("cell").sum("n").collect():
        counts[cell] = total
    raw_probs = counts[::2] + counts[1::2] + 1e-9
    raw_probs /= raw_probs.sum()
    target_counts = counts[1::2] + _PRIOR_PER_BUCKET * n_buckets * raw_probs
    return np.log(target_counts / target_counts.sum() / raw_probs)


def _compute_log_weights(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_bytes(batches, "text", _BATCH_BYTES):
        buckets, row_ids = _buckets(batch["text"], len(log_ratios))
        n_features, log_ratio = (
            np.bincount(row_ids, weights, len(batch))
            for weights in (None, log_ratios[buckets])
        )
        log_weight = log_ratio * _EXAMPLE_FEATURES / (n_features + _NEUTRAL_FEATURES)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_features": n_features,
                "log_weight": log_weight,
            }
        )


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add `sample_key` (`log_weight` plus Gumbel noise) and a `kept` flag for the k largest keys.

    The noise is deterministic given the seed and id. The k-th key is found by exact selection, so no task sorts the
    sample. The input is evaluated several times and should be materialized or cheap to recompute.
    """
    noise = -log(-log(uniform(random_stream(seed, "gumbel", "doc_id"))))
    keyed = weighted.withColumn("sample_key", col("log_weight") + noise)
    n_rows = weighted.count()
    if not 0 < k < n_rows:
        return keyed.withColumn("kept", lit(k > 0))
    quantiles = {"cut": (n_rows - k - 0.5) / (n_rows - 1)}
    threshold = exact_quantiles(
        keyed.withColumn("all", lit(0)), ["all"], "sample_key", quantiles
    ).first()["cut"]
    return keyed.withColumn("kept", col("sample_key") > threshold)


def resample(
    docs: DataFrame,
    targets: DataFrame,
    k: int | None = None,
    seed: int = 0,
    n_buckets: int = N_BUCKETS,
    max_targets: int = MAX_TARGETS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each document's `n_features`, `log_weight`, `sample_key` and `kept` (true for the k sampled documents).

    `targets` lists the `doc_id` of the target documents; null, duplicate and unknown ids are ignored. The target model
    is fitted on a sample of at most `max_targets` of them, and the raw model on all documents. By default, k is the
    number of documents that are target-like within `tolerance`, so a clean corpus is retained in full. Null and empty
    texts have weight 1, as do all documents if there are no targets, and the noise breaks ties. Ids are handled as in
    `corpus.deduplicate_by_id`. Empty input returns no rows.
    """
    texts = texts_by_id(docs)
    target_ids = (
        targets.select(col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    )
    log_ratios = fit_log_ratios(
        texts, sample_at_most(target_ids, "doc_id", max_targets, seed), n_buckets
    )
    compute_weights = partial(_compute_log_weights, log_ratios=log_ratios)
    weighted = checkpoint(
        texts.mapInArrow(
            compute_weights, "doc_id long, n_features long, log_weight double"
        )
    )
    if k is None:
        k = weighted.filter(col("log_weight") >= -tolerance * _EXAMPLE_FEATURES).count()
    return gumbel_top_k(weighted, k, seed)


def get_high_quality_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents whose `quality` label is 1."""
    return labels.filter(col("quality").cast("int") == 1).select("doc_id")


def drop_low_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Filter documents by importance resampling with the high-quality ones as targets, preserving all columns.

    Null, empty and blank texts are also dropped: their weight is neutral, but they have no content to train on.
    """
    scored = resample(docs, get_high_quality_ids(labels), seed=seed)
    return filter_kept_documents(
        docs, scored.withColumn("kept", col("kept") & (col("n_features") > 0))
    )
