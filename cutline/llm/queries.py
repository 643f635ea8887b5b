"""Run each operator on its full table with production settings, replacing large outputs with digests."""

import hashlib
import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
)

from cutline.execution import ensure_parallelism
from cutline.llm import (
    conversations,
    credentials,
    importance,
    manifest,
    packing,
    personal_data,
    spans,
    warc,
)
from cutline.llm.capture_index import build_capture_index
from cutline.llm.corpus import read, read_documents
from cutline.llm.decontamination import find_overlap
from cutline.llm.exact_duplicates import find_exact_duplicates
from cutline.llm.interval_trees import combine_digests
from cutline.llm.main_text import extract_main_text
from cutline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cutline.llm.repeats import remove_repeats
from cutline.llm.staging import folder_or_scratch
from cutline.llm.tokens import tokenize
from cutline.llm.urls import UrlRule, classify_urls

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def _span_report(docs: DataFrame, column: str, base_kinds: Sequence[str]) -> DataFrame:
    spans_col = col(column)
    return docs.select(
        "doc_id",
        *(
            size(spans.filter_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(
            spans.format_spans(spans.filter_by_kind(spans_col, base_kinds)), 256
        ).alias("base_sha256"),
        spans.format_spans(spans_col).alias("spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's generic secrets, plus the spans of all its secrets."""
    scanned = credentials.find_secrets(read_documents(spark, data_dir))
    return _span_report(
        scanned, "secrets", [rule.kind for rule in credentials.GENERIC_RULES]
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's email, IP, card and phone matches, plus all its PII spans."""
    scanned = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _span_report(
        scanned,
        "personal_data",
        [recognizer.kind for recognizer in personal_data.CORE_RECOGNIZERS],
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram. The index is saved to `output_dir`."""
    overlap = find_overlap(
        read_documents(spark, data_dir),
        read(spark, data_dir, "benchmark"),
        index_dir=output_dir,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting documents labelled high quality."""
    return importance.resample(
        read_documents(spark, data_dir),
        importance.get_high_quality_ids(read(spark, data_dir, "labels")),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to trees trained on weak labels."""
    classified = classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def exact_duplicate_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep. The index is saved to `output_dir`."""
    return find_exact_duplicates(read(spark, data_dir, "documents"), output_dir)


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the packed position of each document chunk and the CRC-32 of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenized = tokenize(
        docs, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        packing.split_into_pieces(tokenized).select(
            "doc_id", "start", "length", checksum, "doc_tokens"
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into 4096-token sequences and return the position of each chunk."""
    return pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir)


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and build a merged index. The files are saved to `output_dir`."""

    def extract_page_id(record_id_col: str) -> Column:
        return regexp_extract(record_id_col, "-?[0-9]+", 0).cast("long")

    with folder_or_scratch(spark, output_dir) as archive_dir:
        archives = warc.write_archives(
            ensure_parallelism(read(spark, data_dir, "pages"), "page_id"), archive_dir
        )
        index = build_capture_index(warc.read_captures(archives, with_payload=False))
    return index.select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "url_key",
        "position",
        "capture_no",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and return, per document, the amount removed and a digest of the rest."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, along with its length, stripping menus, ads and other boilerplate."""
    extracted = extract_main_text(
        ensure_parallelism(read(spark, data_dir, "pages"), "page_id")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def manifest_report(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each document's manifest entry, a digest of its proof, and whether its row in `replica` is verified."""
    verification = manifest.verify_manifest(manifest.Manifest(docs).entries(), replica)
    proof_digest = combine_digests(manifest.sibling_digests(col("proof"))).alias(
        "proof_sha256"
    )
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def repair_report(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Return a repair summary for every expected `conv_id`. Conversations with no turns count as empty and valid."""
    summary = conversations.summarize_repairs(conversations.repair_conversations(turns))
    defaults = {
        **dict.fromkeys(conversations.COUNT_COLUMNS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        expected.select("conv_id")
        .dropna()
        .distinct()
        .join(summary, "conv_id", "left")
        .fillna(defaults)
    )
