"""From raw documents to packed training sequences: filter, deduplicate twice, decontaminate and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage writes a Parquet table that the next stage reads. The first four stages preserve their input columns,
regardless of name. Rows with a null `doc_id` are dropped, and rows with the same `doc_id` are treated as one document.
Null text is treated as empty, and the first stage drops both. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cutline.execution import ensure_parallelism
from cutline.llm.corpus import read
from cutline.llm.decontamination import drop_contaminated
from cutline.llm.exact_duplicates import drop_exact_duplicates
from cutline.llm.importance import drop_low_quality
from cutline.llm.near_duplicates import drop_near_duplicates
from cutline.llm.queries import pack_with_checksums
from cutline.session import build_session
from cutline.sources.results import ResultFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution."""
    return drop_low_quality(docs, read(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 4096-token sequences."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to `output_dir` (default: the session's shared directory)."""
    results = ResultFolder(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = results.write(
            name, stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
