from collections import Counter

import pyarrow.parquet as pq

from cutline.llm import exact_duplicates, queries, sql
from cutline.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    run_duckdb_query,
    documents,
    random_text,
    sha256,
    read_rows,
)
from tests.support import assert_same_rows, group_by_key

LONG_TEXT = random_text(0, 100_000)
TEXTS = [
    *(random_text(n % 150, 5) for n in range(200)),
    *["hot"] * 150,
    "Hot",
    "hot ",
    None,
    "",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
]
ROWS = [*enumerate(TEXTS), *INVALID_ID_ROWS]


def brute_force(rows):
    texts = texts_by_id(rows)
    sizes = Counter(texts.values())
    last_id = {text: doc_id for doc_id, text in texts.items()}
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return [
        dict(
            zip(
                columns,
                (i, last_id[text], sizes[text], i == last_id[text], sha256(text)),
            )
        )
        for i, text in texts.items()
    ]


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(
    spark, tmp_path, without_broadcasts
):
    assert_same_rows(
        find_exact_duplicates(
            documents(spark, ROWS), tmp_path, bucket_bytes=500, key_bits=3
        ),
        brute_force(ROWS),
    )
    chains = group_by_key(pq.read_table(tmp_path / "buckets"), "key")
    assert len(chains) == 8
    assert all(
        sorted(entry["link"] for entry in chain) == list(range(1, len(chain) + 1))
        for chain in chains.values()
    )


def test_hash_directory_doubles_until_buckets_fit_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "_BITS_PER_PASS", 1)
    rows = ROWS[:350]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), tmp_path, bucket_bytes=800),
        brute_force(rows),
    )
    slots = sorted(
        pq.read_table(tmp_path / "directory").to_pylist(), key=lambda row: row["slot"]
    )
    depths = {row["local_depth"] for row in slots}
    assert len(depths) > 1 and [row["slot"] for row in slots] == list(
        range(2 ** max(depths))
    )
    assert all(
        len(group) == 2 ** (max(depths) - group[0]["local_depth"])
        for group in group_by_key(slots, "bucket").values()
    )
    for bucket, entries in group_by_key(
        pq.read_table(tmp_path / "buckets"), "bucket"
    ).items():
        assert all(
            slots[entry["key"] >> 62 - max(depths)]["bucket"] == bucket
            for entry in entries
        )
        assert (
            sum(64 + len((entry["witness"] or "").encode()) for entry in entries) <= 800
        )


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    docs_df = documents(spark, [])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.count() == 0 and deduplicated_df.columns == docs_df.columns


def test_query_matches_sql_and_brute_force(spark, medium_data):
    result = queries.exact_duplicate_groups(spark, medium_data).toArrow()
    assert_same_rows(result, run_duckdb_query(sql.EXACT_DUPLICATE_GROUPS, medium_data))
    assert_same_rows(
        result, brute_force(read_rows(medium_data, "documents", "doc_id", "text"))
    )
