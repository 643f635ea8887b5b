import random
import re

import pytest

from cutline.execution import create_small_df
from cutline.llm import postings, queries, sql
from cutline.llm.decontamination import find_overlap
from cutline.llm.postings import PositionalIndex
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    run_duckdb_query,
    documents,
    random_text,
    sha256,
    read_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        for start in range(max(len(item_words := words(text)) - 9, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in texts_by_id(rows).items():
        doc_words = words(text)
        hits = set()
        item_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(doc_words) - size + 1):
                if matched_ids := ngram_index.get(
                    tuple(doc_words[start : start + size])
                ):
                    hits.update(range(start, start + size))
                    item_ids |= matched_ids - {None}
        yield {
            "doc_id": doc_id,
            "n_words": len(doc_words),
            "n_hit": len(hits),
            "item_ids": sorted(map(str, item_ids)),
        }


@pytest.mark.parametrize("is_kept", [False, True])
def test_overlap_matches_brute_force(spark, without_broadcasts, tmp_path, is_kept):
    passage = random_text(1, 30)
    items = [
        (9, passage),
        (10, passage),
        (10, passage),
        (2, "Ha ha HA"),
        (3, "École"),
        (4, "?!"),
        (5, None),
    ]
    items += [(None, "last word"), (6, "a phrase that occurs nowhere"), (7, "draft")]
    texts = [
        f"{random_text(2, 20)} {passage.replace(' ', ',\x00 ')} {random_text(3, 5)}",
        " ".join(passage.split()[5:14]),
        " ".join(passage.split()[5:15]),
        " ".join(reversed(passage.split())),
        "ha ha ha ha_ha, oh ha ha",
        "école École ÉCOLE",
        f"{random_text(4, 60_000)} {passage}",
        *("", None, "..."),
    ]
    rows = [*enumerate(texts), *INVALID_ID_ROWS]
    benchmark_df = with_conflicting_columns(create_small_df(spark, items, ITEM_SCHEMA))
    result_df = find_overlap(
        documents(spark, rows),
        benchmark_df,
        index_dir=str(tmp_path) if is_kept else None,
    )
    assert_same_rows(result_df, list(brute_force(rows, items)))


@pytest.mark.parametrize(
    ("sample", "common_terms"),
    [(0, 9), (5, 2), (99, 9)],
    ids=["rare", "mixed", "common"],
)
def test_persisted_index_supports_phrase_and_proximity_queries(
    spark, tmp_path, monkeypatch, sample, common_terms
):
    monkeypatch.setattr(postings, "COMMON_TERMS", common_terms)
    rng = random.Random(0)
    docs = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(0, 40)) for _ in range(30)
    ]
    query_terms = [
        *(rng.choices("abcde", k=size) for size in (1, 2, 2, 3, 3, 4)),
        ["a", "unseen"],
        [],
        None,
    ]
    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, docs))),
        str(tmp_path / "index"),
        sample,
    )
    index = PositionalIndex(spark, str(tmp_path / "index"))
    df = create_small_df(
        spark, enumerate(query_terms), "query_id long, words array<string>"
    )

    def find_hits(predicate):
        pairs = (
            (q, d, query, doc)
            for q, query in enumerate(query_terms)
            if query
            for d, doc in enumerate(docs)
        )
        return [
            (q, d, pos)
            for q, d, query, doc in pairs
            for pos in range(len(doc))
            if predicate(query, doc[pos:])
        ]

    assert sorted(index.phrase_matches(df).collect()) == find_hits(
        lambda query, tail: tail[: len(query)] == query
    )
    assert sorted(index.proximity_matches(df, 5).collect()) == find_hits(
        lambda query, tail: {*query} <= {*tail[:5]}
    )


def test_search_prunes_shards_without_query_terms(spark, tmp_path):
    index_dir = tmp_path / "index"
    index = PositionalIndex.build(
        documents(spark, [(1, f"rare phrase {random_text(5, 200)}")]), str(index_dir)
    )
    query_shards = {
        f"shard={row.shard}"
        for row in index.postings.filter("term IN ('rare', 'phrase')").collect()
    }
    pruned_files = [
        file
        for file in index_dir.glob("lists/*/*.parquet")
        if file.parent.name not in query_shards
    ]
    assert len({file.parent for file in pruned_files}) > 1
    for file in pruned_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"unreadable")
    queries_df = create_small_df(
        spark, [(7, ["rare", "phrase"])], "query_id long, words array<string>"
    )
    assert index.phrase_matches(queries_df).collect() == [(7, 1, 0)]


def test_rare_and_common_terms_use_separate_shards(spark, tmp_path):
    rows = [
        (doc_id, f"{'the of and ' * 30} {'to in ' * 5} only{doc_id}")
        for doc_id in range(100)
    ]
    index = PositionalIndex.build(documents(spark, rows), str(tmp_path))
    shards = dict(index.postings.select("term", "shard").distinct().collect())
    rare_term_shards = {
        shard for term, shard in shards.items() if term.startswith("only")
    }
    assert shards["the"] == shards["of"] != shards["to"] and len(rare_term_shards) > 1
    assert index.postings.filter(
        index.postings["shard"].isin(rare_term_shards)
    ).count() == len(rows)


def test_overlap_handles_empty_inputs(spark):
    empty_benchmark_df = create_small_df(spark, [], ITEM_SCHEMA)
    assert (
        find_overlap(
            documents(spark, []), create_small_df(spark, [(1, "a b")], ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert find_overlap(
        documents(spark, [(1, "a b")]), empty_benchmark_df
    ).collect() == [(1, 2, 0, [])]


def test_query_matches_sql_and_brute_force(spark, medium_data):
    result = queries.benchmark_overlap(spark, medium_data).toArrow()
    assert_same_rows(result, run_duckdb_query(sql.BENCHMARK_OVERLAP, medium_data))
    docs = read_rows(medium_data, "documents", "doc_id", "text")
    expected = list(
        brute_force(docs, read_rows(medium_data, "benchmark", "item_id", "text"))
    )
    for row in expected:
        item_ids = row.pop("item_ids")
        row |= {
            "n_items": len(item_ids),
            "items_sha256": sha256(",".join(item_ids)),
            "contaminated": row["n_hit"] > 0,
        }
    assert_same_rows(result, expected)
