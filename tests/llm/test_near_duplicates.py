import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from cutline.execution import create_small_df
from cutline.llm import near_duplicates, queries, shingles
from cutline.llm.components import (
    LINK_SCHEMA,
    connected_components,
    find_component_roots,
)
from cutline.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    documents,
    random_text,
    read_rows,
)
from tests.support import assert_same_rows


def shingle_set(text, size):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows, size):
    sets = {
        doc_id: shingle_set(text, size) for doc_id, text in texts_by_id(rows).items()
    }
    clusters = {doc_id: {doc_id} for doc_id in sets}
    for (a, left), (b, right) in combinations(sets.items(), 2):
        if (
            left
            and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
            and clusters[a] is not clusters[b]
        ):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    roots = {doc_id: min(members) for doc_id, members in clusters.items()}
    return [
        {
            "doc_id": i,
            "n_shingles": len(sets[i]),
            "component_id": roots[i],
            "kept": i == roots[i],
        }
        for i in sets
    ]


def apply_random_edits(text, n_edits, seed):
    words = text.split()
    for pos in random.Random(seed).sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_edge_case_documents_match_brute_force(spark, without_broadcasts):
    long_text = random_text(0, 40_000)
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        long_text,
        apply_random_edits(long_text, 300, 1),
        apply_random_edits(long_text, 3000, 2),
        None,
        "",
        " \t\n",
        " ",
    ]
    texts += ["One two", "one\x0bTWO", "É", "é"]
    # A pair exactly at the Jaccard threshold, a pair just below it, and a transitive chain with disjoint endpoints.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts += [" ".join(unique_words[start : start + 60]) for start in range(0, 140, 5)]
    rows = [*enumerate(texts), *INVALID_ID_ROWS]
    assert_same_rows(find_near_duplicates(documents(spark, rows)), brute_force(rows, 5))


def test_splitting_oversized_nodes_preserves_components(spark):
    base_text = random_text(1, 100)
    passage = random_text(2, 70)
    texts = [base_text] * 50 + [
        apply_random_edits(base_text, 1 + seed % 9, seed) for seed in range(250)
    ]
    texts += [
        f"{passage} {random_text(seed // 2, 15)} {seed}" for seed in range(100, 200)
    ]
    random.Random(0).shuffle(texts)
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=2, leaf_size=16),
    )
    assert_same_rows(result_df, brute_force(enumerate(texts), 2))


def test_pairs_at_threshold_meet_target_recall(spark):
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(size))
        for pair in range(2000)
        for size in (44, 54)
    ]
    assert (
        find_near_duplicates(documents(spark, enumerate(texts)))
        .filter("NOT kept")
        .count()
        >= 0.999 * 2000
    )


def brute_force_vectorized(texts, size):
    """Compute connected components with one incidence matrix product, for groups too large for `brute_force`."""
    sets = [shingle_set(text, size) for text in texts]
    repeated = [
        shingle
        for shingle, count in Counter(
            shingle for doc in sets for shingle in doc
        ).items()
        if count > 1
    ]
    incidence = np.array(
        [[shingle in doc for shingle in repeated] for doc in sets], np.float32
    )
    sizes = np.array([len(doc) for doc in sets])
    return find_component_roots(
        len(sets),
        *np.nonzero(9 * (incidence @ incidence.T) >= 4 * (sizes[:, None] + sizes)),
    )


def compute_component_ids(spark, texts, similarity):
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), similarity)
    return result_df.orderBy("doc_id").toArrow()["component_id"].to_numpy()


@pytest.mark.parametrize(("size", "n_edits"), [(5, 3), (2, 6)])
def test_tile_rows_scale_linearly_with_component_size(
    spark, monkeypatch, size, n_edits
):
    def spy_deal(tiles, rows):
        tile_row_counts.append(tiles.distinct().selectExpr("explode(ids)").count())
        return original_deal(tiles, rows)

    original_deal = near_duplicates._deal
    base_text = random_text(3, 200)
    monkeypatch.setattr(near_duplicates, "_deal", spy_deal)
    for n_docs in (1000, 4000):
        texts, tile_row_counts = [
            apply_random_edits(base_text, n_edits, seed) for seed in range(n_docs)
        ], []
        assert (
            compute_component_ids(spark, texts, SimilarityConfig(size))
            == brute_force_vectorized(texts, size)
        ).all()
        # Each document appears in two probes, at most two signature tiles and at most two text tiles.
        assert sum(tile_row_counts) <= 6 * n_docs


def test_finds_pairs_at_threshold_in_oversized_nodes(spark, monkeypatch):
    def spy_descend(members, branches, levels):
        descend_calls.append(branches)
        return original_descend(members, branches, levels)

    original_descend = near_duplicates._descend
    descend_calls = []
    prefix = [f"common{word}" for word in range(33)]
    monkeypatch.setattr(near_duplicates, "_descend", spy_descend)
    suffixes = (
        [f"p{pair}w{word}" for word in range(size - 33)]
        for pair in range(1500)
        for size in (44, 54)
    )
    component_ids = compute_component_ids(
        spark,
        [" ".join(prefix + words) for words in suffixes],
        SimilarityConfig(leaf_size=16),
    )
    assert (
        len(descend_calls) > 2 and (component_ids[::2] == np.arange(0, 3000, 2)).all()
    )
    assert (component_ids[1::2] == component_ids[::2]).sum() >= 0.999 * 1500


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force(read_rows(medium_data, "documents", "doc_id", "text"), 2)
    assert_same_rows(queries.near_duplicate_classes(spark, medium_data), expected)


def test_components_merge_across_tasks(spark):
    ids = random.Random(0).sample(range(120), 120)
    edges = [
        (max(pair), min(pair))
        for path in (ids[:90], ids[90:])
        for pair in pairwise(path)
    ]
    expected = [
        (i, min(path)) for path in (ids[:90], ids[90:]) for i in path if i != min(path)
    ]
    assert sorted(
        connected_components(create_small_df(spark, edges, LINK_SCHEMA), 50).collect()
    ) == sorted(expected)


def test_intersection_sizes_accumulate_across_blocks(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 40)
    texts = [apply_random_edits(random_text(0, 50), seed, seed) for seed in range(6)]
    intersection_sizes = shingles.pairwise_intersection_sizes(
        shingles.shingle_sets([text.encode() for text in texts], 2)
    )
    expected = [
        len(shingle_set(a, 2) & shingle_set(b, 2)) for a, b in combinations(texts, 2)
    ]
    assert intersection_sizes[np.triu_indices(6, 1)].tolist() == expected


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(threshold=1).n_trees
        == 1
        < SimilarityConfig(recall=0.9).n_trees
        < SimilarityConfig().n_trees
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)
