import random
import tracemalloc
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutline.llm import queries
from cutline.llm.induced_sort import PADDING, SuffixSorter
from cutline.llm.repeats import remove_repeats
from cutline.llm.spill import SpillManager, FileBackedArray, bytes_at
from tests.llm.corpora import (
    INVALID_ID_ROWS,
    texts_by_id,
    documents,
    random_text,
    sha256,
    read_rows,
)
from tests.support import assert_same_rows, index_by_key

PHRASES = st.tuples(
    st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=5), st.integers(1, 9)
)


def brute_force(rows, length):
    seen = set()
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                is_removed[start : start + length] = True
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~is_removed
        ].tobytes()


def assert_like_brute_force(spark, rows, length, **options):
    actual = index_by_key(
        remove_repeats(documents(spark, rows), length, **options), "doc_id"
    )
    assert actual.keys() == texts_by_id(rows).keys()
    for doc_id, n_bytes, spans, kept_bytes in brute_force(rows, length):
        row = actual[doc_id]
        assert [[span["start"], span["end"]] for span in row["removed"]] == spans
        assert (row["n_bytes"], row["kept"], row["text"]) == (
            n_bytes,
            kept_bytes,
            kept_bytes.decode(errors="replace"),
        )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(PHRASES, min_size=1, max_size=12),
    st.sampled_from([2, 7, 50, None]),
    st.sampled_from([4, 100]),
)
def test_suffix_order_and_lcp_match_naive_sort(
    tmp_path_factory, phrases, batch_size, max_lcp
):
    text = b"".join(bytes(phrase) * n_repeats for phrase, n_repeats in phrases)
    with SpillManager(tmp_path_factory.getbasetemp().as_uri(), 300) as spill:
        sorter = SuffixSorter(
            spill.column([np.frombuffer(text, np.uint8), PADDING]),
            max_lcp,
            spill,
            batch_size,
        )
        positions, lcp = (
            np.concatenate(parts).tolist() for parts in zip(*sorter.descending())
        )
    assert positions == sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
    pairs = zip([len(text), *positions], positions)
    assert lcp == [
        min(max_lcp, len(commonprefix([text[a:], text[b:]]))) for a, b in pairs
    ]


def test_suffix_sort_bounds_peak_memory_when_shard_exceeds_budget(
    tmp_path, monkeypatch
):
    monkeypatch.delattr(pa, "memory_map")
    text = (random_text(0, 150_000) * 2).encode()
    budget = 2**17
    allocated_before = pa.total_allocated_bytes()
    assert len(text) > 10 * budget
    with SpillManager(tmp_path.as_uri(), budget) as spill:
        sorter = SuffixSorter(
            spill.column([np.frombuffer(text, np.uint8), PADDING]), 100, spill, 2**13
        )
        tracemalloc.start()
        batch_stats = [
            (len(pos), text[pos[0] : pos[0] + 50], pa.total_allocated_bytes())
            for pos, _ in sorter.descending()
        ]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    sizes, prefixes, allocated = zip(*batch_stats)
    assert sum(sizes) == len(text) and list(prefixes) == sorted(prefixes, reverse=True)
    suffix_array_bytes = 8 * len(text)
    assert peak < suffix_array_bytes / 3 and spill.spilled_bytes > suffix_array_bytes
    assert max(allocated) - allocated_before <= budget


def test_file_backed_array_indexing_matches_numpy(tmp_path):
    rng = np.random.default_rng(0)
    values = rng.integers(2**32, size=5000, dtype=np.uint32)
    indices = rng.integers(-9, 5009, size=(40, 70))
    with SpillManager(tmp_path.as_uri(), 300) as spill:
        column = spill.column(np.array_split(values, 7))
        valid_indices = indices.ravel() % 4000
        assert isinstance(column, FileBackedArray) and len(column) == len(values)
        assert np.array_equal(
            column.take(indices, mode="clip"), values.take(indices, mode="clip")
        )
        assert np.array_equal(
            column[11:-1][valid_indices], values[11:-1][valid_indices]
        )
        assert np.array_equal(column[11:][:50].astype(np.int64), values[11:61])
        assert np.array_equal(
            bytes_at(column, valid_indices, 32), bytes_at(values, valid_indices, 32)
        )
        assert len(column[valid_indices[:0]]) == len(column[:0].astype(np.int64)) == 0
        with pytest.raises(IndexError):
            column.take(np.array([5000]))


def test_columns_share_memory_budget(tmp_path):
    with SpillManager(tmp_path.as_uri(), 1000) as spill:
        columns = [spill.column([np.zeros(400, np.uint8)]) for _ in range(3)]
        assert [type(column) for column in columns] == [
            np.ndarray,
            np.ndarray,
            FileBackedArray,
        ]


def test_edge_case_documents_match_brute_force(spark, without_broadcasts):
    passage = random_text(1, 60)
    long_text = random_text(2, 20_000)
    texts = [
        passage[:99],
        passage,
        passage,
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 300,
        None,
        "",
        long_text + long_text[500:],
    ]
    # Cover a window split across adjacent documents and a repeat that ends inside a multi-byte character.
    texts += [
        "q" * 60,
        "q" * 60,
        "q" * 100,
        random_text(3, 30) + "é",
        random_text(3, 30) + "è",
        "y" * 70_000,
    ]
    assert_like_brute_force(spark, [*enumerate(texts), *INVALID_ID_ROWS], 100)


def test_matches_brute_force_with_frequent_passages_and_queue_spills(spark):
    rng = random.Random(0)
    passage = random_text(1, 12)
    texts = [
        f"{random_text(n // 2, 3)} {passage} {'=' * rng.randint(0, 50)} {random_text(n // 3, 3)}"
        for n in range(300)
    ]
    texts += ["".join(rng.choices("ab", [5, 1], k=200)) for _ in range(40)] + [
        passage
    ] * 50
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_like_brute_force(
        spark, rows, 20, crowd=4, shard_bytes=3000, memory_bytes=2000
    )


def test_accepts_empty_input_and_rejects_invalid_length(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="length"):
        remove_repeats(documents(spark, []), 5)


def test_repeated_passages_query_matches_brute_force(spark, medium_data):
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    expected = [
        dict(
            zip(
                columns,
                (
                    doc_id,
                    n_bytes,
                    sum(end - start for start, end in spans),
                    len(spans),
                    sha256(kept_bytes),
                ),
            )
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force(
            read_rows(medium_data, "documents", "doc_id", "text"), 100
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_data), expected)
