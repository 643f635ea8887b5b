"""Task-local operations on word shingle sets: 64-bit hashing, MinHash signatures and exact intersection sizes."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cutline.llm.batches import (
    binary_values,
    split_by_bytes,
    changes,
    extend_hash,
    token_hashes,
)

SIGNATURE_TOKENS = 128
PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, signature array<smallint>"
)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_BATCH_BYTES = 2**20
_HASH_BATCH_SIZE = 2**10
_MATRIX_CELLS = 2**22


def shingle_sets(texts: Sequence[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles.

    A text with fewer than `size` words produces a single shingle, and a text with no words produces none.
    """
    word_hashes, offsets = token_hashes([text.lower() for text in texts], _NOT_SPACE)
    ngram_hashes = [word_hashes]
    for shift in range(1, size):
        ngram_hashes.append(extend_hash(ngram_hashes[-1][:-1], word_hashes[shift:]))

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        shift = max(0, min(size, end - start) - 1)
        sorted_hashes = np.sort(ngram_hashes[shift][start : end - shift])
        return sorted_hashes[changes(sorted_hashes)]

    return [
        get_distinct_shingles(start, end) for start, end in pairwise(offsets.tolist())
    ]


def profiles(
    batches: Iterable[pa.RecordBatch], size: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, shingle set digest and MinHash signature (16 bits per permutation)."""
    multipliers, increments = np.random.default_rng(seed).integers(
        2**32, size=(2, SIGNATURE_TOKENS), dtype=np.uint32
    )
    multipliers |= 1
    for batch in split_by_bytes(batches, "text", _BATCH_BYTES):
        sets = shingle_sets(binary_values(batch["text"]), size)
        min_hashes = np.full((len(sets), SIGNATURE_TOKENS), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, sets, strict=True):
            for start in range(0, len(shingles), _HASH_BATCH_SIZE):
                chunk = shingles[start : start + _HASH_BATCH_SIZE, None].astype(
                    np.uint32
                )
                np.minimum(row, (chunk * multipliers + increments).min(axis=0), out=row)
        signatures = pa.FixedSizeListArray.from_arrays(
            min_hashes.astype(np.int16).ravel(), SIGNATURE_TOKENS
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
            "signature": signatures.cast(pa.list_(pa.int16())),
        }
        yield pa.record_batch(columns)


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets using blockwise incidence matrix products."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = changes(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(sets)), [len(shingle_set) for shingle_set in sets])[
        order[is_shared]
    ]
    blocks, columns = np.divmod(
        np.cumsum(is_first[is_shared]) - 1, _MATRIX_CELLS // len(sets)
    )
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise([*np.flatnonzero(changes(blocks)), len(blocks)]):
        incidence = np.zeros((len(sets), columns[end - 1] + 1), np.float32)
        incidence[rows[start:end], columns[start:end]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
