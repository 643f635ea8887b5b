"""Vectorized helpers for processing the text in an Arrow batch as a single byte array."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def split_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `max_bytes` of `column`, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // max_bytes))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def iter_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group rows by the first column, which must be sorted, and yield each group's remaining columns."""
    for _, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield list(zip(*rows, strict=True))[1:]


def binary_values(column: pa.Array) -> list[bytes]:
    return column.cast(pa.large_binary()).to_pylist()


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def sliding_int_view(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """Return a strided view with one little-endian unsigned integer of `width` bytes at each byte offset."""
    return np.ndarray(memoryview(data).nbytes - width + 1, f"<u{width}", data, 0, (1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ (values >> 32)) * _GOLDEN
    values = (values ^ (values >> 29)) * _GOLDEN
    return values ^ (values >> 32)


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Return the hash of a sequence after appending `item`."""
    return mix64(prefix_hash * _GOLDEN + item)


def token_hashes(
    texts: list[bytes], byte_classes: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per token and each text's token offset, with the total token count as the last offset.

    A token is a run of bytes of the same nonzero class. `byte_classes` must map the space character to class 0.
    """
    data = b" ".join([*texts, b" " * 8])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(changes(classes))
    is_token = classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]

    uint64_view = sliding_int_view(data, 8)
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    if len(long_tokens := np.flatnonzero(lengths > 8)):
        chunk_counts = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, chunk_counts)
        offsets = 8 * concat_ranges(chunk_counts) + 8
        chunks = (
            uint64_view[starts[token_indices] + offsets]
            & _LOW_BYTES[np.minimum(lengths[token_indices] - offsets, 8)]
        )
        hashes[long_tokens] += np.add.reduceat(
            extend_hash(offsets.astype(np.uint64), chunks),
            np.cumsum(chunk_counts) - chunk_counts,
        )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
