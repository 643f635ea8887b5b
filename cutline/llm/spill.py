"""Task-local array storage that spills to the shared directory when its memory budget is exceeded."""

import uuid
from collections.abc import Iterable
from itertools import chain, count, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

_MIN_PAGE_SIZE = 64


class Block:
    """A handle that holds either an in-memory array or its location in a spill file."""

    __slots__ = ("array", "place")

    def __init__(self, array: np.ndarray):
        self.array, self.place = array, None


def _sliding_windows(data: np.ndarray | bytes, n_bytes: int, width: int) -> np.ndarray:
    """Return a view whose i-th element is the `width` bytes starting at byte offset i."""
    return np.ndarray(n_bytes - width + 1, f"V{width}", data, 0, (1,))


class FileBackedArray:
    """A read-only array backed by a file on any filesystem, with at most one page in memory at a time.

    Batched lookups are sorted by file offset and cost one range read per page accessed.
    """

    def __init__(
        self, file: pa.NativeFile, dtype: np.dtype, items: range, page_bytes: int
    ):
        self.dtype, self.itemsize = dtype, dtype.itemsize
        self._file = file
        self._items = items
        self._page_bytes = page_bytes

    def __len__(self) -> int:
        return len(self._items)

    def __getitem__(self, index: slice | np.ndarray) -> Self | np.ndarray:
        """Return the values for an index array, or a lazy view for a slice."""
        if isinstance(index, slice):
            return FileBackedArray(
                self._file, self.dtype, self._items[index], self._page_bytes
            )
        return self.take(index)

    def astype(self, dtype: type) -> np.ndarray:
        """Read all values into memory and cast them to `dtype`."""
        data = self._file.read_at(
            len(self) * self.itemsize, self._items.start * self.itemsize
        )
        return np.frombuffer(data, self.dtype).astype(dtype)

    def take(self, indices: np.ndarray, mode: str = "raise") -> np.ndarray:
        """Return the values at `indices` (any shape). Out-of-bounds indices raise unless `mode` is `clip`."""
        clipped = indices.astype(np.int64).clip(0, len(self) - 1)
        if mode != "clip" and (clipped != indices).any():
            raise IndexError(f"an index lies outside a column of {len(self)} values")
        return (
            self.bytes_at(clipped.ravel() * self.itemsize, self.itemsize)
            .view(self.dtype)
            .reshape(indices.shape)
        )

    def bytes_at(self, offsets: np.ndarray, width: int) -> np.ndarray:
        order = np.argsort(offsets)
        result = np.empty(len(offsets), f"V{width}")
        sorted_offsets = offsets[order] + self._items.start * self.itemsize
        page_starts = np.flatnonzero(
            np.diff(sorted_offsets // self._page_bytes, prepend=-1)
        ).tolist()
        for start, end in pairwise([*page_starts, len(sorted_offsets)]):
            byte_start = int(sorted_offsets[start])
            byte_end = int(sorted_offsets[end - 1]) + width
            page = _sliding_windows(
                self._file.read_at(byte_end - byte_start, byte_start),
                byte_end - byte_start,
                width,
            )
            result[order[start:end]] = page[sorted_offsets[start:end] - byte_start]
        return result


Lookup = np.ndarray | FileBackedArray


def bytes_at(column: Lookup, offsets: np.ndarray, width: int) -> np.ndarray:
    """Read `width` bytes at each byte offset in the column and return them concatenated."""
    if isinstance(column, FileBackedArray):
        return column.bytes_at(offsets, width).view(np.uint8)
    return _sliding_windows(column, column.nbytes, width)[offsets].view(np.uint8)


class SpillManager:
    """Scratch storage for a task. Spill files go in a dedicated directory that is deleted on context exit.

    Buffered arrays and columns each use at most `memory_bytes`, excluding the page currently being read.
    No state outlives the task, so a retry on another executor starts from scratch.
    """

    def __init__(self, folder_uri: str, memory_bytes: int):
        self.spilled_bytes = 0
        self._uri, self._budget = folder_uri, memory_bytes
        self._held, self._held_bytes = {}, 0
        self._column_bytes = 0
        self._files = None
        self._folder = None
        self._numbers = count()
        self._readers, self._unread = {}, {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for reader in self._readers.values():
            reader.close()
        if self._folder is not None:
            self._files.delete_dir(self._folder)

    def _new_path(self) -> str:
        if self._folder is None:
            self._files, shared_dir = fs.FileSystem.from_uri(self._uri)
            spill_dir = f"{shared_dir}/spill-{uuid.uuid4().hex}"
            self._files.create_dir(spill_dir)
            self._folder = spill_dir
        return f"{self._folder}/{next(self._numbers)}"

    def put(self, array: np.ndarray) -> Block:
        block = Block(array.copy())
        self._held[block] = None
        self._held_bytes += array.nbytes
        if self._held_bytes > self._budget:
            self._write_held()
        return block

    def _write_held(self) -> None:
        path, offset = self._new_path(), 0
        with self._files.open_output_stream(path, buffer_size=2**20) as file:
            for block in self._held:
                size = file.write(block.array)
                block.array, block.place = None, (path, offset, size, block.array.dtype)
                offset += size
        self._readers[path], self._unread[path] = self._files.open_input_file(
            path
        ), len(self._held)
        self._held, self._held_bytes = {}, 0
        self.spilled_bytes += offset

    def take(self, block: Block) -> np.ndarray:
        """Return a block's array; call only once per block. A spill file is deleted after its last block is read."""
        if block.place is None:
            array, block.array = block.array, None
            del self._held[block]
            self._held_bytes -= array.nbytes
            return array
        path, offset, size, dtype = block.place
        array = np.frombuffer(self._readers[path].read_at(size, offset), dtype)
        self._unread[path] -= 1
        if not self._unread[path]:
            self._readers.pop(path).close()
            self._files.delete_file(path)
        return array

    def column(self, chunks: Iterable[np.ndarray]) -> Lookup:
        """Concatenate chunks into a lookup array, spilling it if in-memory columns would exceed the budget."""
        chunks, buffered_chunks, size = iter(chunks), [], 0
        for chunk in chunks:
            buffered_chunks.append(chunk)
            size += chunk.nbytes
            if self._column_bytes + size > self._budget:
                break
        else:
            self._column_bytes += size
            return np.concatenate(buffered_chunks)
        path = self._new_path()
        dtype = buffered_chunks[0].dtype
        with self._files.open_output_stream(path, buffer_size=2**20) as file:
            size = sum(
                file.write(np.ascontiguousarray(chunk))
                for chunk in chain(buffered_chunks, chunks)
            )
        self.spilled_bytes += size
        self._readers[path] = self._files.open_input_file(path)
        page_bytes = max(_MIN_PAGE_SIZE, self._budget // 2)
        return FileBackedArray(
            self._readers[path], dtype, range(size // dtype.itemsize), page_bytes
        )
