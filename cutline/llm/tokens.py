"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

from collections.abc import Iterable, Iterator
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from cutline.llm.batches import split_by_bytes
from cutline.llm.corpus import texts_by_id

ID_BYTES = 4
_IDS_TYPE = pa.list_(pa.uint32())
# Word deduplication is more effective on large batches, but their token ids are best built in smaller chunks.
_VOCABULARY_BYTES, _BATCH_BYTES = 2**25, 2**21
_WORDS_PER_CALL, _TEXTS_PER_CALL = 50, 1000
# Latin letters that need no normalization beyond lowercasing, followed by common trailing punctuation.
_PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<signs>[!-&(-/:;?]*)$"
_PROBE_TEXT = " It's\tÉté,  ÞORN!!\n(naïve) 12 straße. " + " ".join(
    f"a{c} {c}a" for c in map(chr, range(33, 256))
)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    def encode_chunk(start: int) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL].to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS_TYPE)

    return pa.concat_arrays(
        [encode_chunk(start) for start in range(0, len(texts) + 1, _TEXTS_PER_CALL)]
    )


class _Encoder:
    """A tokenizer wrapper that encodes full texts as token ids.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's ids are independent of its context. Each
    distinct word in a batch is then encoded only once, and plain words bypass the library's normalizer. A probe text
    is used to check whether the tokenizer supports this fast path.
    """

    def __init__(self, tokenizer_json: str):
        self._full = Tokenizer.from_str(tokenizer_json)
        self._full.no_truncation()
        self._full.no_padding()
        self.by_word = False
        if suffix := getattr(self._full.model, "end_of_word_suffix", None):
            self._bare = Tokenizer(self._full.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            self._bare.pre_tokenizer = pre_tokenizers.Sequence(
                [pre_tokenizers.CharDelimiterSplit(" "), byte_level]
            )
            vocabulary = self._full.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            ids_by_word = self._encode_words(
                pc.ascii_split_whitespace(pa.array([_PROBE_TEXT])).flatten()
            )
            self.by_word = ids_by_word.flatten().equals(
                _encode(self._full, pa.array([_PROBE_TEXT])).flatten()
            )

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        lines = map(" ".join, batched(words.to_pylist(), _WORDS_PER_CALL))
        encoded = (
            self._bare.encode_batch_fast([line], add_special_tokens=False)[0].ids
            for line in lines
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(np.int32), ids
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD).flatten()
        prefixes = pc.utf8_lower(letters).dictionary_encode()
        suffixes = pc.coalesce(punctuation, words).dictionary_encode()
        parts = [
            _encode(self._full, suffixes.dictionary),
            pa.array([[]], _IDS_TYPE),
            self._encode_letters(prefixes.dictionary),
        ]
        prefix_indices = prefixes.indices.fill_null(-1).to_numpy() + len(parts[0]) + 1
        interleaved = pa.concat_arrays(parts).take(
            np.c_[prefix_indices, suffixes.indices].ravel()
        )
        return pa.ListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        )

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        """Yield the `doc_id` values and token ids for each chunk of the batch."""
        chunks = split_by_bytes([batch], "text", _BATCH_BYTES)
        if not self.by_word:
            yield from (
                (chunk["doc_id"], _encode(self._full, chunk["text"]))
                for chunk in chunks
            )
            return
        words = pc.ascii_split_whitespace(batch["text"])
        offsets = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary)
        for chunk in chunks:
            chunk_offsets = offsets[: len(chunk) + 1]
            offsets = offsets[len(chunk) :]
            ids = ids_by_word.take(words.indices[chunk_offsets[0] : chunk_offsets[-1]])
            yield chunk["doc_id"], pa.ListArray.from_arrays(
                ids.offsets.take(chunk_offsets - chunk_offsets[0]), ids.values
            )


def tokenize(docs: DataFrame, tokenizer_file: str | Path, eos_id: int) -> DataFrame:
    """Return each `doc_id` with the token `ids` of its full text followed by `eos_id`, packed as little-endian uint32.

    No other special tokens are added. Null or empty text produces only `eos_id`. Document ids are handled as in
    `corpus.deduplicate_by_id`. The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_by_bytes(batches, "text", _VOCABULARY_BYTES):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            for doc_ids, id_lists in encoder.encode(batch):
                token_offsets = id_lists.offsets.to_numpy()
                ids = np.insert(
                    id_lists.values.to_numpy(), token_offsets[1:], eos_id
                ).astype("<u4", copy=False)
                byte_offsets = (
                    (token_offsets + np.arange(len(token_offsets))) * ID_BYTES
                ).astype(np.int32)
                packed = pa.Array.from_buffers(
                    pa.binary(),
                    len(id_lists),
                    [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                )
                yield pa.record_batch({"doc_id": doc_ids, "ids": packed})

    return texts_by_id(docs).mapInArrow(encode_partition, "doc_id long, ids binary")
