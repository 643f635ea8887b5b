"""Prefilter rows by key at scan time, before any shuffle.

The keys are broadcast in a size-bounded form: 64-bit hashes for small key sets, or a split-block Bloom filter
(Putze, Sanders and Singler, 2007) for larger ones. In the filter, a key's hash selects one block of eight words and
one bit in each word. Building the filter takes one aggregation, and probing it takes one broadcast join within the
scan's whole-stage codegen.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

EXACT_KEYS = 500_000
# Caps the filter at 64 MB. The false positive rate is about 1 in 20,000 up to 22 million keys, and rises beyond that.
MAX_BLOCKS = 2**20
_WORDS, _WORD_BITS = 8, 64
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 24, 3


def _bit_mask(key_hash: Column, word_index: int) -> Column:
    """Return the key's bit mask for one word of its block."""
    bit_index = (
        shiftright(xxhash64(key_hash), 8 * word_index)
        .bitwiseAND(_WORD_BITS - 1)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply an approximate semi join on the columns of `keys`, keeping every matching row.

    False positives are possible, so this must be followed by an exact join. If the keys would saturate the largest
    filter, `rows` is returned unfiltered. `keys` is evaluated twice, so it should be materialized or cheap to compute.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(rows[name] for name in keys.columns))
    hashes = keys.dropna().select(
        xxhash64(*(col(name).cast(dtypes[name]) for name in keys.columns)).alias("hash")
    )
    if (n_keys := hashes.count()) <= EXACT_KEYS:
        return rows.join(broadcast(hashes), key_hash == hashes["hash"], "left_semi")

    n_blocks = min(
        math.ceil(n_keys * _BITS_PER_KEY / (_WORDS * _WORD_BITS)), MAX_BLOCKS
    )
    if n_keys * _FEWEST_BITS_PER_KEY > n_blocks * _WORDS * _WORD_BITS:
        return rows
    words = (
        bit_or(_bit_mask(col("hash"), word_index)).alias(f"word_{word_index}")
        for word_index in range(_WORDS)
    )
    blocks = hashes.groupBy(pmod("hash", lit(n_blocks)).alias("block")).agg(*words)
    might_contain = pmod(key_hash, lit(n_blocks)) == blocks["block"]
    for word_index in range(_WORDS):
        might_contain &= (
            blocks[f"word_{word_index}"].bitwiseAND(_bit_mask(key_hash, word_index))
            != 0
        )
    return rows.join(broadcast(blocks), might_contain, "left_semi")
