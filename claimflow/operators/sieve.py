"""Bloom filters that pre-filter rows for a join or aggregation without shuffling them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.layout import unused_column_name

# The filter has at most 2 ** _WORD_INDEX_BITS rows of one 64-bit word each, regardless of the number of keys.
_WORD_INDEX_BITS = 20
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `lookup` and rows whose key definitely is not.

    The keys are broadcast as a Bloom filter of bounded size. False positives increase with the number of
    keys, so an exact join must follow. Null is treated as a regular key. The key columns must have the same
    types on both sides.
    """
    return _split_by_hashes(df, lookup.select(F.xxhash64(*keys).alias("hash")), keys)


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows whose key is definitely unique. Only hashes are shuffled."""
    return _split_by_hashes(
        df, df.groupBy(F.xxhash64(*keys).alias("hash")).count().where("count > 1"), keys
    )


def _split_by_hashes(
    df: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    word_col = unused_column_name("word", df)
    bits_col = unused_column_name("bits", df)
    key_hash = F.xxhash64(*keys)
    bloom_filter = hashes.groupBy(_bloom_word_index(F.col("hash")).alias(word_col)).agg(
        F.bit_or(_bloom_bit_mask(F.col("hash"))).alias(bits_col)
    )
    joined = df.join(
        F.broadcast(bloom_filter),
        _bloom_word_index(key_hash) == F.col(word_col),
        "left",
    )
    might_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(
        _bloom_bit_mask(key_hash)
    ) == _bloom_bit_mask(key_hash)
    return joined.where(might_match).drop(word_col, bits_col), joined.where(
        ~might_match
    ).drop(word_col, bits_col)


def _bloom_word_index(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _WORD_INDEX_BITS)


def _bloom_bit_mask(key_hash: Column) -> Column:
    bit_offsets = (
        F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
