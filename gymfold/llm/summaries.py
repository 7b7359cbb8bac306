"""Fixed-size array summaries and Bloom filters, small enough to broadcast for any input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

_PAGE_BITS = 12
_MAX_FILTER_WORDS = 1 << 22


def aggregate_to_array(df: DataFrame, size: int, agg_expr: Column) -> DataFrame:
    """Return one row with an array of length ``size``, holding ``agg_expr`` for each ``slot``.

    ``df`` must have the columns ``slot`` and ``value``. A row with value 0 is added for every slot
    before aggregating.
    """
    zeros = df.sparkSession.range(size).select(col("id").cast("int"), lit(0))
    values = df.union(zeros).groupBy("slot").agg(agg_expr.alias("value"))
    ordered = sort_array(collect_list(struct("slot", "value")))["value"]
    pages = (
        values.groupBy(shiftright("slot", _PAGE_BITS))
        .agg(ordered)
        .toDF("slot", "value")
    )
    return pages.agg(flatten(ordered).alias("values"))


def aggregate_to_bytes(df: DataFrame, size: int) -> DataFrame:
    """Build an array like ``aggregate_to_array``, given one ``value`` from 0 to 127 per slot.

    ``size`` must be a multiple of 8. Eight values are packed into each long, so only an eighth as
    many rows are collected and sorted.
    """
    words = df.selectExpr(
        "slot >> 3 AS slot", "shiftleft(BIGINT(value), slot % 8 * 8) AS value"
    )
    byte_exprs = ", ".join(
        f"TINYINT(shiftright(word, {shift}) & 127)" for shift in range(0, 64, 8)
    )
    packed = aggregate_to_array(words, size // 8, bit_or("value"))
    return packed.selectExpr(
        f"flatten(transform(values, word -> array({byte_exprs}))) AS values"
    )


def build_bloom_filter(
    df: DataFrame, key_hash: Column, words_per_row: int
) -> tuple[DataFrame, int]:
    """Build a single-hash Bloom filter of at most 32 MB and return it with its length in words."""
    num_words = min(_MAX_FILTER_WORDS, 1 + words_per_row * df.count())
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmasks = df.select(
        _word_index(key_hash, num_words).alias("slot"), bit.alias("value")
    )
    return aggregate_to_array(bitmasks, num_words, bit_or("value")), num_words


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling them.

    Use this before a join to keep large unmatched rows out of the shuffle.
    """
    return df.where(might_contain(keys_df, key))


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Test whether ``key`` is in ``keys_df``. Null keys match, and false positives are possible."""
    key_hash = xxhash64(key)
    bloom_filter, num_words = build_bloom_filter(keys_df, key_hash, words_per_row=1)
    word = get(bloom_filter.scalar(), _word_index(key_hash, num_words))
    return bit_get(word, key_hash.bitwiseAND(63).cast("int")) == 1


def _word_index(key_hash: Column, num_words: int) -> Column:
    return pmod(shiftright(key_hash, 6), lit(num_words)).cast("int")
