"""Token ordering by corpus frequency, using only DataFrame operations.

Counts are stored in one byte per hash slot, giving a lookup table of at most 16 MB that avoids a
join on every token in the corpus. Hash collisions overestimate frequencies, which is safe because
prefix filtering is exact under any fixed token order.

A token's *level* is ``2 * log2(count + 1)``, rounded up. Its *key* is its 64-bit hash with the
level in the top byte, so keys sort from rare to common.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    transform,
    xxhash64,
)

from gymfold.llm.summaries import aggregate_to_bytes
from gymfold.session import defaults_within
from gymfold.sources.scratch import stage

_MIN_SLOT_BITS, _MAX_SLOT_BITS = 12, 24
_HASH_BITS = 56
# Lets a task aggregate a million slots in flat arrays instead of a general-purpose hash map.
_FAST_HASH_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}


@dataclass(frozen=True)
class TokenFrequencies:
    """Log-scale frequency ``levels`` for ``slots`` hash slots, computed over ``rows`` input rows."""

    levels: DataFrame
    slots: int
    rows: int

    @classmethod
    def count(cls, table: DataFrame, tokens: Column) -> TokenFrequencies:
        spark = table.sparkSession
        num_rows = table.count()
        num_slots = 1 << min(
            max(num_rows.bit_length() - 1, _MIN_SLOT_BITS), _MAX_SLOT_BITS
        )
        # Each task shuffles one partial count per slot it sees, so it should see each many times.
        num_partitions = max(
            spark.sparkContext.defaultParallelism, 3 * num_rows // num_slots
        )
        levels = (
            table.coalesce(num_partitions)
            .select(explode(tokens).alias("token"))
            .groupBy(_hash_slot(col("token"), num_slots).alias("slot"))
            .agg(ceil(2 * log2(F.count("*") + 1)).alias("value"))
        )
        with defaults_within(spark, _FAST_HASH_AGG_CONF):
            return cls(
                stage(aggregate_to_bytes(levels, num_slots)), num_slots, num_rows
            )

    def with_keys(self, table: DataFrame, tokens: Column) -> DataFrame:
        """Add a ``keys`` column with the sorted keys of the distinct ``tokens``."""

        def to_key(token: Column) -> Column:
            # Spark sorts an array three times as fast when its elements are non-nullable.
            level = coalesce(
                get("levels", _hash_slot(token, self.slots)), lit(0).cast("byte")
            )
            token_hash = shiftrightunsigned(xxhash64(token), 64 - _HASH_BITS)
            return shiftleft(level.cast("long"), _HASH_BITS).bitwiseOR(token_hash)

        # Inputs to higher-order functions run without codegen, so deduplicate after the transform.
        keys = sort_array(array_distinct(transform(tokens, to_key))).alias("keys")
        return table.withColumn("levels", self.levels.scalar()).select(
            *table.columns, keys
        )


def first_key_above(count: float) -> int:
    """Return the key at or above which all tokens have a slot count greater than ``count``."""
    return (math.ceil(2 * math.log2(count + 1)) + 1) << _HASH_BITS


def count_upper_bound(key: Column) -> Column:
    """Return an upper bound on the count of the token that ``key`` represents."""
    return F.pow(2.0, shiftright(key, _HASH_BITS) / 2)


def _hash_slot(token: Column, num_slots: int) -> Column:
    return F.hash(token).bitwiseAND(num_slots - 1)
