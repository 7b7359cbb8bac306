"""The steps of an exact join of sets by Jaccard similarity, in DataFrame operations alone.

With all sets in one order of tokens, two similar sets share a token near the start of both. The
prefix, positional and length filters are those of Xiao, Wang, Lin and Yu (WWW 2008), and the parity
filter is that of Sandes, Teodoro and Melo (2020). No filter rejects a similar pair, even if hashes
of tokens collide. Similarity is given in whole ``percent``, so no decision rests on rounding.

An *entry* is one token of a set's prefix. It has the ``token``, the set's ``id``, ``size`` and
parity bits, and its ``reach``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    when,
)

from gymfold.operators.joins import lookup, union_all
from gymfold.operators.skew import find_hot_groups
from gymfold.session import group_limit

PARITY_COLUMNS = ("parity_low", "parity_high")

_MAX_SHORT = 0xFFFF
_MIN_BAND_RATIO = 1.05


def validate_percent(percent: int) -> None:
    if percent != int(percent) or not 1 <= percent <= 100:
        raise ValueError(
            f"The similarity must be a whole percentage from 1 to 100, not {percent}."
        )


def with_parity(sets: DataFrame, hashes: str, middle: int = 0) -> DataFrame:
    """Add 128 bits, of which each of the 64-bit ``hashes`` flips one.

    Two sets differ in at least as many tokens as bits. The hashes below ``middle`` share one half
    of the bits, and the rest the other.
    """

    def parity(start: str, length: str) -> Column:
        flip = "(bits, hash) -> bits ^ shiftleft(1L, INT(hash & 63))"
        return expr(f"aggregate(slice(_sorted, {start}, {length}), 0L, {flip})")

    marker = lit(middle).cast("long")
    halves = parity("1", "_cut - 1"), parity("_cut + 1", "size(_sorted)")
    return (
        sets.withColumn("_sorted", sort_array(concat(hashes, array(marker))))
        .withColumn("_cut", array_position("_sorted", marker).cast("int"))
        .select(
            *sets.columns,
            *(half.alias(name) for half, name in zip(halves, PARITY_COLUMNS)),
        )
    )


def prefix_length(percent: int) -> Column:
    return expr(f"CAST(size - ({percent}L * size + 99) DIV 100 + 1 AS INT)")


def reach(percent: int) -> Column:
    """The largest set that can be similar if the first shared token is the one at ``position``.

    Holding each size against the other's reach is the positional and the length filter in one.
    """
    return expr(f"(size - position) * {100 + percent}L DIV {percent} - size").alias(
        "reach"
    )


def explode_size_bands(entries: DataFrame, percent: int) -> DataFrame:
    """Repeat each entry for every ``band`` of sizes from its own size to its reach.

    The larger of two similar sets lies within the other's reach, so they meet in its band, while
    sets of unlike sizes never meet. A band is as wide as the longest reach, so most entries have
    one and the rest two.
    """
    width = math.log(max(100 / percent, _MIN_BAND_RATIO))
    ends = col("size"), greatest("size", "reach")
    first, last = ((log(end) / width).cast("int") for end in ends)
    return entries.withColumn("band", explode_outer(sequence(first, last)))


def with_other_prefix(rows: DataFrame, *shared: str) -> DataFrame:
    """Put ``other_`` before all column names but the ``shared`` ones."""
    return rows.toDF(
        *(name if name in shared else f"other_{name}" for name in rows.columns)
    )


def difference_lower_bound(own: str = "", other: str = "other_") -> Column:
    return expr(
        " + ".join(f"bit_count({own}{bits} ^ {other}{bits})" for bits in PARITY_COLUMNS)
    )


def may_be_similar(percent: int) -> Column:
    """Whether an entry and an ``other_`` entry of the same token pass all filters."""
    within_reach = expr("other_size <= reach AND size <= other_reach")
    sizes = col("size").cast("long") + col("other_size")
    return _within_threshold(difference_lower_bound(), sizes, percent) & within_reach


def _within_threshold(difference: Column, sizes: Column, percent: int) -> Column:
    return difference * (100 + percent) <= sizes * (100 - percent)


def find_ids_with_candidates(
    entries: DataFrame, too_common: Column, percent: int
) -> DataFrame:
    """The ``id`` of every set that has a candidate, and of few others. No pair is listed.

    Entries meet by token and ``band``. All pass through this join, so those two, the size and the
    reach are packed into one number, in a way that errs only towards candidates. An entry whose
    token is ``too_common`` for one task is salted and marked by a reach of 0, which makes it its
    own candidate.
    """
    token = when(too_common, F.hash("token", "id")).otherwise(F.hash("token", "band"))
    size, extent = (
        least(name, lit(_MAX_SHORT)).cast("long") for name in ("size", "reach")
    )
    shape = shiftleft(size, 16) + when(too_common, 0).otherwise(extent)
    # Columns that can't be null cost no test per pair, and no filter that computes them anew.
    packed = entries.select(
        (shiftleft(token.cast("long"), 32) + shape).alias("packed"),
        *(coalesce(name, lit(0)).alias(name) for name in ("id", *PARITY_COLUMNS)),
    )

    def unpack(side: str) -> list[Column]:
        fields = "{} >>> 32", f"({{}} >> 16) & {_MAX_SHORT}", f"{{}} & {_MAX_SHORT}"
        return [expr(field.format(f"{side}.packed")) for field in fields]

    (a_token, a_size, a_reach), (b_token, b_size, b_reach) = unpack("a"), unpack("b")
    rivals = (b_size <= a_reach) & (a_size <= b_reach) & expr("a.id != b.id")
    close = _within_threshold(
        difference_lower_bound("a.", "b."), a_size + b_size, percent
    )
    stays = (a_token == b_token) & close & (rivals | (a_reach == 0))
    # As both sides need the same columns under the same names, they are shuffled only once.
    return (
        packed.alias("a").join(packed.alias("b"), stays, "semi").select("id").distinct()
    )


def candidate_pairs(
    probes: DataFrame, entries: DataFrame, wanted: Column, percent: int
) -> DataFrame:
    """The ``wanted`` pairs of a probe's ``id`` and an entry's ``other_id`` that may match."""
    limit = math.ceil(group_limit(entries.sparkSession) / 10)
    hot = find_hot_groups(entries, ["token"], limit)
    others = with_other_prefix(entries, "token")
    crowded = hot.contain_row()
    met = probes.where(~crowded).join(others.where(~crowded), "token")
    if hot:
        met = union_all(
            [
                met,
                _join_by_size_bucket(
                    probes.where(crowded), others.where(crowded), limit
                ),
            ]
        )
    return (
        met.where(may_be_similar(percent) & wanted).select("id", "other_id").distinct()
    )


def _join_by_size_bucket(probes: DataFrame, others: DataFrame, limit: int) -> DataFrame:
    """Shelve a hot token's entries by size, and send a probe only to the shelves within its reach.

    A shelf of more than ``limit`` entries is cut into parts, which go to different tasks.
    """
    shelves = others.groupBy("token", "other_size").agg(
        ceil(count("*") / limit).cast("int").alias("parts"),
        F.max("other_reach").alias("longest_reach"),
    )
    shelved = lookup(others, shelves, "token", "other_size", how="inner").select(
        *others.columns, pmod(F.hash("other_id"), "parts").alias("part")
    )
    visits = (
        lookup(probes, shelves, "token", how="inner")
        .where("other_size <= reach AND size <= longest_reach")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    return visits.join(shelved, ["token", "other_size", "part"])


def similar_pairs(
    pairs: DataFrame,
    sets: DataFrame,
    percent: int,
    unpack: Callable[[Column], Column] = lit,
) -> DataFrame:
    """Keep the pairs whose full sets are similar, with the other columns of both sets.

    A set's ``tokens`` are an array without repeats, or something that ``unpack`` turns into one.
    """
    both = lookup(pairs, with_other_prefix(sets), "other_id", how="inner").join(
        sets, "id"
    )

    def is_similar(pair: Column) -> Column:
        shared = F.size(array_intersect(pair.one, pair.other)).cast("long")
        total = F.size(pair.one).cast("long") + F.size(pair.other)
        return shared * (100 + percent) >= total * percent

    # As the argument of a lambda, each set is unpacked only once.
    one = unpack(col("tokens"))
    other = unpack(col("other_tokens"))
    pair = struct(one.alias("one"), other.alias("other"))
    return both.where(exists(array(pair), is_similar)).drop("tokens", "other_tokens")
