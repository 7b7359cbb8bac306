"""Corpus-wide line deduplication using an exact set-similarity join.

Only DataFrame operations are used. One earlier match is enough to remove a line, so the pairs
within a group of similar lines are never enumerated:

1. Deduplicate identical lines, keeping the first occurrence.
2. Sort each line's tokens by corpus frequency, and emit the rarest as prefix entries.
3. Semi-join the entries on token and size band to prune lines with no candidate match, which is
   nearly all of them.
4. Verify each remaining line against its best candidate from a few small samples. For hot tokens,
   retry the unmatched lines with progressively larger samples.
5. Verify the lines that are still unmatched against all their candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from gymfold.llm import prefix_filter
from gymfold.llm.corpus import columns_except
from gymfold.llm.prefix_filter import (
    with_other_prefix,
    candidate_pairs,
    find_ids_with_candidates,
    explode_size_bands,
    may_be_similar,
    similar_pairs,
)
from gymfold.llm.rarity import TokenFrequencies, first_key_above, count_upper_bound
from gymfold.llm.summaries import bloom_prefilter
from gymfold.operators.constraints import any_of
from gymfold.operators.joins import salted_lookup, union_all
from gymfold.session import defaults_within, group_limit
from gymfold.sources.scratch import get_size_bound, self_contained, sized, stage

_SAMPLE_LINES = 16
_SAMPLE_GROWTH = 8
# About half of the tokens that differ between two lines occur in less than this fraction of lines.
_MID_FREQUENCY_FRACTION = 0.002
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
_COUNT_COLUMNS = ("n_lines", "n_removed")


def remove_repeated_lines(docs: DataFrame, *, percent: int = 80) -> DataFrame:
    """Remove each line whose Jaccard similarity to any earlier line is at least ``percent``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position in ``text``. A line's
    token set is its distinct, lower-cased, whitespace-separated tokens. An earlier line counts as a
    match even if it is itself removed. Blank lines never match and are always kept.

    Returns every row with all its columns, the deduplicated ``text``, its non-blank line count
    ``n_lines``, and ``n_removed``; input columns with those names are replaced. A null or empty
    text is unchanged. Rows with the same ID and text are one document and get the same result. Null
    IDs sort first, and different texts with the same ID are ordered by hash.
    """
    prefix_filter.validate_percent(percent)
    lines_to_keep = _find_lines_to_keep(docs.select("doc_id", "text"), percent)
    row = struct(*columns_except(docs.columns, _COUNT_COLUMNS))
    lines = col("lines")
    retained_indices = coalesce("kept", array())
    blank_indices = array_compact(
        transform(lines, lambda line, i: when(~_has_token(line), i))
    )
    output_lines = transform(
        sort_array(concat(retained_indices, "blank")), lambda i: lines[i]
    )
    non_blank_count = coalesce(array_size(lines) - array_size("blank"), lit(0)).cast(
        "long"
    )
    return (
        docs.select(row.alias("row"), _document_key().alias("document"))
        .join(lines_to_keep, "document", "left")
        .withColumn("lines", split("row.text", "\n"))
        .withColumn("blank", blank_indices)
        .select(
            col("row").withField("text", array_join(output_lines, "\n")).alias("row"),
            non_blank_count.alias("n_lines"),
            (non_blank_count - F.size(retained_indices)).alias("n_removed"),
        )
        .select("row.*", *_COUNT_COLUMNS)
    )


@self_contained
def _find_lines_to_keep(docs: DataFrame, percent: int) -> DataFrame:
    """Return each ``document`` with its retained non-blank line numbers in ``kept``."""
    with defaults_within(docs.sparkSession, _NO_DICTIONARY_OPTIONS):
        lines = stage(_distinct_lines(docs))
    frequencies = TokenFrequencies.count(lines.select("line"), split("line", " "))
    is_hot_token = col("token") >= first_key_above(group_limit(docs.sparkSession))
    banded_entries = explode_size_bands(
        _prefix_entries(lines, frequencies, percent), percent
    )
    candidate_ids = stage(
        find_ids_with_candidates(banded_entries, is_hot_token, percent)
    )
    candidate_lines = stage(
        _assign_ordered_ids(
            bloom_prefilter(lines, candidate_ids, "id").join(
                candidate_ids, "id", "semi"
            )
        )
    )
    duplicates = _find_duplicate_positions(
        candidate_lines,
        stage(_prefix_entries(candidate_lines, frequencies, percent)),
        percent,
    )
    return _retained_line_numbers(lines, duplicates)


def _assign_ordered_ids(lines: DataFrame) -> DataFrame:
    """Assign IDs in corpus order, so prefix entries don't need to carry the ``place`` column."""
    ordered = lines.orderBy(
        "place.document.doc_id", "place.document.version", "place.number"
    )
    return ordered.withColumn("id", monotonically_increasing_id())


def _retained_line_numbers(
    first_occurrences: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Subtract duplicate positions from first occurrences, using a bitmask per 64-line block."""

    def to_bitmask(lines: DataFrame, column_name: str) -> DataFrame:
        bit_expr = f"shiftleft(1L, place.number & 63) AS {column_name}"
        return lines.selectExpr("place.document.*", "place.number", bit_expr)

    line_numbers = expr(
        "filter(sequence(low, high), number -> bit_get(mask, number & 63) = 1)"
    )
    return (
        union_all(
            [to_bitmask(first_occurrences, "seen"), to_bitmask(duplicates, "late")]
        )
        .repartition("version", "doc_id")
        .groupBy("version", "doc_id", shiftright("number", 6))
        .agg(
            expr("bit_or(seen) & ~coalesce(bit_or(late), 0L)").alias("mask"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        .groupBy("version", "doc_id")
        .agg(flatten(collect_list(line_numbers)).alias("kept"))
        .select(struct("doc_id", "version").alias("document"), "kept")
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("version"))


def _has_token(line: Column) -> Column:
    return line.rlike(r"\S")


def _tokens(line: Column) -> Column:
    return array_distinct(split(line, " "))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each ``line``, lower-cased and single-spaced, with an ``id`` and first ``place``."""
    line = col("line")
    # Splitting on plain spaces avoids a regular expression and takes half the time.
    has_irregular_whitespace = any_of(
        line.contains(space) for space in ("  ", *"\t\v\f\r")
    )
    normalised = trim(
        when(has_irregular_whitespace, regexp_replace(line, r"\s+", " ")).otherwise(
            line
        )
    )
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document", posexplode(split("text", "\n")).alias("number", "line"))
        .where(_has_token(line))
        .groupBy(lower(line).alias("line"))
        .agg(F.min(struct("document", "number")).alias("place"))
        .select(
            monotonically_increasing_id().alias("id"), "place", normalised.alias("line")
        )
    )


def _prefix_entries(
    lines: DataFrame, frequencies: TokenFrequencies, percent: int
) -> DataFrame:
    """Return the keys of each line's prefix (its rarest tokens), one per row."""
    keyed_lines = frequencies.with_keys(lines, split("line", " "))
    metadata_columns = ["id", "size", *prefix_filter.PARITY_COLUMNS]
    return (
        prefix_filter.with_parity(
            keyed_lines,
            "keys",
            first_key_above(_MID_FREQUENCY_FRACTION * frequencies.rows),
        )
        .withColumn("size", F.size("keys"))
        .withColumn("prefix", F.slice("keys", 1, prefix_filter.prefix_length(percent)))
        .select(
            *metadata_columns, posexplode_outer("prefix").alias("position", "token")
        )
        .select("token", *metadata_columns, prefix_filter.reach(percent))
    )


def _find_duplicate_positions(
    lines: DataFrame, entries: DataFrame, percent: int
) -> DataFrame:
    """Return the ``id`` and ``place`` of each line that is similar to a line with a lower ID."""
    token_sets = lines.withColumnRenamed("line", "tokens")

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, token_sets, percent, _tokens).select("id", "place")

    is_earlier = col("other_id") < col("id")
    is_candidate = may_be_similar(percent) & is_earlier
    matched = stage(verify_pairs(_sample_candidate_matches(entries, is_candidate)))

    # An 8x larger sample leaves 1/8 of a hot token's lines, so each pass costs about the same.
    sample_size = _SAMPLE_LINES * _SAMPLE_GROWTH
    pending = hot_entries = _hot_token_entries(entries, sample_size)
    while get_size_bound(
        pending := sized(
            pending.where(f"crowd > {sample_size}").join(matched, "id", "anti")
        )
    ):
        num_samples = ceil(col("crowd") / sample_size)
        candidates = hot_entries.where(f"crowd > {sample_size}")
        pairs = sized(
            _find_closest_matches(
                _assign_to_samples(pending, num_samples),
                _assign_to_samples(candidates, num_samples),
                is_candidate,
            )
        )
        if get_size_bound(pairs):
            matched = matched.union(stage(verify_pairs(pairs)))
        sample_size *= _SAMPLE_GROWTH
    unmatched = entries.join(matched, "id", "anti")
    return matched.union(
        verify_pairs(candidate_pairs(unmatched, entries, is_earlier, percent))
    )


def _sample_candidate_matches(entries: DataFrame, wanted: Column) -> DataFrame:
    """Split each token's entries into small samples, and find each line's closest match in them.

    Only entries whose ``reach`` is at least their own line's size are used, about half of the
    total. Any match missed here is found later, when all candidates are verified.
    """
    num_samples = ceil(count_upper_bound(col("token")) / _SAMPLE_LINES)
    sampled_entries = _assign_to_samples(
        entries.where("reach >= size"), num_samples
    ).repartition("sample")
    return _find_closest_matches(sampled_entries, sampled_entries, wanted)


def _hot_token_entries(entries: DataFrame, size: int) -> DataFrame:
    """Return the entries of tokens with more than ``size`` entries, with the count as ``crowd``."""
    counts = entries.groupBy("token").agg(count("*").alias("crowd"))
    hot_tokens = sized(counts.where(col("crowd") > size))
    return sized(
        salted_lookup(entries, hot_tokens, "token", spread_by=["id"], how="inner")
    )


def _assign_to_samples(entries: DataFrame, num_samples: Column) -> DataFrame:
    """Hash each entry into one of ``num_samples`` samples for its token."""
    sample_key = xxhash64("token", pmod(xxhash64("id", "token"), num_samples))
    return entries.withColumn("sample", sample_key)


def _find_closest_matches(
    probes: DataFrame, entries: DataFrame, wanted: Column
) -> DataFrame:
    closest_id = min_by("other_id", prefix_filter.difference_lower_bound())
    pairs = probes.join(with_other_prefix(entries, "sample"), "sample").where(wanted)
    return pairs.groupBy("id").agg(closest_id.alias("other_id"))
