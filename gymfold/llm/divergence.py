"""Measure term distribution divergence between sources of the same language in a corpus.

Each (language, source) group gets a smoothed distribution over the language's vocabulary, in parts
per billion. Distributions are compared by Pearson's chi-squared distance using integer arithmetic.

Within a group, a term's probability depends only on its count, and there are few distinct counts
(*levels*). Two groups can therefore be compared through a contingency table of the number of terms
at each pair of levels. After one-hot encoding (group, level), the Gram matrix holds the contingency
tables for all group pairs. Spark partitions this product into tiles with a bounded number of terms
and sources, computes partial divergences per tile, and sums the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from gymfold.llm.words import ALPHABETIC, split_words
from gymfold.operators.joins import lookup
from gymfold.sources.scratch import self_contained, stage

SCALE = 1_000_000_000

_GROUP_KEYS = ("lang", "source")
_TILE_KEYS = ("lang", "term_block", "low", "high")
_COUNT_BATCH_BYTES = 4 << 20
# Terms per matrix product. Entries are term counts, so float32 represents them exactly.
_PRODUCT_TERMS = 64


@self_contained
def source_divergence(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    tile_terms: int = 1024,
    tile_sources: int = 32,
) -> DataFrame:
    """Compare each ``source`` with the other sources in its ``lang`` and with the language overall.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the ``V`` terms that occur in at least ``min_documents`` of its documents. For a
    group or language with ``N`` occurrences of those terms, a term's scaled probability is
    ``p = 1 + SCALE * (count + smoothing) // (N + smoothing * V)``. The per-term divergence of ``p``
    from ``q`` is ``(p - q) ** 2 // q``.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - Part ``pair`` lists every other source in the language, with the divergence summed over the
      vocabulary.
    - Part ``term`` lists the ``top_terms`` terms that occur in the group and are most
      overrepresented relative to its language.

    Ranks start at 1 per group and part, ordered by descending value, with ties broken by item in
    ascending code point order. Tile sizes limit memory per task and do not affect the result.

    A null text, language or source is treated as the empty string. Long texts are not truncated,
    and duplicate rows count as separate documents. Groups with no terms are still compared, and
    every value is 0 if the language's vocabulary is empty. Empty input produces an empty result.
    Other columns are ignored regardless of their names.
    """
    if min(min_documents, smoothing, tile_terms, tile_sources) < 1:
        raise ValueError(
            "The document count, the smoothing and the tile sizes are at least 1."
        )
    counts = stage(_filtered_term_counts(docs, min_documents))
    term_counts = counts.where(isnotnull("term"))
    group_stats = stage(_group_stats(counts, smoothing, tile_terms, tile_sources))
    term_probs = lookup(term_counts, group_stats, *_GROUP_KEYS, how="inner")
    term_probs = term_probs.withColumn(
        "p", _smoothed_probability("count", "mass", smoothing)
    )
    overrepresented = (
        term_probs.withColumn(
            "q", _smoothed_probability("lang_count", "lang_mass", smoothing)
        )
        .where("p > q")
        .selectExpr(*_GROUP_KEYS, "term AS item", "(p - q) * (p - q) DIV q AS value")
    )
    top = _rank_within_group(overrepresented, "term").where(col("rank") <= top_terms)
    return _rank_within_group(
        _pairwise_divergences(term_probs, group_stats), "pair"
    ).union(top)


def _filtered_term_counts(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each group's ``count`` per vocabulary term, plus one null-term row per group.

    ``lang_count`` is the term's language-wide count. ``first`` flags one row per (language, term).
    """
    columns = (
        coalesce(col(name).cast("string"), lit("")) for name in (*_GROUP_KEYS, "text")
    )
    partial_schema = (
        "lang string, source string, term string, count long, documents long"
    )
    term_window = Window.partitionBy("lang", "term")
    return (
        docs.select(*columns)
        .toDF(*_GROUP_KEYS, "text")
        .mapInArrow(_count_terms, partial_schema)
        .groupBy(*_GROUP_KEYS, "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumns(
            {
                "documents": F.sum("documents").over(term_window),
                "lang_count": F.sum("count").over(term_window),
                "first": col("source") == F.min("source").over(term_window),
            }
        )
        .where(isnull("term") | (col("documents") >= min_documents))
        .drop("documents")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count terms a few megabytes at a time, pre-aggregating skewed sources before the shuffle."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _COUNT_BATCH_BYTES
        )
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes):
            yield _tally(batch.slice(start, size))


def _tally(docs: pa.RecordBatch) -> pa.RecordBatch:
    lang, source = (
        docs[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
    )
    group_keys = lang.astype(np.int64) << 32 | source
    _, first_rows, group_ids = np.unique(
        group_keys, return_index=True, return_inverse=True
    )

    words = split_words(docs["text"].cast(pa.string()), ALPHABETIC)
    word_idx = np.arange(len(words.ends))
    encoded = words.spell(word_idx, word_idx >= 0).dictionary_encode()
    doc_terms, term_freqs = words.starts.like(encoded.indices.to_numpy()).tally()
    keys, key_idx = np.unique(
        doc_terms.spread(group_ids) << 32 | doc_terms.values, return_inverse=True
    )

    # Append one null-term row per group after the term rows.
    row_idx = np.append(first_rows[keys >> 32], first_rows)
    terms = [
        encoded.dictionary.take(keys & 0xFFFFFFFF),
        pa.nulls(len(first_rows), pa.string()),
    ]
    return pa.record_batch(
        {
            **{name: docs[name].take(row_idx) for name in _GROUP_KEYS},
            "term": pa.concat_arrays(terms),
            "count": np.bincount(key_idx, term_freqs, len(row_idx)).astype(np.int64),
            "documents": np.bincount(key_idx, minlength=len(row_idx)),
        }
    )


def _group_stats(
    counts: DataFrame, smoothing: int, tile_terms: int, tile_sources: int
) -> DataFrame:
    """Compute each group's smoothed total (``mass``), ``absent`` term probability and tiling."""
    is_term = isnotnull("term")
    lang_window = Window.partitionBy("lang")
    vocab_size = F.sum("firsts").over(lang_window)
    return (
        counts.groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("count").alias("total"),
            count_if(is_term & col("first")).alias("firsts"),
        )
        .select(
            *_GROUP_KEYS,
            vocab_size.alias("vocabulary"),
            (col("total") + smoothing * vocab_size).alias("mass"),
            (F.sum("total").over(lang_window) + smoothing * vocab_size).alias(
                "lang_mass"
            ),
            (row_number().over(lang_window.orderBy("source")) - 1).alias("number"),
            ceil(count("*").over(lang_window) / tile_sources).alias("source_blocks"),
            greatest(ceil(vocab_size / tile_terms), lit(1)).alias("term_blocks"),
        )
        .withColumn("source_block", floor(col("number") / tile_sources))
        .withColumn(
            "absent", _smoothed_probability("0", "greatest(mass, 1)", smoothing)
        )
    )


def _smoothed_probability(count_expr: str, total_expr: str, smoothing: int) -> Column:
    """Compute the scaled probability, using a decimal product to avoid overflow on common terms."""
    return expr(
        f"1 + CAST({count_expr} + {smoothing} AS DECIMAL(20, 0)) * {SCALE} DIV {total_expr}"
    )


def _pairwise_divergences(term_probs: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Compute the divergence for each pair of sources in a language by summing over tiles.

    A tile covers one term block and a pair of source blocks, which may be the same block.
    """

    def assign_tiles(df: DataFrame, term_block: Column, *columns: str) -> DataFrame:
        block_cols = ("source_block", "partner")
        output_cols = (*_TILE_KEYS, "number", *columns)
        return (
            df.withColumn("term_block", term_block)
            .withColumn("partner", explode(expr("sequence(0, source_blocks - 1)")))
            .withColumns({"low": least(*block_cols), "high": greatest(*block_cols)})
            .select(*(col(name).alias(name) for name in output_cols))
        )

    all_blocks = explode(expr("sequence(0, term_blocks - 1)"))
    sources = assign_tiles(
        group_stats, all_blocks, "source", "source_block", "absent", "vocabulary"
    )
    levels = assign_tiles(
        term_probs, pmod(xxhash64("term"), "term_blocks"), "term", "count", "p"
    )
    return (
        sources.groupBy(*_TILE_KEYS)
        .cogroup(levels.groupBy(*_TILE_KEYS))
        .applyInArrow(
            _tile_divergences, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(F.sum("value").alias("value"))
    )


def _tile_divergences(sources: pa.Table, levels: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the divergence of each of its source pairs.

    A tile only receives terms that occur in at least one of its sources. To account for the rest,
    tiles in term block 0 add a baseline that treats the whole vocabulary as absent from both
    sources, and every tile subtracts that baseline for the terms it receives.
    """
    sources = sources.sort_by("number")
    absent_probs = sources["absent"].to_numpy()
    source_blocks = sources["source_block"].to_numpy()
    terms = levels["term"].combine_chunks().dictionary_encode()
    indices = terms.indices.to_numpy(), np.searchsorted(
        sources["number"], levels["number"]
    )
    counts = np.zeros((len(terms.dictionary), len(sources)), np.int64)
    probs = counts + absent_probs
    counts[indices], probs[indices] = levels["count"].to_numpy(), levels["p"].to_numpy()

    # Terms of similar frequency have few distinct counts, which keeps the matrix products small.
    frequency_order = counts.sum(axis=1).argsort()
    tile = sources.slice(0, 1).to_pylist()[0]
    baseline_weight = (tile["vocabulary"] if tile["term_block"] == 0 else 0) - len(
        counts
    )
    divergences = baseline_weight * _chi_square_term(
        absent_probs[:, None], absent_probs
    )
    for start in range(0, len(counts), _PRODUCT_TERMS):
        term_idx = frequency_order[start : start + _PRODUCT_TERMS]
        divergences += _divergence_matrix(counts[term_idx], probs[term_idx])

    low = source_blocks == tile["low"]
    high = source_blocks == tile["high"]
    rows, cols = np.nonzero(
        (np.outer(low, high) | np.outer(high, low)) > np.eye(len(sources))
    )
    keys = {name: sources[name].take(rows) for name in _GROUP_KEYS}
    return pa.table(
        {**keys, "item": sources["source"].take(cols), "value": divergences[rows, cols]}
    )


def _divergence_matrix(counts: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Compute pairwise group divergences from term-by-group count and probability matrices."""
    num_terms, num_groups = counts.shape
    level_keys = counts * num_groups + np.arange(num_groups)
    _, first_idx, level_ids = np.unique(
        level_keys, return_index=True, return_inverse=True
    )
    one_hot = np.zeros((num_terms, len(first_idx)), np.float32)
    one_hot[np.arange(num_terms)[:, None], level_ids.reshape(num_terms, num_groups)] = 1
    contingency = one_hot.T @ one_hot

    group_ids = first_idx % num_groups
    level_p = probs.ravel()[first_idx]
    rows, cols = np.nonzero(contingency)
    partials = contingency[rows, cols].astype(np.int64) * _chi_square_term(
        level_p[rows], level_p[cols]
    )
    divergences = np.zeros((num_groups, num_groups), np.int64)
    np.add.at(divergences, (group_ids[rows], group_ids[cols]), partials)
    return divergences


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    rank = row_number().over(rank_window).alias("rank")
    return df.select(*_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank)
