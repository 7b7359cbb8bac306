"""Benchmark contamination detection by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Selection
depends only on the window, so a document and a benchmark item that share a window also share its
fingerprint. Each fingerprint is stored with its context words. After the join, candidate matches
are extended word by word in both directions and kept if they cover a full window. Results are exact.

The corpus is scanned once and its text is never shuffled: a Bloom filter of at most 32 MB drops
nearly all fingerprints absent from the benchmark. The benchmark is joined, so it can be any size.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from gymfold.llm.corpus import map_texts
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.summaries import build_bloom_filter
from gymfold.llm.words import ALPHANUMERIC, Words, ngram_hashes, mix64, split_words
from gymfold.operators.joins import salted_lookup
from gymfold.sources.scratch import self_contained, stage

_FINGERPRINTS_SCHEMA = "marks array<struct<fingerprint: long, span: long, at: long, context: array<string>>>"
_FILTER_WORDS_PER_FINGERPRINT = 64


@self_contained
def find_contamination(
    docs: DataFrame, items: DataFrame, *, window: int = 10, gram: int = 7
) -> DataFrame:
    """Find all spans where a document shares ``window`` consecutive words with a benchmark item.

    The full ``text`` is split into words: runs of ASCII alphanumerics and non-ASCII characters,
    with A-Z lowercased. An item shorter than ``window`` must match in full. ``gram``, the number of
    words per fingerprint, affects only performance.

    Returns one row per row of ``docs``, including duplicates and null ids, with ``doc_id``,
    ``n_words``, ``n_hit`` (the matched word count), the matched ``spans`` as ``[start, end)`` word
    ranges, and the sorted matching ``item_ids``. Null text has no words, and an item without words
    never matches. Duplicate items count once. An item with a null id contributes matches but is
    omitted from ``item_ids``. Other columns are ignored.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            f"A fingerprint must have from 1 to {window} words, not {gram}."
        )
    winnower = _Winnower(window, gram)
    winnowed_items = map_texts(
        items, winnower.mark_items, _FINGERPRINTS_SCHEMA, ["item_id"]
    )
    item_index = stage(
        winnowed_items.select("item_id", inline("marks")).drop("at").distinct()
    )
    # Safe to collect: there are at most `window` distinct span lengths.
    span_lengths = item_index.agg(collect_set("span")).head()[0]
    bloom, _ = build_bloom_filter(
        item_index, col("fingerprint"), _FILTER_WORDS_PER_FINGERPRINT
    )
    bitset = bloom.toArrow()["values"][0].values.to_numpy()

    def fingerprint_docs(texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        return winnower.mark_documents(texts, span_lengths or [window], bitset)

    winnowed_docs = map_texts(
        docs, fingerprint_docs, f"n_words long, {_FINGERPRINTS_SCHEMA}"
    )
    staged_docs = stage(winnowed_docs.withColumn("row", monotonically_increasing_id()))
    doc_fingerprints = staged_docs.select("row", inline("marks")).drop("span")
    hits = _merge_spans(_extend_matches(doc_fingerprints, item_index, winnower))
    return staged_docs.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


@dataclass(frozen=True)
class _Winnower:
    """Fingerprint selector. ``span`` is the minimum match length: min(window, item word count)."""

    window: int
    gram: int

    @property
    def lead(self) -> int:
        """Maximum offset, in words, of a fingerprint from the start of its window."""
        return self.window - self.gram

    def mark_items(self, texts: pa.StringArray) -> list[pa.Array]:
        words = split_words(texts, ALPHANUMERIC)
        hashes = words.hashes()
        item_spans = hashes.spread(np.minimum(hashes.sizes, self.window))
        entries = self._winnow(hashes, np.union1d(item_spans, [self.window]).tolist())
        return [
            self._with_context(words, entries[:, item_spans[entries[0]] == entries[1]])
        ]

    def mark_documents(
        self, texts: pa.StringArray, span_lengths: Sequence[int], bitset: np.ndarray
    ) -> list[pa.Array | np.ndarray]:
        words = split_words(texts, ALPHANUMERIC)
        entries = self._winnow(words.hashes(), span_lengths)
        may_match = (
            bitset[(entries[2] >> 6) % len(bitset)] >> (entries[2] & 63) & 1 == 1
        )
        return [words.starts.sizes, self._with_context(words, entries[:, may_match])]

    def _winnow(
        self, word_hashes: RaggedArray, span_lengths: Iterable[int]
    ) -> np.ndarray:
        """Return each window's minimum-hash k-gram as a (word index, span, fingerprint) column."""
        entries = []
        for span in span_lengths:
            gram_size = min(self.gram, span)
            gram_hashes = ngram_hashes(word_hashes, gram_size).values
            starts = np.flatnonzero(word_hashes.remaining >= span)
            positions = starts
            min_hashes = gram_hashes[starts]
            for offset in range(1, span - gram_size + 1):
                candidates = gram_hashes[starts + offset]
                positions = np.where(
                    candidates <= min_hashes, starts + offset, positions
                )
                min_hashes = np.minimum(candidates, min_hashes)
            positions = positions[np.diff(positions, prepend=-1) > 0]
            fingerprints = mix64(gram_hashes[positions] + span).view(np.int64)
            entries.append(
                np.stack([positions, np.full_like(positions, span), fingerprints])
            )
        return np.concatenate(entries, axis=1)

    def _with_context(self, words: Words, entries: np.ndarray) -> pa.ListArray:
        positions, span_lengths, fingerprints = entries[:, np.argsort(entries[0])]
        bounds = words.starts.bounds
        text_idx = np.searchsorted(bounds, positions, side="right") - 1
        word_idx = positions[:, None] + np.arange(-self.lead, self.window)
        in_text = (word_idx >= bounds[text_idx, None]) & (
            word_idx < bounds[text_idx + 1, None]
        )
        offsets = np.arange(len(positions) + 1, dtype=np.int32) * word_idx.shape[1]
        context = pa.ListArray.from_arrays(
            offsets, words.spell(word_idx.ravel(), in_text.ravel())
        )
        columns = [fingerprints, span_lengths, positions - bounds[text_idx], context]
        structs = pa.StructArray.from_arrays(
            columns, ["fingerprint", "span", "at", "context"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, bounds).astype(np.int32), structs
        )


def _extend_matches(
    fingerprints: DataFrame, item_index: DataFrame, winnower: _Winnower
) -> DataFrame:
    def count_leading_matches(positions: Sequence[int]) -> Column:
        comparisons = [
            get("context", pos) == get("item_context", pos) for pos in positions
        ]
        mismatches = (
            when(~equal.eqNullSafe(True), i) for i, equal in enumerate(comparisons)
        )
        return coalesce(*mismatches, lit(len(positions)))

    lead = winnower.lead
    items = item_index.withColumnRenamed("context", "item_context")
    return (
        salted_lookup(
            fingerprints, items, "fingerprint", spread_by=["row", "at"], how="inner"
        )
        .withColumn("start", col("at") - count_leading_matches(range(lead - 1, -1, -1)))
        .withColumn(
            "end",
            col("at") + count_leading_matches(range(lead, lead + winnower.window)),
        )
        .where(col("end") - col("start") >= col("span"))
        .select("row", "item_id", "start", "end")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        matches.withColumn("opens", new_span_start)
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("row", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
        .groupBy("row")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            sort_array(array_distinct(flatten(collect_list("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
