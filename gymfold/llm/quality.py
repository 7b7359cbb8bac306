"""Document quality scoring with an additive model over text statistics.

The features need no word list, so one model covers all languages with space-delimited words.
Training features are extracted in Spark, and only the small feature vectors are collected to the
driver for fitting. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gymfold.llm.additive import AdditiveModel, fit_additive
from gymfold.llm.corpus import labelled_sample, map_texts
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.words import (
    NOT_SPACE,
    byte_class,
    to_byte_arrays,
    ngram_hashes,
    split_words,
)

_BYTE_RATIO_CLASSES = {
    "capital_share": byte_class(rb"[A-Z]"),
    "digit_share": byte_class(rb"[0-9]"),
    "punctuation_share": byte_class(rb"[.,;:]"),
    "symbol_share": byte_class(rb"[^A-Za-z0-9.,;:\s\x80-\xFF]"),
}
_NON_NEWLINE_BYTES = byte_class(rb"[^\r\n]")
_SENTENCE_END_BYTES = byte_class(rb"""[.!?"']""")

FEATURES = (
    *_BYTE_RATIO_CLASSES,
    "words",
    "mean_word_length",
    "longest_word",
    "short_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "lines",
    "mean_line_length",
    "finished_line_share",
    "repeated_line_share",
)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 50_000,
    pairs: int = 10,
    cycles: int = 100,
) -> AdditiveModel:
    """Train a model on the full text of up to ``max_examples`` documents labelled 0 or 1.

    The model's terms index into ``FEATURES``. With no training examples, it scores every text 0.5.
    """
    features_df = extract_text_features(
        labelled_sample(docs, labels, label, max_examples), ["label"]
    )
    table = features_df.toArrow().sort_by(
        [(name, "ascending") for name in features_df.columns]
    )
    feature_matrix = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return fit_additive(feature_matrix, table["label"].to_numpy(), pairs, cycles)


def score_quality(
    docs: DataFrame, model: AdditiveModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability that ``text`` is high quality.

    Texts are not truncated. Null or empty texts are scored with all features set to 0. Duplicate
    rows are preserved, and an existing ``score`` column is replaced.
    """
    return map_texts(
        docs,
        lambda texts: [model.predict(_compute_features(texts).T)],
        "score double",
        keep,
    )


def extract_text_features(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute the ``FEATURES`` for each row's text."""
    return map_texts(
        docs, _compute_features, ", ".join(f"{name} double" for name in FEATURES), keep
    )


def _compute_features(texts: pa.StringArray) -> np.ndarray:
    raw = to_byte_arrays(texts)
    words = split_words(texts, NOT_SPACE)
    lines = split_words(texts, _NON_NEWLINE_BYTES)
    hashes = words.hashes()
    vocabulary, frequencies = hashes.tally()
    word_count = np.maximum(hashes.sizes, 1)
    line_ends = lines.starts.like(np.frombuffer(lines.data, np.uint8)[lines.ends - 1])
    features = {
        **{
            name: _byte_ratio(raw, class_table)
            for name, class_table in _BYTE_RATIO_CLASSES.items()
        },
        "words": hashes.sizes,
        "mean_word_length": _row_means(hashes.like(words.lengths)),
        "longest_word": hashes.like(words.lengths).reduce(np.maximum),
        "short_word_share": hashes.where(words.lengths <= 3).sizes / word_count,
        "repeated_word_share": (hashes.sizes - vocabulary.sizes) / word_count,
        "top_word_share": vocabulary.like(frequencies).reduce(np.maximum) / word_count,
        "repeated_trigram_share": _duplicate_ratio(ngram_hashes(hashes, 3)),
        "lines": line_ends.sizes,
        "mean_line_length": _row_means(line_ends.like(lines.lengths)),
        "finished_line_share": _byte_ratio(line_ends, _SENTENCE_END_BYTES),
        "repeated_line_share": _duplicate_ratio(lines.hashes()),
    }
    return np.array([features[name] for name in FEATURES], np.float64)


def _byte_ratio(text: RaggedArray, class_table: bytes) -> np.ndarray:
    in_class = np.frombuffer(text.values.tobytes().translate(class_table), bool)
    return text.where(in_class).sizes / np.maximum(text.sizes, 1)


def _row_means(rows: RaggedArray) -> np.ndarray:
    return rows.reduce(np.add) / np.maximum(rows.sizes, 1)


def _duplicate_ratio(rows: RaggedArray) -> np.ndarray:
    return (rows.sizes - rows.distinct().sizes) / np.maximum(rows.sizes, 1)
