"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017).

A text is represented by the mean embedding of its hashed subwords, and a linear softmax classifier
predicts its language. Since both layers are linear, they are combined into one lookup table for
scoring, which is a single pass over the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    xxhash64,
)

from gymfold.llm.corpus import map_texts
from gymfold.llm.probability import softmax
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.words import ALPHABETIC, GOLDEN_RATIO_64, normalize_text, split_words
from gymfold.operators.joins import salted_lookup
from gymfold.sources.scratch import stage, staging_scope

UNDETERMINED = "und"

_BLANK_NON_LETTERS = bytes(
    byte * is_letter for byte, is_letter in enumerate(ALPHABETIC)
)
_SUBWORD_BYTES = np.array([2, 3, 5])
_PASSAGE_WORDS = [1, 1, 2, 2, 3, 4, 6, 8, 12, 32]
_CALIBRATION_FRACTION = 0.15
_BATCH_SIZE = 32
_LEARNING_RATE = 1.0
_MIN_STEPS = 1000
_UNFAMILIAR_FRACTION = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier where ``votes[l, b]`` is the weight of bucket ``b`` for ``languages[l]``.

    The mean margin of ``n`` subwords is scaled by ``sharpness * n ** growth``, since longer texts
    provide more evidence. A prediction is rejected if its score is below ``min_score``, or if the
    fraction of the text's subwords ``seen`` in training is below ``min_familiarity``.
    """

    languages: Sequence[str]
    votes: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def margins(self, subwords: RaggedArray) -> np.ndarray:
        return np.column_stack([_mean_pool(row, subwords) for row in self.votes])

    def chances(self, margins: np.ndarray, subword_counts: np.ndarray) -> np.ndarray:
        return softmax(
            margins * self.sharpness * subword_counts[:, None] ** self.growth
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_texts_per_language: int = 1000,
    max_bytes_per_language: int = 1_500_000,
    bucket_bits: int = 19,
    dimensions: int = 16,
    epochs: int = 2,
    precision: float = 0.99,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of whole documents, sampled by id hash.

    The two ``max_`` parameters cap the sample; the text that crosses the byte limit is the last one
    included. Rows with no id, no language or no letters are ignored; if none remain, the model
    always predicts ``und``. Part of the sample is held out to calibrate the scores and to set the
    rejection threshold so that accepted predictions on short passages reach ``precision``.
    """
    with staging_scope(docs.sparkSession):
        sample = _sample_per_language(
            docs, max_texts_per_language, max_bytes_per_language
        ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    if not len(sample):
        return LanguageModel([UNDETERMINED], np.zeros((1, 2)), np.zeros(2))
    languages, text_labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(0)
    passages, text_idx = _split_into_passages(
        sample["text"].combine_chunks().cast(pa.string()), rng
    )
    labels = text_labels[text_idx]
    n_holdout = int(len(text_idx) * _CALIBRATION_FRACTION)
    shape = 1 << bucket_bits, dimensions, len(languages)
    weights, seen = _fit_sgd(
        passages[n_holdout:], labels[n_holdout:], shape, epochs, rng
    )
    model = LanguageModel(languages.tolist(), weights, seen)
    if not n_holdout:
        return model
    return _calibrate(
        model,
        _hash_subwords(passages[:n_holdout], len(seen)),
        labels[:n_holdout],
        precision,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns of each row with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the most likely language of the whole ``text``, with ties broken by name, and
    ``score`` is its calibrated probability. ``accepted`` is false if confidence is low or the text
    is out of distribution. A text that is null or has no letters gets ``und``, 0 and false.
    Duplicate rows are preserved, and input columns with the three output names are replaced.
    """

    def predict_batch(texts: pa.StringArray) -> list[pa.Array | np.ndarray]:
        subwords = _hash_subwords(normalize_text(texts), len(model.seen))
        probs = model.chances(model.margins(subwords), subwords.sizes)
        top_language = pa.array(model.languages).take(probs.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_language, UNDETERMINED
        )
        is_determined = pc.not_equal(language, UNDETERMINED).to_numpy(
            zero_copy_only=False
        )
        score = probs.max(axis=1) * is_determined
        in_distribution = _mean_pool(model.seen, subwords) >= model.min_familiarity
        return [
            language,
            score,
            is_determined & in_distribution & (score >= model.min_score),
        ]

    return map_texts(
        docs, predict_batch, "lang_pred string, score double, accepted boolean", keep
    )


def _sample_per_language(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    valid_docs = (
        docs.select("doc_id", "lang", "text")
        .dropna()
        .where(col("text").rlike(r"\p{L}"))
    )
    doc_sizes = stage(
        valid_docs.select("doc_id", "lang", octet_length("text").alias("bytes"))
    )
    # Downsample each language first, so the window processes only about twice the rows it keeps.
    fractions = stage(
        doc_sizes.groupBy("lang").agg(
            ((2 * max_texts + 50) / count("*")).alias("share")
        )
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    lang_window = Window.partitionBy("lang").orderBy(sample_key)
    preceding_window = lang_window.rowsBetween(Window.unboundedPreceding, -1)
    sampled = (
        salted_lookup(doc_sizes, fractions, "lang", spread_by=["doc_id"])
        .where(sample_key <= col("share"))
        .withColumn("turn", row_number().over(lang_window))
        .where(col("turn") <= max_texts)
        .withColumn("taken", coalesce(F.sum("bytes").over(preceding_window), lit(0)))
        .where(col("taken") < max_bytes)
    )
    return valid_docs.join(
        broadcast(sampled), ["doc_id", "lang"], "left_semi"
    ).distinct()


def _split_into_passages(
    texts: pa.StringArray, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into short passages, and return them shuffled with their source text indices.

    Long texts are so easy to classify that training on them would generalise poorly to short ones.
    """
    words = split_words(normalize_text(texts), ALPHABETIC)
    starts = words.starts
    boundaries = np.cumsum(rng.choice(_PASSAGE_WORDS, len(starts.values)))
    boundaries = np.union1d(boundaries[boundaries < len(starts.values)], starts.bounds)[
        :-1
    ]
    offsets = pa.py_buffer(
        np.append(starts.values[boundaries], len(words.data)).astype(np.int32)
    )
    passages = pa.StringArray.from_buffers(
        len(boundaries), offsets, pa.py_buffer(words.data)
    )
    order = rng.permutation(len(boundaries))
    return passages.take(order), starts.owners[boundaries[order]]


def _hash_subwords(texts: pa.StringArray, n_buckets: int) -> RaggedArray:
    """Hash the byte n-grams of each text's words into buckets, including word boundaries."""
    words = split_words(texts, ALPHABETIC)
    letters = replace(words, data=words.data.translate(_BLANK_NON_LETTERS))
    positions = RaggedArray.of_ranges(words.starts.values - 1, words.lengths + 1)
    remaining_bytes = positions.spread(words.ends + 1) - positions.values
    sizes = np.minimum(remaining_bytes[:, None], _SUBWORD_BYTES)
    ngrams = letters.packed(positions.values[:, None], sizes)
    hashes = ((ngrams >> 24) + sizes.view(np.uint64)) * GOLDEN_RATIO_64 >> (
        65 - n_buckets.bit_length()
    )
    bounds = positions.bounds[words.starts.bounds] * len(_SUBWORD_BYTES)
    return RaggedArray(hashes.view(np.int64).ravel(), bounds)


def _mean_pool(table: np.ndarray, subwords: RaggedArray) -> np.ndarray:
    return subwords.like(table.take(subwords.values)).reduce(np.add) / np.maximum(
        subwords.sizes, 1
    )


def _fit_sgd(
    passages: pa.StringArray,
    labels: np.ndarray,
    shape: tuple[int, int, int],
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Train both layers with stochastic gradient descent, and return ``votes`` and ``seen``."""
    n_buckets, dimensions, n_languages = shape
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    seen = np.zeros(n_buckets, np.float32)
    output_weights = rng.normal(0, 0.5, (dimensions, n_languages)).astype(np.float32)
    n_steps = max(_MIN_STEPS, epochs * len(labels) // _BATCH_SIZE)
    for step in range(n_steps):
        rows = np.arange(step * _BATCH_SIZE, (step + 1) * _BATCH_SIZE) % len(labels)
        batch = _hash_subwords(passages.take(rows), n_buckets)
        seen[batch.values] = 1
        subword_counts = batch.sizes[:, None].astype(np.float32)
        hidden = (
            batch.like(embeddings.take(batch.values, axis=0)).reduce(np.add)
            / subword_counts
        )
        errors = softmax(hidden @ output_weights)
        errors[np.arange(_BATCH_SIZE), labels[rows]] -= 1
        errors *= _LEARNING_RATE * (1 - step / n_steps)
        flat_idx = batch.values[:, None] * dimensions + np.arange(dimensions)
        updates = batch.spread(errors @ output_weights.T / subword_counts)
        np.subtract.at(embeddings.ravel(), flat_idx.ravel(), updates.ravel())
        output_weights -= hidden.T @ errors / _BATCH_SIZE
    return output_weights.T @ embeddings.T, seen


def _calibrate(
    model: LanguageModel, passages: RaggedArray, labels: np.ndarray, precision: float
) -> LanguageModel:
    margins = model.margins(passages)
    subword_counts = passages.sizes

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.chances(margins, subword_counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(label_probs + 1e-6).mean()

    grid = product(np.geomspace(0.02, 2, 15), np.linspace(0, 0.8, 5))
    model = min(
        (replace(model, sharpness=scale, growth=exponent) for scale, exponent in grid),
        key=log_loss,
    )

    probs = model.chances(margins, subword_counts)
    scores = probs.max(axis=1)
    score_order = np.argsort(-scores)
    cumulative_correct = np.cumsum((probs.argmax(axis=1) == labels)[score_order])
    meets_precision = cumulative_correct >= precision * np.arange(1, len(labels) + 1)
    coverage = _mean_pool(model.seen, passages)
    coverage_quantile = np.quantile(
        coverage, _UNFAMILIAR_FRACTION, weights=subword_counts, method="inverted_cdf"
    )
    return replace(
        model,
        min_score=float(scores[score_order][meets_precision].min(initial=precision)),
        # Midpoint between the subword coverage of known languages and the hash collision baseline.
        min_familiarity=float(coverage_quantile + model.seen.mean()) / 2,
    )
