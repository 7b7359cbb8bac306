"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a weight and a latent factor vector. Each pair of terms in a text contributes the dot
product of their factors, so the model can learn that an insult is toxic alongside the name of a
group but not on its own.

Training texts are hashed in Spark, and only their term lists are collected to the driver for
fitting. Scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from gymfold.llm.corpus import labelled_sample, map_texts
from gymfold.llm.factorization import FactorizationMachine, fit_factorization_machine
from gymfold.llm.probability import sigmoid
from gymfold.llm.ragged import RaggedArray
from gymfold.llm.words import ALPHANUMERIC, normalize_text, mix64, split_words

_STEM_BYTES = 5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 50_000,
    pair_examples: int = 2048,
    rank: int = 8,
) -> FactorizationMachine:
    """Train a model on all terms of up to ``max_examples`` documents labelled 0 or 1.

    Each term has ``rank`` latent factors; rank 0 gives an additive model. Factors are initialized
    from the strongest term interactions in ``pair_examples`` of the texts. Examples are
    deduplicated by terms and label. With no training examples, nothing is classified as toxic.
    """
    sample = labelled_sample(docs, labels, label, max_examples)
    hashed = map_texts(
        sample, lambda t: [_extract_terms(t).to_arrow()], "terms array<int>", ["label"]
    )
    examples = hashed.distinct().withColumn("key", xxhash64("terms", "label"))
    return fit_factorization_machine(*_collect_examples(examples), rank, pair_examples)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, *, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and ``score``, the probability that ``text`` is toxic.

    Texts are not truncated. Null or empty texts have no terms and get the model's base rate.
    Duplicate rows are preserved, and an existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.StringArray) -> list[np.ndarray]:
        return [sigmoid(model.margins(_extract_terms(texts)))]

    return map_texts(docs, score_batch, "score double", keep)


def _extract_terms(texts: pa.StringArray) -> RaggedArray:
    """Return 32-bit hashes of each text's distinct words and stems.

    Stems let the model generalize to unseen inflections.
    """
    words = split_words(normalize_text(texts), ALPHANUMERIC)
    stems = mix64(
        words.packed(words.starts.values, np.minimum(words.lengths, _STEM_BYTES))
    )
    hashes = np.stack([words.hashes().values, stems], axis=1)
    length_mask = words.lengths[:, None] >= [1, _STEM_BYTES]
    terms = RaggedArray(
        (hashes >> 32).astype(np.int32).ravel(), 2 * words.starts.bounds
    )
    return terms.where(length_mask.ravel()).distinct()


def _collect_examples(examples: DataFrame) -> tuple[RaggedArray, np.ndarray]:
    """Collect terms and labels to the driver in an order that is independent of partitioning."""
    table = examples.toArrow().sort_by("key")
    return (
        RaggedArray.from_arrow(table["terms"].combine_chunks()),
        table["label"].to_numpy(),
    )
