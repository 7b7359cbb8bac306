from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gymfold.llm.factorization import FactorizationMachine
from gymfold.llm.toxicity import _extract_terms, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column,
    create_documents,
)

# Synthetic insults and identity terms.
INSULTS = ["grobnik", "zarfhead", "plonkwit"]
IDENTITY_TERMS = ["quillians", "vexmoors", "jorbish"]


def create_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, toxic int")


def compute_holdout_accuracy(spark, texts, labels, **options) -> float:
    """Train on the first 1,200 texts and return the accuracy on the rest."""
    docs = create_documents(spark, texts)
    model = train_toxicity(docs, create_labels(spark, labels[:1200]), **options)
    predicted = np.array(collect_column(score_toxicity(docs, model), "score")) >= 0.5
    return (predicted == labels)[1200:].mean()


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    labels = [int(n % 5 == 0) for n in range(600)]
    texts = [
        generator.text(30, *generator.sample(INSULTS, 2 * label)) for label in labels
    ]
    return train_toxicity(create_documents(spark, texts), create_labels(spark, labels))


@pytest.mark.parametrize("neutral_words", [12, 312])
def test_learning_insult_identity_interaction_requires_latent_factors(
    spark, neutral_words
):
    generator = TextGenerator(2)
    texts = []
    labels = []
    for _ in range(1600):
        first, second = generator.sample(INSULTS + IDENTITY_TERMS, 2)
        texts.append(generator.text(neutral_words, first, second))
        labels.append(int((first in INSULTS) != (second in INSULTS)))
    assert compute_holdout_accuracy(spark, texts, labels) > 0.97
    assert compute_holdout_accuracy(spark, texts, labels, rank=0) < 0.75


def test_detects_insults_regardless_of_position_case_or_inflection(spark, model):
    long_text = TextGenerator(1).text(300_000)
    texts = [
        long_text,
        f"{long_text} “GROBNIK”, zarfhead!",
        "grobniks and plonkwitted zarfheads",
    ]
    clean_score, *toxic_scores = collect_column(
        score_toxicity(create_documents(spark, texts), model), "score"
    )
    assert clean_score < 0.1 and min(toxic_scores) > 0.5


def test_margins_equal_sum_of_bias_linear_and_pairwise_terms(spark):
    generator = TextGenerator(4)
    rng = np.random.default_rng(4)
    texts = [generator.text(length) for length in (0, 1, 2, 30, 200)]
    hashed_terms = _extract_terms(pa.array(texts))
    terms = rng.permutation(np.unique(hashed_terms.values))[10:]
    weights = rng.normal(0, 0.1, len(terms))
    factors = rng.normal(0, 0.05, (len(terms), 3))
    factors[::4] = 0
    fm_model = FactorizationMachine(np.array([-1.0]), terms, weights, factors)
    scores = collect_column(
        score_toxicity(create_documents(spark, texts), fm_model), "score"
    )
    for doc_terms, score in zip(hashed_terms.to_arrow().to_pylist(), scores):
        indices = np.flatnonzero(np.isin(terms, doc_terms))
        pairwise_sum = sum(factors[a] @ factors[b] for a, b in combinations(indices, 2))
        assert np.log(score / (1 - score)) == pytest.approx(
            weights[indices].sum() + pairwise_sum - 1
        )


def test_learns_large_insult_vocabulary(spark):
    generator = TextGenerator(5)
    insults = [f"q{number:03x}" for number in range(3000)]
    train_texts = [
        generator.text(5, *[insult] * toxic)
        for insult in insults * 3
        for toxic in (0, 0, 1)
    ]
    fm_model = train_toxicity(
        create_documents(spark, train_texts), create_labels(spark, [0, 0, 1] * 9000)
    )
    test_texts = [
        generator.text(5, *[insult] * toxic) for insult in insults for toxic in (0, 1)
    ]
    scores = np.array(
        collect_column(
            score_toxicity(create_documents(spark, test_texts), fm_model), "score"
        )
    )
    assert ((scores >= 0.5) == [0, 1] * 3000).mean() > 0.97


def test_edge_case_texts_score_as_non_toxic(spark, model):
    scores = collect_column(
        score_toxicity(create_documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)


@pytest.mark.parametrize(
    "labels", [[], [None, 7], [0, 0, 0]], ids=["none", "unusable", "all 0"]
)
def test_flags_no_documents_without_toxic_examples(spark, labels):
    docs = create_documents(spark, ["grobnik", None, "grobnik ka"])
    model = train_toxicity(docs, create_labels(spark, labels))
    assert max(collect_column(score_toxicity(docs, model), "score")) < 0.5


def test_model_is_independent_of_partitioning(spark):
    generator = TextGenerator(3)
    docs = create_documents(
        spark, [generator.text(10, *INSULTS[: n % 2]) for n in range(80)]
    )
    labels = create_labels(spark, [n % 2 for n in range(80)])
    model_a, model_b = (
        train_toxicity(docs.repartition(n), labels, max_examples=50) for n in (1, 5)
    )
    assert np.array_equal(model_a.terms, model_b.terms) and np.array_equal(
        model_a.weights, model_b.weights
    )
