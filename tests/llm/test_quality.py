from __future__ import annotations

import numpy as np
import pytest

from gymfold.llm.additive import fit_additive
from gymfold.llm.quality import (
    FEATURES,
    extract_text_features,
    score_quality,
    train_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    collect_column,
    create_documents,
)


def create_labels(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, quality int")


def test_extracts_features_from_short_text(spark):
    features_by_id = collect_by_id(
        extract_text_features(
            create_documents(spark, ["Ab 12 cdef.\nab 12 cdef.\n#", None])
        )
    )
    assert features_by_id[1] == {"doc_id": 1, **dict.fromkeys(FEATURES, 0)}
    assert features_by_id[0] == pytest.approx(
        {
            "doc_id": 0,
            "capital_share": 1 / 25,
            "digit_share": 4 / 25,
            "punctuation_share": 2 / 25,
            "symbol_share": 1 / 25,
            "words": 7,
            "mean_word_length": 19 / 7,
            "longest_word": 5,
            "short_word_share": 5 / 7,
            "repeated_word_share": 3 / 7,
            "top_word_share": 2 / 7,
            "repeated_trigram_share": 1 / 7,
            "lines": 3,
            "mean_line_length": 23 / 3,
            "finished_line_share": 2 / 3,
            "repeated_line_share": 1 / 3,
        }
    )


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(1).normal(size=(4000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)
    additive, pairwise = (
        fit_additive(features[:3000], labels[:3000] * 1, n, 60) for n in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert ((pairwise.predict(features) > 0.5) == labels)[3000:].mean() > 0.95
    assert ((additive.predict(features) > 0.5) == labels)[3000:].mean() < 0.6


def test_single_feature_term_learns_interval():
    features = np.linspace(0, 1, 500)[:, None]
    model = fit_additive(
        features, (abs(features[:, 0] - 0.5) < 0.2) * 1, pairs=3, cycles=200
    )
    assert model.predict(np.array([[-9], [0.2], [0.5], [0.8]])).round().tolist() == [
        0,
        0,
        1,
        0,
    ]


def test_classifies_held_out_and_very_long_texts(spark):
    generator = TextGenerator(1)
    transforms = [
        str,
        str,
        str.upper,
        lambda t: t.replace(" ", "$$ "),
        lambda t: t[:9] * (len(t) // 9),
    ]
    texts = [
        transforms[n % 5](generator.text(generator.randint(10, 400)) + ".")
        for n in range(500)
    ]
    labels = [int(n % 5 < 2) for n in range(500)]
    corrupted_tail_text = generator.text(300) + generator.text(200_000).upper()
    docs = create_documents(spark, [*texts, corrupted_tail_text, *EDGE_CASE_TEXTS])
    model = train_quality(docs, create_labels(spark, labels[:400]))
    scores = collect_column(score_quality(docs, model), "score")
    assert [round(score) for score in scores[400:501]] == [*labels[400:], 0]
    assert scores[501] == scores[502] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    ("labels", "least"), [([], 0.5), ([None, -1], 0.5), ([1, 1], 0.9)]
)
def test_rejects_no_documents_without_negative_examples(spark, labels, least):
    docs = create_documents(spark, ["ka lo", None, "$$$"])
    model = train_quality(docs, create_labels(spark, labels))
    assert min(collect_column(score_quality(docs, model), "score")) >= least


def test_scores_equal_sigmoid_of_summed_terms(spark):
    generator = TextGenerator(8)
    texts = [
        generator.text(generator.randint(1, 60), *["#1"] * (n % 4)) for n in range(200)
    ]
    docs = create_documents(spark, texts)
    labels = [int(n % 4 + n % 3 < 3) for n in range(200)]
    model = train_quality(docs, create_labels(spark, labels), cycles=5)
    features_by_id = collect_by_id(extract_text_features(docs))
    for doc_id, score in enumerate(collect_column(score_quality(docs, model), "score")):
        margin = model.intercept
        for term in model.terms:
            values = [
                features_by_id[doc_id][FEATURES[feature]] for feature in term.features
            ]
            margin += term.table[
                tuple(sum(edges < v) for edges, v in zip(term.edges, values))
            ]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))
