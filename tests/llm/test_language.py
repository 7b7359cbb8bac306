from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gymfold.llm.language import (
    LanguageModel,
    _hash_subwords,
    identify_language,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    collect_column,
    create_documents,
)

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "aa": "ka lo mi ren tu sha vel or din pa es ku",
    "bb": "ka lo mi ren tu sha vel or zé qui ñon gö",
    "cc": "да ни ко ра мы ст ев ол",
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def writers():
    return {
        lang: TextGenerator(seed, syllables)
        for seed, (lang, syllables) in enumerate(SYLLABLES.items())
    }


@pytest.fixture(scope="module")
def model(spark, writers):
    langs = [*writers] * 100
    rows = [(n, writers[lang].text(200), lang) for n, lang in enumerate(langs)]
    invalid_rows = [
        (None, "ka", "xx"),
        (-1, None, "yy"),
        (-2, "123", "zz"),
        (-3, "ka", None),
    ]
    return train_language_model(
        spark.createDataFrame(rows + invalid_rows, DOCUMENT_SCHEMA)
    )


def test_held_out_texts_are_identified(spark, writers, model):
    langs = [*writers] * 30
    result_df = identify_language(
        create_documents(spark, [writers[lang].text(40).upper() for lang in langs]),
        model,
    )
    assert model.languages == list(writers)
    assert collect_column(result_df, "lang_pred") == langs and all(
        collect_column(result_df, "accepted")
    )


def test_scores_are_calibrated_and_accepted_predictions_have_high_precision(
    spark, writers, model
):
    langs = [*writers] * 1000
    texts = [writers[lang].text(1 + n // 3 % 4) for n, lang in enumerate(langs)]
    result_df = identify_language(create_documents(spark, texts), model).cache()
    correct = np.array(collect_column(result_df, "lang_pred")) == langs
    accepted = np.array(collect_column(result_df, "accepted"))
    assert np.mean(collect_column(result_df, "score")) == pytest.approx(
        correct.mean(), abs=0.03
    )
    assert correct[accepted].mean() > 0.97 and correct[~accepted].mean() < 0.8
    assert 0.6 < accepted.mean() < 1


def test_rejects_unknown_scripts(spark, model):
    docs = create_documents(
        spark, ["αυτό είναι ένα κείμενο σε άλλη γλώσσα " * 50, "これは別の言語です"]
    )
    assert collect_column(identify_language(docs, model), "accepted") == [False, False]


def test_prediction_uses_full_text(spark, writers, model):
    text = f"{writers['aa'].text(20_000)} {writers['cc'].text(200_000)}"
    assert collect_column(
        identify_language(create_documents(spark, [text]), model), "lang_pred"
    ) == ["cc"]


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 — 😀"]
    rows_by_id = collect_by_id(identify_language(create_documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (rows_by_id[doc_id]["lang_pred"] != "und")
            == has_letter
            == (rows_by_id[doc_id]["score"] > 0)
        )


@pytest.mark.parametrize(("rows", "language"), [([], "und"), ([(1, "a", "aa")], "aa")])
def test_trains_on_empty_or_single_row_input(spark, rows, language):
    model = train_language_model(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert collect_column(
        identify_language(create_documents(spark, ["ka"]), model), "lang_pred"
    ) == [language]


def test_scores_are_softmax_of_averaged_subword_weights(spark, writers, model):
    texts = [writers[lang].text(length) for lang in writers for length in (1, 2, 7)]
    rows_by_id = collect_by_id(identify_language(create_documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        hashed_words = (
            _hash_subwords(pa.array([word]), len(model.seen)) for word in text.split()
        )
        buckets = [bucket for subwords in hashed_words for bucket in subwords.values]
        assert len(buckets) == 3 * (len(text.encode()) + 1)
        scale = model.sharpness * len(buckets) ** (model.growth - 1)
        exp_logits = [
            np.exp(scale * sum(float(weights[b]) for b in buckets))
            for weights in model.votes
        ]
        assert rows_by_id[doc_id]["lang_pred"] == model.languages[np.argmax(exp_logits)]
        assert rows_by_id[doc_id]["score"] == pytest.approx(
            max(exp_logits) / sum(exp_logits), rel=1e-4
        )


def test_ties_are_broken_by_language_name(spark):
    weights = np.array([[0.0, 0.0], [1.0, 1.0], [1.0, 1.0]])
    tied_model = LanguageModel(["aa", "bb", "cc"], weights, np.ones(2))
    assert collect_column(
        identify_language(create_documents(spark, ["ka lo"]), tied_model), "lang_pred"
    ) == ["bb"]
