from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from gymfold.llm import divergence
from gymfold.llm.divergence import source_divergence
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator
from tests.support.compare import assert_rows

DOCUMENT_SCHEMA = "text string, lang string, source string"


def compute_expected_divergence(
    rows: list[tuple], min_documents=3, smoothing=1, top_terms=200, **_
) -> list[dict]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_probabilities(counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    result = []
    for lang, source_counts in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = smoothed_probabilities(
            sum(source_counts.values(), Counter()), vocab
        )
        source_probs = {
            source: smoothed_probabilities(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_probs.items():
            pairs = {
                s: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for s, q in source_probs.items()
            }
            del pairs[source]
            overrepresented = [
                term
                for term in vocab
                if source_counts[source][term] and p[term] > lang_probs[term]
            ]
            terms = {
                term: (p[term] - lang_probs[term]) ** 2 // lang_probs[term]
                for term in overrepresented
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranking = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                group = {"lang": lang, "source": source, "part": part}
                for rank, item in enumerate(ranking, 1):
                    result.append(
                        group | {"item": item, "value": values[item], "rank": rank}
                    )
    return result


def corpus() -> list[tuple]:
    generator = TextGenerator(1)
    sources = ["hot"] * 6 + [*"abcdefg", "É", "😀", "￮", "", None]
    rows = [
        (
            generator.text(generator.randint(0, 90)),
            generator.choice(["aa", "bb", "", None]),
            source,
        )
        for source in generator.choices(sources, k=500)
    ]
    rows += [
        (generator.text(30, "Casino", "CASINO7casino"), "aa", "spam") for _ in range(9)
    ]
    return [
        *rows,
        *((text, "aa", "odd") for text in EDGE_CASE_TEXTS * 3),
        (None, "aa", "silent"),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {
            "tile_terms": 70,
            "tile_sources": 4,
            "min_documents": 2,
            "smoothing": 3,
            "top_terms": 7,
        },
    ],
    ids=["defaults", "many small tiles"],
)
def test_matches_reference_implementation(spark, options):
    result_df = source_divergence(
        spark.createDataFrame(corpus(), DOCUMENT_SCHEMA), **options
    )
    assert_rows(result_df, compute_expected_divergence(corpus(), **options))
    assert (
        result_df.where("source = 'spam' AND part = 'term' AND rank = 1").head().item
        == "casino"
    )


def test_handles_ties_empty_vocabulary_and_column_name_collisions(spark):
    rows = [
        ("only once", "xx", "a"),
        ("12 34", "xx", "b"),
        (None, "xx", "c"),
        ("a", "yy", "alone"),
    ]
    rows += [("😀 ￮ z", "zz", "a"), ("y y y", "zz", "b")] * 3
    colliding_columns = (
        f"1 AS {name}" for name in "term count part item value rank p number".split()
    )
    result_df = source_divergence(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr("*", *colliding_columns)
    )
    assert_rows(result_df, compute_expected_divergence(rows))
    tied_df = result_df.where("lang = 'zz' AND source = 'a' AND part = 'term'").orderBy(
        "rank"
    )
    assert [row.item for row in tied_df.collect()] == ["z", "￮", "😀"]
    assert [row.value for row in result_df.where("lang = 'xx'").collect()] == [0] * 6


def test_empty_input_returns_empty_result(spark):
    result_df = source_divergence(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert result_df.isEmpty() and result_df.dtypes[-2:] == [
        ("value", "bigint"),
        ("rank", "int"),
    ]


def test_probabilities_and_divergences_are_exact_for_large_counts(spark):
    count, total = 9_876_543_210_987_653, 10**16 + 1
    probability = (
        spark.range(1)
        .select(divergence._smoothed_probability(str(count), str(total), 1))
        .head()[0]
    )
    assert probability == 1 + 10**9 * (count + 1) // total
    values = divergence._divergence_matrix(
        np.array([[count, 0]]), np.array([[probability, 1]])
    )
    assert values.tolist() == [
        [0, (probability - 1) ** 2],
        [(probability - 1) ** 2 // probability, 0],
    ]
