from __future__ import annotations

import re
from itertools import groupby

import pytest

from gymfold.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    collect_column,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import collect_rows


def create_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_contamination(
    doc_id: int, text: str | None, items: list[str | None]
) -> dict:
    ngram_index = {}
    for item_id, words in enumerate(map(words_of, items)):
        for pos in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[pos : pos + 10], set()).add(item_id)
    words, hit_positions, matched_item_ids = words_of(text), set(), set()
    for size in set(map(len, ngram_index)):
        for pos in range(len(words) - size + 1):
            if words[pos : pos + size] in ngram_index:
                hit_positions.update(range(pos, pos + size))
                matched_item_ids |= ngram_index[words[pos : pos + size]]
    spans = (
        list(span)
        for is_hit, span in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "spans": [{"start": span[0], "end": span[-1] + 1} for span in spans],
        "item_ids": sorted(matched_item_ids),
    }


@pytest.mark.parametrize("gram", [3, 7, 10])
def test_matches_brute_force_ngram_search(either_path, gram):
    generator = TextGenerator(1)
    # A two-word vocabulary produces many tied and duplicate fingerprints.
    binary_texts = [
        " ".join(generator.choices("ab", k=generator.randint(8, 30))) for _ in range(50)
    ]
    items = [generator.text(generator.randint(3, 40)) for _ in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *binary_texts[8:],
        "a " * 300,
        f"{generator.text(250_000)} {items[0]}",
    ]
    for _ in range(200):
        words = generator.choice(items).upper().split()
        start = generator.choice([0, 0, 1, 5])
        excerpt = ", ".join(words[start : start + generator.choice([8, 9, 10, 11, 40])])
        texts.append(
            generator.text(
                generator.choice([0, 3, 30]), *[excerpt] * generator.randint(1, 2)
            )
        )
    items += [*binary_texts[:8], items[0], None, "", "?!", "a " * 12, "X", "ÉtÉ straße"]
    docs_df = create_documents(either_path, texts)
    benchmark_df = create_benchmark(either_path, enumerate(items))
    actual = collect_by_id(find_contamination(docs_df, benchmark_df, gram=gram))
    assert actual == {
        doc_id: compute_expected_contamination(doc_id, text, items)
        for doc_id, text in enumerate(texts)
    }


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs_df = create_documents(
        spark, ["a b c d e", "f g h i j", "a b c d e f g h i j"]
    ).coalesce(1)
    benchmark_df = create_benchmark(spark, [(1, "a b c d e f g h i j")])
    assert collect_column(find_contamination(docs_df, benchmark_df), "n_hit") == [
        0,
        0,
        10,
    ]


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = create_documents_with_ids(
        spark, [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c")]
    )
    actual = collect_rows(
        find_contamination(
            docs_df, create_benchmark(spark, [(5, "a"), (5, "a"), (None, "b")])
        )
    )
    assert sorted((row["n_hit"], row["item_ids"]) for row in actual) == [
        (0, []),
        *[(2, [5])] * 3,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert collect_column(
        find_contamination(create_documents(spark, ["a"]), create_benchmark(spark, [])),
        "n_hit",
    ) == [0]
