from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest
import regex

from gymfold.llm import fill_in_middle as fim
from gymfold.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import assert_rows, get_physical_plan

TEXT_FRAGMENTS = [
    *"ab <>PSM\n\r\t\0é語😀",
    "é",
    "🇪🇸",
    "👩‍👧",
    "\r\n",
    "<P",
    "M>",
    "word ",
]


def texts() -> list[str | None]:
    rng = Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 30))) for _ in range(400)
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, "a<P>b", "<S>", "ends with <M>"]


def compute_expected_fim_row(
    doc_id: int | None, text: str | None, unit: str = ".", seed: int = 1
) -> dict:
    text, units = text or "", regex.findall(f"(?s){unit}|.", text or "")
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    row = {"doc_id": doc_id, "n": len(units), "restored": text}
    if not text or regex.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return row | {
            "form": "plain",
            "prefix_chars": None,
            "middle_chars": None,
            "output": text,
        }
    row |= {"prefix_chars": len(prefix), "middle_chars": len(middle)}
    if draws[3] % 100 < 20:
        return row | {"form": "spm", "output": f"<S>{suffix}<P>{prefix}<M>{middle}"}
    return row | {"form": "psm", "output": f"<P>{prefix}<S>{suffix}<M>{middle}"}


@pytest.mark.parametrize(
    "unit", [fim.CODE_POINT, fim.GRAPHEME, fim.WORD, fim.LINE, "[a-z]+"]
)
def test_splits_on_unit_boundaries_and_round_trips(spark, unit):
    result_df = fill_in_middle(create_documents(spark, texts()), unit=unit)
    expected = [
        compute_expected_fim_row(doc_id, text, unit)
        for doc_id, text in enumerate(texts())
    ]
    assert_rows(result_df.withColumn("restored", restore_text()), expected)
    assert {row["form"] for row in expected} == {"plain", "psm", "spm"}
    assert "Exchange" not in get_physical_plan(result_df)


def test_handles_duplicate_rows_and_edge_case_ids_with_custom_seed(spark):
    rows = [
        (None, "no id here"),
        (-7, "below zero"),
        (2**62, "wide"),
        (3, "twice"),
        (3, "twice"),
    ]
    result_df = fill_in_middle(create_documents_with_ids(spark, rows), seed=9)
    assert_rows(result_df, [compute_expected_fim_row(*row, seed=9) for row in rows])


def test_form_distribution_matches_configured_percentages(spark):
    docs = create_documents(spark, ["some text"] * 4000)
    form_counts = Counter(
        collect_column(
            fill_in_middle(docs, percent=50, suffix_first_percent=50), "form"
        )
    )
    assert form_counts == pytest.approx(
        {"plain": 2000, "psm": 1000, "spm": 1000}, rel=0.1
    )
    assert set(collect_column(fill_in_middle(docs, percent=0), "form")) == {"plain"}


def test_supports_custom_sentinels(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    originals = ["a <P> is <|just|> text <|", "holds <|mid|>"] * 20
    result_df = fill_in_middle(
        create_documents(spark, originals), percent=100, sentinels=sentinels
    )
    for doc_id, row in collect_by_id(
        result_df.withColumn("text", restore_text(sentinels=sentinels))
    ).items():
        assert row["text"] == originals[doc_id]
        assert (row["form"] == "plain") == bool(doc_id % 2)


@pytest.mark.parametrize(
    "marks", [("a", "ab", "c"), ("ab", "bc", "d"), ("aa", "b", "c"), "xyx"]
)
def test_rejects_overlapping_sentinels(marks):
    with pytest.raises(ValueError, match="ambiguous"):
        Sentinels(*marks)


@pytest.mark.parametrize("options", [{"unit": "a*"}, {"percent": 101}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        fill_in_middle(create_documents(spark, ["text"]), **options)
