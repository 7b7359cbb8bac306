from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    collect_column,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import collect_rows
from tests.support.sessions import started

STAGES = dict(corpus_pipeline.STAGES)
TEXT_GENERATOR = TextGenerator(1)
HIGH_QUALITY_TEXTS = [
    f"{TEXT_GENERATOR.text(TEXT_GENERATOR.randint(40, 90))}.\n{TEXT_GENERATOR.text(40)}."
    for _ in range(80)
]
LOW_QUALITY_TEXTS = [
    TEXT_GENERATOR.text(100).upper().replace(" ", "!!! ") for _ in range(40)
]
BENCHMARK_QUESTION = TEXT_GENERATOR.text(15)
UNIQUE_LINE = f"{TEXT_GENERATOR.text(70)}."


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write high- and low-quality documents, followed by one case for each filtering stage."""
    folder = tmp_path_factory.mktemp("corpus")
    duplicate_line_text = f"{UNIQUE_LINE}\n{HIGH_QUALITY_TEXTS[0].splitlines()[1]}"
    rewrapped_text = HIGH_QUALITY_TEXTS[2].replace("\n", " ")
    contaminated_text = (
        f"{TEXT_GENERATOR.text(60)} {BENCHMARK_QUESTION}.\n{TEXT_GENERATOR.text(40)}."
    )
    texts = [
        *HIGH_QUALITY_TEXTS,
        *LOW_QUALITY_TEXTS,
        duplicate_line_text,
        HIGH_QUALITY_TEXTS[1],
        rewrapped_text,
        contaminated_text,
    ]
    tables = {
        "documents": {
            "doc_id": range(124),
            "text": texts,
            "n_chars": list(map(len, texts)),
        },
        "labels": {"doc_id": range(120), "quality": [1] * 80 + [0] * 40},
        "benchmark": {"item_id": [1], "text": [BENCHMARK_QUESTION]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return folder


def test_pipeline_applies_all_stages(spark, corpus):
    actual = collect_by_id(corpus_pipeline.run(spark, corpus))
    expected = dict(enumerate(HIGH_QUALITY_TEXTS)) | {120: UNIQUE_LINE}
    digests = {
        doc_id: sha256(text.encode()).hexdigest() for doc_id, text in expected.items()
    }
    assert {doc_id: row["decoded_sha256"] for doc_id, row in actual.items()} == digests


def test_line_dedup_updates_lengths_and_drops_only_emptied_documents(spark, corpus):
    docs = create_documents(spark, ["a\nb", "b\né", "a\n\n", "", None]).withColumn(
        "n_chars", lit(9)
    )
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, corpus)
    assert sorted(deduped_df.collect()) == [
        (0, "a\nb", 9),
        (1, "é", 1),
        (3, "", 9),
        (4, None, 9),
    ]


def test_near_dedup_keeps_one_row_per_group(spark, corpus):
    rows = [
        (5, HIGH_QUALITY_TEXTS[0]),
        (3, f"{HIGH_QUALITY_TEXTS[0]} ka"),
        (3, f"{HIGH_QUALITY_TEXTS[0]} ka"),
        (7, None),
        (8, None),
    ]
    deduped_df = corpus_pipeline.drop_near_duplicates(
        spark, create_documents_with_ids(spark, rows), corpus
    )
    assert collect_column(deduped_df, "doc_id") == [3, 7, 8]


def check_odd_table(spark, corpus, name: str) -> None:
    rows = [
        *enumerate([*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS]),
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, UNIQUE_LINE),
        (0, HIGH_QUALITY_TEXTS[0]),
    ]
    extra_columns = [
        "score",
        "rest",
        "row",
        "kept",
        "n_removed",
        "n_hit",
        "hit_id",
        "packed_ids",
        "a.b",
    ]
    docs = create_documents_with_ids(spark, rows).select(
        "*", *(lit("own").alias(column) for column in extra_columns)
    )
    result_df, empty_df = (
        STAGES[name](spark, df, corpus) for df in (docs, docs.limit(0))
    )
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
    actual = collect_rows(result_df)
    assert {row["doc_id"] for row in actual} >= {None, *range(80)}
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs.dtypes
        assert {row[column] for row in actual for column in extra_columns} == {"own"}


@pytest.fixture(scope="module")
def checks(spark, corpus):
    jobs = {name: partial(check_odd_table, corpus=corpus, name=name) for name in STAGES}
    with started(spark, jobs) as futures:
        yield futures


@pytest.mark.parametrize("name", STAGES)
def test_stage_preserves_clean_rows_and_columns_with_edge_case_input(checks, name):
    checks[name].result()
