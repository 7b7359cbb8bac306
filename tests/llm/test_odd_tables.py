"""Test text operators with empty input, column name conflicts, duplicate rows and null IDs."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import lit

from gymfold.llm.byte_bpe import Vocabulary, encode, round_trip
from gymfold.llm.decontamination import find_contamination
from gymfold.llm.fill_in_middle import fill_in_middle
from gymfold.llm.language import identify_language, train_language_model
from gymfold.llm.licenses import scan_licenses
from gymfold.llm.line_dedup import remove_repeated_lines
from gymfold.llm.near_dedup import near_duplicate_groups
from gymfold.llm.quality import score_quality, train_quality
from gymfold.llm.toxicity import score_toxicity, train_toxicity
from tests.support.compare import collect_rows
from tests.support.sessions import started

VOCABULARY = Vocabulary({bytes([byte]): byte for byte in range(256)})
ROWS = [
    (1, "ka lo mi", "aa"),
    (1, "ka lo mi", "aa"),
    (None, "ka", "aa"),
    (2, None, None),
]
CONFLICTING_COLUMNS = (
    "id row rest label Score terms key line lines place document kept size tokens hashes check"
    " count bucket marks n_words n_hit n_lines component_id licenses ids found token_ids decoded"
    " lang_pred bytes turn item_id a.b 0 n Form output cuts digest prefix_chars"
).split()


def labels(docs):
    query = "VALUES (1, 1, 0), (2, 0, 1), (NULL, 1, 1) t(doc_id, quality, toxic)"
    return docs.sparkSession.sql(query)


def items(docs):
    return docs.sparkSession.sql(
        "VALUES (1, 'lo mi', 2, 3) t(item_id, text, doc_id, marks)"
    )


ROW_WISE_OPERATORS = {
    "toxicity": lambda docs, **kw: score_toxicity(
        docs, train_toxicity(docs, labels(docs)), **kw
    ),
    "quality": lambda docs, **kw: score_quality(
        docs, train_quality(docs, labels(docs)), **kw
    ),
    "language": lambda docs, **kw: identify_language(
        docs, train_language_model(docs), **kw
    ),
    "licenses": scan_licenses,
    "encoding": partial(encode, vocabulary=VOCABULARY),
    "round trip": partial(round_trip, vocabulary=VOCABULARY),
    "infilling": fill_in_middle,
}
OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "lines": remove_repeated_lines,
    "contamination": lambda docs: find_contamination(docs, items(docs)),
    **ROW_WISE_OPERATORS,
}


def check(spark, name: str) -> None:
    operator = OPERATORS[name]
    base_df = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    wide_df = base_df.select(
        "*", *(lit("own").alias(column) for column in CONFLICTING_COLUMNS)
    )
    expected_df = operator(base_df)
    expected_rows = sorted(map(repr, collect_rows(expected_df)))
    assert len(expected_rows) == len(ROWS)

    actual_df = (
        operator(wide_df, keep=wide_df.columns)
        if name in ROW_WISE_OPERATORS
        else operator(wide_df)
    )
    assert (
        sorted(map(repr, collect_rows(actual_df.select(*expected_df.columns))))
        == expected_rows
    )
    if "a.b" in actual_df.columns:
        assert actual_df.select("`a.b`", "row").distinct().collect() == [("own", "own")]

    empty_df = operator(base_df.limit(0))
    assert empty_df.isEmpty() and empty_df.dtypes == expected_df.dtypes


@pytest.fixture(scope="module")
def checks(spark):
    with started(
        spark, {name: partial(check, name=name) for name in OPERATORS}
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_inputs(checks, name):
    checks[name].result()
