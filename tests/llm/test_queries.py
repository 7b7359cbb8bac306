"""Test the built-in reports on the sample corpus against reference SQL and held-out labels."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from datetime import datetime
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from gymfold.llm import queries
from tests.llm.support import (
    collect_by_id,
    collect_column,
    run_reference_query,
    normalize_vectors,
)
from tests.support.compare import assert_rows

QUERY_NAMES = sorted(
    file.stem for file in Path(queries.__file__).parent.glob("sql/*.sql")
)


@pytest.fixture(scope="module")
def corpus(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Write synthetic crawl captures and two URL lists whose rules change over time."""
    rng = Random(1)
    folder = tmp_path_factory.mktemp("crawl")
    hosts = "a.test", "www.a.test", "B.test"
    url_prefixes = [host + path for host in hosts for path in ("", "/x", "/x/y")]
    days = [datetime(2024, 1, day) for day in range(1, 29)]
    tables = {
        "captures": {
            "url": [f"https://{prefix}/z?q" for prefix in url_prefixes],
            "fetched_at": days,
        },
        "url_lists": {
            "list_name": ["spam", "review"],
            "pattern": url_prefixes,
            "action": ["block", "allow", "remove"],
            "listed_at": days,
        },
    }
    for name, choices in tables.items():
        columns = {
            column: rng.choices(values, k=120) for column, values in choices.items()
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return folder


def read_rows(folder, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def is_held_out(row: dict) -> bool:
    return zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_report_matches_reference_sql(spark, corpus, crawl, name):
    folder = crawl if name == "listed_captures" else corpus
    actual_df = getattr(queries, name)(spark, folder)
    expected = run_reference_query(folder, name)
    assert actual_df.columns == list(expected[0])
    assert_rows(actual_df, expected)


@pytest.mark.parametrize(
    ("report", "table", "truth", "answer", "accuracy"),
    [
        (queries.toxicity_scores, "labels", "toxic", "predicted", 0.9),
        (queries.quality_scores, "labels", "quality", "predicted", 0.97),
        (queries.document_languages, "documents", "lang", "lang_pred", 0.98),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus, tmp_path, report, table, truth, answer, accuracy
):
    predictions = collect_by_id(report(spark, corpus))
    labeled_rows = read_rows(corpus, table)
    assert len(predictions) == len(read_rows(corpus, "documents"))
    assert all(row["held_out"] == is_held_out(row) for row in predictions.values())
    correct = [
        predictions[row["doc_id"]][answer] == row[truth]
        for row in labeled_rows
        if is_held_out(row)
    ]
    assert sum(correct) / len(correct) >= accuracy

    relabeled_rows = [
        row | {truth: labeled_rows[0][truth]} if is_held_out(row) else row
        for row in labeled_rows
    ]
    for name, rows in (
        {"documents": read_rows(corpus, "documents")} | {table: relabeled_rows}
    ).items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_by_id(report(spark, tmp_path)) == predictions


def test_token_digests(spark, corpus):
    vocabulary = queries.load_standard_vocabulary()
    expected = []
    reference_encoding = tiktoken.Encoding(
        "ranks",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    for row in read_rows(corpus, "documents"):
        ids = reference_encoding.encode_ordinary(row["text"])
        digests = {
            "ids_sha256": sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids), **digests})
    assert collect_by_id(queries.token_digests(spark, corpus)) == {
        row["doc_id"]: row for row in expected
    }


def test_detects_license_exactly_when_notice_is_present(spark, corpus):
    actual = collect_by_id(queries.document_licenses(spark, corpus))
    for row in read_rows(corpus, "documents"):
        has_notice = any(
            phrase in row["text"].lower() for phrase in ("license", "rights reserved")
        )
        assert bool(actual[row["doc_id"]]["licenses"]) == has_notice


def test_similar_embeddings_recall_against_exact_neighbors(spark, data_dir):
    rows = read_rows(data_dir / "sf0.1", "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    nearest = np.argsort(
        -normalize_vectors(vectors)[ids % 50 == 0] @ normalize_vectors(vectors).T
    )[:, 1:6]
    expected = {
        (query_id, n)
        for query_id, neighbors in zip(ids[ids % 50 == 0], ids[nearest])
        for n in neighbors
    }
    actual_df = queries.similar_embeddings(spark, data_dir / "sf0.1").select(
        "query_id", "vec_id"
    )
    assert actual_df.count() == len(expected) and len(
        expected & set(actual_df.collect())
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    ("report", "truth", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_recall_and_precision_on_held_out_labels(
    spark, data_dir, report, truth, threshold
):
    predictions = collect_by_id(report(spark, data_dir / "sf0.1"))
    assert all(
        row["predicted"] == (row["score"] >= threshold) for row in predictions.values()
    )
    held_out_rows = filter(is_held_out, read_rows(data_dir / "sf0.1", "labels"))
    confusion_matrix = Counter(
        (row[truth], predictions[row["doc_id"]]["predicted"]) for row in held_out_rows
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.97
    )


def test_prediction_threshold_is_inclusive(spark):
    scores_df = spark.sql(
        "VALUES (1, 0.29999D), (2, 0.3D), (3, 0.49999D), (4, 0.5D) t(doc_id, score)"
    )
    assert collect_column(
        queries._to_predictions(scores_df, queries.QUALITY_THRESHOLD), "predicted"
    ) == [0, 1, 1, 1]
    assert collect_column(
        queries._to_predictions(scores_df, queries.TOXICITY_THRESHOLD), "predicted"
    ) == [0, 0, 0, 1]
