"""Small test corpora. All texts, names and addresses in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gymfold.definitions import read_sql_definition
from tests.support.compare import collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "!!! ???",
    "nul\0byte",
    "İstanbul ÉTÉ Straße",
    "日本語のテキスト 😀",
    "no break space",
    "y" * 70_000,
    "lorem ipsum dolor sit amet. " * 45_000,
]


class TextGenerator(Random):
    """Generate synthetic text with a skewed word frequency distribution."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ren tu sha vel or din pa es ku"
    ):
        super().__init__(seed)
        parts = syllables.split()
        self.words = [
            "".join(self.choices(parts, k=1 + min(n // 8, 3))) for n in range(3000)
        ]

    def phrase(self, num_words: int) -> list[str]:
        return [
            self.words[int(len(self.words) ** self.random()) - 1]
            for _ in range(num_words)
        ]

    def text(self, num_words: int, *insertions: str) -> str:
        words = self.phrase(num_words)
        for insertion in insertions:
            words.insert(self.randint(0, len(words)), insertion)
        return " ".join(words)

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            pos = self.randrange(len(words))
            words[pos : pos + self.randint(0, 1)] = self.phrase(self.randint(0, 1))
        return " ".join(words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_with_ids(spark, enumerate(texts))


def create_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = collect_rows(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_column(df: DataFrame, name: str) -> list:
    return [row[name] for _, row in sorted(collect_by_id(df).items())]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def run_reference_query(folder: Path, name: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return (
            connection.sql(read_sql_definition("llm", name))
            .to_arrow_table()
            .to_pylist()
        )
