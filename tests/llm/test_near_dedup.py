from __future__ import annotations

import numpy as np
import pytest

from gymfold.llm import near_dedup
from gymfold.llm.near_dedup import min_max_signatures, near_duplicate_groups
from gymfold.llm.ragged import RaggedArray
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column,
    create_documents,
    find_connected_components,
    create_documents_with_ids,
)
from tests.support.compare import assert_rows


def compute_expected_components(texts: list[str | None], percent: int) -> list[dict]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[start : start + 5]) for start in range(max(len(w) - 4, bool(w)))}
        for w in words
    ]
    shingle_index = {
        shingle: index for index, shingle in enumerate(set().union(*shingle_sets))
    }
    incidence = np.zeros((len(shingle_sets), len(shingle_index)), np.float32)
    for row, shingles in zip(incidence, shingle_sets):
        row[[shingle_index[shingle] for shingle in shingles]] = 1
    overlap = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    adjacency = (overlap > 0) & (
        100 * overlap >= percent * (sizes + sizes[:, None] - overlap)
    )
    edges = np.argwhere(adjacency).tolist()
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in find_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def make_near_duplicate_corpus() -> list[str | None]:
    """Build clusters of successively edited copies and templated texts with similarity near the threshold."""
    generator = TextGenerator(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a  b\tc",
        "A b c",
        "a b c d",
        "É",
        "é",
    ]
    for _ in range(6):
        cluster = [generator.text(generator.randint(60, 200))]
        for _ in range(45):
            cluster.append(
                generator.edited(generator.choice(cluster), generator.randint(0, 5))
            )
        texts += cluster
    template = generator.text(70)
    texts += [
        f"{template} {generator.text(generator.randint(1, 25))}" for _ in range(80)
    ]
    generator.shuffle(texts)
    return texts


def test_groups_match_brute_force_comparison(either_path):
    texts = make_near_duplicate_corpus()
    result_df = near_duplicate_groups(create_documents(either_path, texts), percent=85)
    assert_rows(result_df, compute_expected_components(texts, 85))


def test_threshold_is_inclusive(spark):
    sizes = {"a": (24, 20), "b": (25, 20)}
    texts = [
        " ".join(f"{c}{n}" for n in range(size)) for c in sizes for size in sizes[c]
    ]
    assert collect_column(
        near_duplicate_groups(create_documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_large_cluster_of_near_duplicates_requires_few_verifications(
    spark, monkeypatch
):
    generator = TextGenerator(2)
    pair_counts = []
    original_similar_pairs = near_dedup.similar_pairs
    base_text = generator.text(150)
    texts = [generator.edited(base_text, generator.randint(0, 5)) for _ in range(1500)]

    def similar_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(near_dedup, "similar_pairs", similar_pairs_spy)
    assert_rows(
        near_duplicate_groups(create_documents(spark, texts), percent=85),
        compute_expected_components(texts, 85),
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (3, "a"),
        (3, "b"),
        (9, "b"),
        (7, "c"),
        (7, "c"),
    ]
    result_df = near_duplicate_groups(create_documents_with_ids(spark, rows))
    components = {None: None, 4: 3, 3: 3, 9: 3, 7: 7}
    expected = [
        {"doc_id": n, "component_id": components[n], "kept": n == components[n]}
        for n, _ in rows
    ]
    assert_rows(result_df.drop("n_shingles"), expected)


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    """Two 12-element sets that share 8 elements have a Jaccard similarity of 1/2."""
    values = np.random.default_rng(1).integers(0, 2**64, (3000, 16), np.uint64)
    left_signatures, right_signatures = (
        min_max_signatures(
            RaggedArray.of_sizes(part.ravel(), np.full(len(part), 12)), 32
        )
        for part in (values[:, :12], values[:, 4:])
    )
    matches = left_signatures == right_signatures
    assert [matches[:32].mean(), matches[32:].mean()] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )
    assert (matches[:32] & matches[32:]).mean() == pytest.approx(
        8 / 16 * 7 / 15, abs=0.01
    )


def test_rejects_non_percentage_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        near_duplicate_groups(create_documents(spark, []), percent=0.8)
