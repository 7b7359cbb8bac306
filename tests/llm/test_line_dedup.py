from __future__ import annotations

import re
from itertools import combinations

import pytest
from pyspark.sql.functions import collect_set, explode, lit, sequence

from gymfold.llm import line_dedup, prefix_filter
from gymfold.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_column,
    create_documents,
    create_documents_with_ids,
)
from tests.support.compare import assert_rows, get_physical_plan, collect_rows


def compute_expected_line_dedup(texts: list[str | None], percent: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept_lines = []
        n_nonblank = 0
        for line in lines:
            tokens = frozenset(line.lower().encode().split())
            if not (
                tokens
                and any(
                    100 * len(tokens & s) >= percent * len(tokens | s) for s in seen
                )
            ):
                kept_lines.append(line)
            seen.add(tokens)
            n_nonblank += bool(tokens)
        counts = {"n_lines": n_nonblank, "n_removed": len(lines) - len(kept_lines)}
        rows.append(
            {"doc_id": doc_id, "text": text and "\n".join(kept_lines), **counts}
        )
    return rows


def make_repeated_lines_corpus() -> list[str | None]:
    generator = TextGenerator(1)
    lines = [
        generator.text(generator.choice([1, 2, 4, 5, 9, 20, 60, 900]))
        for _ in range(150)
    ]
    for _ in range(900):
        lines.append(
            generator.edited(
                f"{generator.choice(lines)}    ", generator.randint(0, 3)
            ).strip()
        )
    lines += ["", " ", "\r"] * 20
    texts = ("\n".join(generator.choices(lines, k=n % 9)) for n in range(300))
    return [*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize("percent", [55, 80])
def test_removes_line_iff_similar_to_earlier_line(either_path, percent):
    texts = make_repeated_lines_corpus()
    result_df = remove_repeated_lines(
        create_documents(either_path, texts), percent=percent
    )
    assert_rows(result_df, compute_expected_line_dedup(texts, percent))


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    """Sharing 4 of 5 tokens meets the threshold; 3 of 4 does not. Removed lines still match later ones."""
    texts = ["a b c d\n\nD C B A a\n", "a b c d e\nx y z", "b c d e\nx y z w\n "]
    result_df = remove_repeated_lines(create_documents(spark, texts))
    assert collect_column(result_df, "text") == ["a b c d\n\n", "x y z", "x y z w\n "]


def test_whitespace_is_ignored_in_matching_and_preserved_in_output(spark):
    texts = ["  a\tb  c \r", "a b c", " a b c", "a b\fc ", "a  b c", "a b"]
    result_df = remove_repeated_lines(create_documents(spark, texts))
    assert collect_column(result_df, "text") == [texts[0], "", "", "", "", "a b"]


def test_handles_long_lines_and_large_line_counts(spark):
    words = [f"w{n}" for n in range(60_000)]
    texts = [" ".join(words), " ".join(words[9000:]), "\n".join(words * 2)]
    result_df = remove_repeated_lines(create_documents(spark, texts))
    assert collect_column(result_df, "text") == [texts[0], "", "\n".join(words)]


def test_removes_similar_lines_at_any_position_in_long_document(spark):
    lines = [" ".join(f"{letter}{n}" for letter in "abcde") for n in range(200)]
    duplicate_positions = {0, 63, 64, 127, 199}
    earlier_text = "\n".join(f"{lines[n]} more" for n in duplicate_positions)
    result_df = remove_repeated_lines(
        create_documents(spark, [earlier_text, "\n".join(lines)])
    )
    kept_lines = (line for n, line in enumerate(lines) if n not in duplicate_positions)
    assert collect_column(result_df, "text") == [earlier_text, "\n".join(kept_lines)]


def test_large_cluster_of_similar_lines_requires_few_verifications(spark, monkeypatch):
    generator = TextGenerator(2)
    pair_counts = []
    original_similar_pairs = line_dedup.similar_pairs
    base_text = generator.text(60)
    texts = [generator.edited(base_text, generator.randint(1, 8)) for _ in range(3000)]

    def similar_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(line_dedup, "similar_pairs", similar_pairs_spy)
    assert_rows(
        remove_repeated_lines(create_documents(spark, texts)),
        compute_expected_line_dedup(texts, 80),
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_lines_missed_by_small_samples_are_not_paired_with_entire_cluster(
    spark, monkeypatch
):
    pair_counts = []
    original_candidate_pairs = line_dedup.candidate_pairs
    texts = [f"a b c d e f g h w{n}" for n in range(6000)]

    def candidate_pairs_spy(*args):
        pair_counts.append(original_candidate_pairs(*args).count())
        return original_candidate_pairs(*args)

    monkeypatch.setattr(line_dedup, "candidate_pairs", candidate_pairs_spy)
    result_df = remove_repeated_lines(create_documents(spark, texts))
    assert collect_column(result_df, "n_removed") == [0] + [1] * (len(texts) - 1)
    assert sum(pair_counts) < len(texts)


@pytest.mark.parametrize("percent", [55, 80, 100])
def test_size_bands_prune_pairs_without_dropping_size_compatible_ones(spark, percent):
    sizes_df = spark.range(1, 50).toDF("size")
    positions = explode(sequence(lit(0), prefix_filter.prefix_length(percent) - 1))
    entries_df = sizes_df.withColumn("position", positions).select(
        "*", prefix_filter.reach(percent)
    )
    banded_df = prefix_filter.explode_size_bands(entries_df, percent)
    rows = (
        banded_df.groupBy(entries_df.columns)
        .agg(collect_set("band").alias("bands"))
        .collect()
    )
    pairs = list(combinations(rows, 2))
    pruned_pairs = [(a, b) for a, b in pairs if set(a.bands).isdisjoint(b.bands)]
    assert not any(a.size <= b.reach and b.size <= a.reach for a, b in pruned_pairs)
    assert len(pruned_pairs) > len(pairs) / 3
    assert max(len(row.bands) for row in rows) <= 2


def test_lines_match_across_size_band_boundaries(spark):
    """Each line has one match, with the largest size difference the threshold allows."""
    generator = TextGenerator(3)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for size in [*range(10, 200, 5)] * 15:
        tokens = generator.sample(words, size)
        texts += generator.sample([" ".join(tokens), " ".join(tokens[size // 5 :])], 2)
    result_df = remove_repeated_lines(create_documents(spark, texts))
    assert collect_column(result_df, "n_removed") == [0, 1] * (len(texts) // 2)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a\nb"), (1, "a\nb"), (None, "b"), (2, "c\nd"), (2, "d\ne")]
    result_df = remove_repeated_lines(create_documents_with_ids(spark, rows))
    actual = sorted(row["text"] for row in collect_rows(result_df))
    assert actual in (["a", "a", "b", "c", "d\ne"], ["a", "a", "b", "c\nd", "e"])


def test_plan_has_no_python_udfs_or_per_row_frequency_table(spark, staged_plans):
    docs = spark.range(9).selectExpr("id AS doc_id", "concat('a b ', id) AS text")
    plans = get_physical_plan(remove_repeated_lines(docs)) + "".join(staged_plans)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)
    assert "Subquery" in plans and "AS levels" not in plans
