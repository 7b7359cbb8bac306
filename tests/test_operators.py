"""Test the operators against plain Python, with and without splitting large groups into slices."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, combinations_with_replacement
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from gymfold.operators.components import connected_components
from gymfold.operators.cooccurrence import cooccurrences
from gymfold.operators.intervals import overlap_counts, overlapping_pairs
from gymfold.operators.numbering import with_sequence_number
from gymfold.operators.running import count_of, max_of, sum_of, with_running_totals
from tests.support.compare import assert_rows, collect_rows
from tests.support.sessions import SMALL_GROUP_CONF, create_session

LARGE_INT = 2**62


@pytest.fixture(params=[{}, SMALL_GROUP_CONF], ids=["whole groups", "slices"])
def either_path(request, spark):
    return create_session(spark, request.param)


def frame(spark, rows: list[dict]):
    shuffled = Random(0).sample(rows, len(rows))
    return spark.createDataFrame(pa.Table.from_pylist(shuffled))


def test_running_totals(either_path):
    rng, groups = Random(1), defaultdict(list)
    for i in range(600):
        key = rng.choice([("a", 1)] * 4 + [(None, 1), ("a", None), ("b", i)])
        values = [row["value"] for row in groups[key] if row["value"] is not None]
        timestamp = datetime(2025, 1, 1) + timedelta(microseconds=i // 100 * 700)
        groups[key].append(
            {"name": key[0], "part": key[1], "at": timestamp, "id": LARGE_INT + i}
            | {"value": rng.choice([None, *range(-5, i)]), "earlier": len(groups[key])}
            | {"sum": sum(values), "high": max(values, default=None)}
        )
    expected = [row for rows in groups.values() for row in rows]
    totals_df = with_running_totals(
        frame(either_path, expected).select("name", "part", "at", "id", "value"),
        ["name", "part"],
        ["at", "id"],
        earlier=count_of(),
        sum=sum_of("value"),
        high=max_of("value"),
    )
    assert_rows(totals_df.drop("at"), expected)


def test_sequence_numbers_are_contiguous_across_partitions(spark):
    rows = [
        {"seq": n**3 - 500, "wanted": [True, True, False, None][n % 4]}
        for n in range(400)
    ]
    expected_ids = iter(range(LARGE_INT + 1, LARGE_INT + 400))
    expected = [
        row | {"id": next(expected_ids) if row["wanted"] else None} for row in rows
    ]
    spark = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    numbered_df = with_sequence_number(
        frame(spark, rows), "id", order=["seq"], where=col("wanted"), after=LARGE_INT
    )
    assert len(numbered_df.inputFiles()) == 8
    assert_rows(numbered_df, expected)


def test_sequence_number_raises_on_overflow(spark):
    with pytest.raises(OverflowError):
        with_sequence_number(
            spark.range(2), "serial", order=["id"], where=lit(True), after=2**63 - 2
        )


def test_overlaps(either_path):
    rng, rows = Random(2), []
    for i in range(150):
        start = rng.randrange(60)
        room = rng.choice([0, 0, i % 9])
        end = start + rng.randint(1, 4)
        rows.append({"room": room, "id": i, "start": start, "end": end})
    expected_pairs = [
        {"room": a["room"], "earlier": a["id"], "later": b["id"], "length": length}
        for a, b in combinations(sorted(rows, key=lambda row: row["start"]), 2)
        if a["room"] == b["room"]
        and (length := min(a["end"], b["end"]) - b["start"]) > 0
    ]
    overlaps = Counter(
        pair[side] for pair in expected_pairs for side in ("earlier", "later")
    )
    args = (frame(either_path, rows), ["room"], "id", "start", "end")
    assert_rows(overlapping_pairs(*args), expected_pairs)
    expected_counts = [row | {"overlaps": overlaps[row["id"]]} for row in rows]
    assert_rows(overlap_counts(*args), expected_counts)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = range(LARGE_INT, LARGE_INT + 300)
    star = range(-80, 0)
    cycle = range(3)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in star),
        (0, 1),
        (1, 2),
        (2, 0),
        (9, 9),
    ]
    components_df = connected_components(
        frame(spark, [{"a": a, "b": b} for a, b in edges * 2])
    )
    components = defaultdict(set)
    for row in collect_rows(components_df):
        components[row["component"]].add(row["node"])
    assert sorted(components.values(), key=len) == [set(cycle), set(star), set(chain)]
    assert all(label == min(nodes) for label, nodes in components.items())


def test_cooccurrences(spark):
    rng = Random(3)
    item_ids = [-1, 5, 6, LARGE_INT, LARGE_INT + 1]
    baskets = [rng.choices(item_ids, k=rng.randint(1, 4)) for _ in range(80)]
    rows = [
        {"basket": n, "item": item} for n, items in enumerate(baskets) for item in items
    ]
    counts = Counter(
        p for b in baskets for p in combinations_with_replacement(sorted(set(b)), 2)
    )
    expected = [{"a": a, "b": b, "baskets": count} for (a, b), count in counts.items()]
    spark = create_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    assert_rows(cooccurrences(frame(spark, rows), "basket", "item"), expected)
