"""Item co-occurrence counts for a small catalogue."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set


def cooccurrences(rows: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Count the ``baskets`` containing each co-occurring pair of item ids ``a <= b``.

    Instead of enumerating pairs per basket, each batch is encoded as a binary incidence matrix
    ``X``. ``X.T @ X`` gives the batch's counts, which Spark then sums. Basket and matrix sizes are
    bounded by the catalogue size, so this suits hundreds of items, not millions.
    """

    # Nested so that it is pickled by value and executors don't need the package installed.
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets = batch["items"]
            items, item_indices = np.unique(
                baskets.flatten().to_numpy(), return_inverse=True
            )
            incidence = np.zeros((len(baskets), len(items)))
            incidence[baskets.value_parent_indices().to_numpy(), item_indices] = 1
            counts = np.triu(incidence.T @ incidence).astype(np.int64)
            a, b = counts.nonzero()
            yield pa.record_batch(
                {"a": items[a], "b": items[b], "baskets": counts[a, b]}
            )

    return (
        rows.groupBy(basket_col)
        .agg(collect_set(item_col).alias("items"))
        .select("items")
        .mapInArrow(count_pairs, "a long, b long, baskets long")
        .groupBy("a", "b")
        .agg(F.sum("baskets").alias("baskets"))
    )
