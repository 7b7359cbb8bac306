"""Recommend classes that each member hasn't tried yet.

The model predicts each class from all the others by ridge regression, as in Steck, "Embarrassingly
shallow autoencoders for sparse data" (WWW 2019). It only needs the co-occurrence count of each pair
of classes, which Spark computes in one pass. The model's size depends only on the class catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, struct

from gymfold.facts import count_bookings_by_member_and_class
from gymfold.functions.clock import report_day
from gymfold.operators.cooccurrence import cooccurrences
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.scratch import stage

_RIDGE_PENALTY = 100.0


def recommend_classes(
    spark: SparkSession, source: Source, *, cutoff: date | None = None, count: int = 3
) -> DataFrame:
    """Return the top ``count`` untried classes for each member who booked before ``cutoff``."""
    history_df = booking_history_before(
        open_database(spark, source), report_day(cutoff)
    )
    return _rank_recommendations(history_df, *_fit_item_weights(history_df), count)


def booking_history_before(db: Database, cutoff: date) -> DataFrame:
    """Count the bookings made before the start of ``cutoff``, per member and class."""
    cutoff_ts = lit(cutoff).cast("timestamp_ntz")
    bookings_df = db["reserva_clases"].where(col("fecha_reserva") < cutoff_ts)
    return stage(
        count_bookings_by_member_and_class(db.with_tables(reserva_clases=bookings_df))
    )


def _fit_item_weights(history_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the class ids in ascending order and the fitted item-item weight matrix."""
    pair_counts = cooccurrences(history_df, "id_usuario", "id_clase").toArrow()
    class_ids = np.unique(pair_counts["a"])
    a, b = (np.searchsorted(class_ids, pair_counts[side]) for side in ("a", "b"))
    gram = np.zeros((len(class_ids), len(class_ids)))
    gram[a, b] = gram[b, a] = pair_counts["baskets"].to_numpy()
    precision = np.linalg.inv(gram + _RIDGE_PENALTY * np.eye(len(class_ids)))
    return class_ids, -precision / np.diag(precision)


def _rank_recommendations(
    history_df: DataFrame, class_ids: np.ndarray, weights: np.ndarray, count: int
) -> DataFrame:
    # Nested so that it is pickled by value and the executors don't need the package installed.
    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tried_classes = batch["tried"].flatten()
            row_idx = batch["tried"].value_parent_indices().to_numpy()
            col_idx = np.searchsorted(class_ids, tried_classes.field("id_clase"))
            interactions = np.zeros((len(batch), len(class_ids)))
            interactions[row_idx, col_idx] = np.log1p(tried_classes.field("reservas"))
            scores = interactions @ weights
            scores[row_idx, col_idx] = -np.inf
            top_idx = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :count]
            member_idx, rank_idx = np.isfinite(
                np.take_along_axis(scores, top_idx, axis=1)
            ).nonzero()
            yield pa.record_batch(
                {
                    "id_usuario": batch["id_usuario"].take(member_idx),
                    "puesto": (rank_idx + 1).astype(np.int32),
                    "id_clase": class_ids[top_idx[member_idx, rank_idx]],
                }
            )

    return (
        history_df.groupBy("id_usuario")
        .agg(collect_list(struct("id_clase", "reservas")).alias("tried"))
        .mapInArrow(rank_batches, "id_usuario long, puesto int, id_clase long")
    )
