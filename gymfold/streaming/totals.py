"""Incremental reports that accept out-of-order data. Micro-batches upsert only changed keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window

from gymfold.facts import latest_expiry
from gymfold.functions import money
from gymfold.functions.clock import report_day
from gymfold.functions.membership import membership_state
from gymfold.operators.joins import semi_join
from gymfold.reports.classes import class_popularity
from gymfold.schema import REQUEST_LOG
from gymfold.sources.database import Database, Source
from gymfold.sources.store import Change, Output, Store
from gymfold.streaming.feed import STREAM_MAX_PATCHES, Feed, deduplicate_stream

MEMBERSHIP_STATUS = "estado_membresias"


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table with one row per ``key`` and a merge function for each value column."""

    table: str
    key: list[str]
    merge: dict[str, Callable[[str], Column]]

    def keep(
        self,
        store: Store,
        feed: Feed,
        stream_df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Merge each micro-batch's aggregates into the table, skipping replayed batches."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            db = store.current()
            if self.table not in db.version.batches:
                change = Change(replace=aggregate(batch_df), key=self.key)
            elif batch_id > db.version.batches[self.table]:
                change = Change(
                    upsert=self._merged(db, aggregate(batch_df)), key=self.key
                )
            else:
                return
            store.publish(db, {self.table: change}, {self.table: batch_id})

        return feed.run(stream_df, store, self.table, merge_batch)[self.table]

    def _merged(self, db: Database, summary_df: DataFrame) -> DataFrame:
        combined_df = semi_join(db[self.table], summary_df, *self.key).unionByName(
            summary_df
        )
        agg_exprs = (
            merge_fn(name).alias(name) for name, merge_fn in self.merge.items()
        )
        return combined_df.groupBy(*self.key).agg(*agg_exprs)


PAYMENT_TOTALS = RunningTotals(
    "totales_pagos",
    ["id_usuario"],
    {"pagos": F.sum, "total_pagado": money.total, "ultimo_pago": F.max},
)
CLASS_POPULARITY = RunningTotals(
    "reservas_por_clase", ["clase"], {"total_reservas": F.sum}
)
REQUEST_RATES = RunningTotals(
    "carga_solicitudes", ["inicio", "fin", "tipo"], {"solicitudes": F.sum}
)


def stream_payment_totals(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Maintain payment totals per member, dropping duplicates however late they arrive."""

    def aggregate_by_member(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("id_usuario").agg(
            count("*").alias("pagos"),
            money.total("monto").alias("total_pagado"),
            F.max("fecha_pago").alias("ultimo_pago"),
        )

    store = Store(spark, source, output, STREAM_MAX_PATCHES)
    payments_df = (
        feed.read(store.source, "pagos")
        .drop("metodo_pago")
        .where("id_usuario IS NOT NULL")
    )
    return PAYMENT_TOTALS.keep(
        store, feed, deduplicate_stream(payments_df), aggregate_by_member
    )


def stream_class_popularity(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Maintain booking counts per class name."""

    def count_by_class(batch_df: DataFrame) -> DataFrame:
        return class_popularity(
            spark, store.current().with_tables(reserva_clases=batch_df)
        )

    store = Store(spark, source, output, STREAM_MAX_PATCHES)
    return CLASS_POPULARITY.keep(
        store, feed, feed.read(store.source, "reserva_clases"), count_by_class
    )


def stream_request_rates(
    spark: SparkSession, source: Source, output: Output = None, *, feed: Feed = Feed()
) -> DataFrame:
    """Maintain request counts per type over one-hour windows that slide every 15 minutes."""

    def count_by_window(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(window("momento", "1 hour", "15 minutes"), "tipo")
            .count()
            .selectExpr(
                "window.start AS inicio",
                "window.end AS fin",
                "tipo",
                "count AS solicitudes",
            )
        )

    store = Store(spark, source, output, STREAM_MAX_PATCHES)
    requests_df = feed.read(store.source, REQUEST_LOG).select("seq", "tipo", "momento")
    return REQUEST_RATES.keep(
        store, feed, deduplicate_stream(requests_df), count_by_window
    )


def stream_membership_status(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    feed: Feed = Feed(),
    as_of: date | None = None,
) -> DataFrame:
    """Maintain each member's expiry date and membership status.

    Memberships can expire even when no subscriptions arrive, so the table is fully refreshed at
    startup and, unless ``as_of`` pins the date, whenever the date changes during the run.
    """
    store, last_refresh_date = Store(spark, source, output, STREAM_MAX_PATCHES), None
    expiries_df = latest_expiry(feed.read(store.source, "usuarios_membresias"))

    def refresh_and_get_state() -> Column:
        nonlocal last_refresh_date
        report_date = report_day(as_of)
        state = membership_state(col("fecha_fin"), report_date).alias(
            "estado_membresia"
        )
        if report_date != last_refresh_date:
            _refresh_membership_status(store, state)
            last_refresh_date = report_date
        return state

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        state = refresh_and_get_state()
        db = store.current()
        updates_df = (
            db["usuarios"].join(batch_df, "id").select("id", "fecha_fin", state)
        )
        store.publish(db, {MEMBERSHIP_STATUS: Change(upsert=updates_df)})

    refresh_and_get_state()
    stream_df = expiries_df.withColumnRenamed("id_usuario", "id")
    return feed.run(
        stream_df, store, MEMBERSHIP_STATUS, upsert_batch, refresh_and_get_state
    )[MEMBERSHIP_STATUS]


def _refresh_membership_status(store: Store, state: Column) -> None:
    db = store.current()
    if MEMBERSHIP_STATUS in db:
        members_df = db["usuarios"].join(db[MEMBERSHIP_STATUS], "id", "left")
    else:
        members_df = db["usuarios"].withColumn("fecha_fin", lit(None).cast("date"))
    store.publish(
        db,
        {
            MEMBERSHIP_STATUS: Change(
                replace=members_df.select("id", "fecha_fin", state)
            )
        },
    )
