"""Jobs that optimise table storage layouts for their access pattern: by key or by session."""

from __future__ import annotations

import os
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, min_by

from gymfold.jobs.runner import RequestSource, read_requests
from gymfold.operators.joins import salted_lookup, union_all
from gymfold.plans.layouts import LAYOUT_KEYS, plan_layouts, plan_reporting_copy
from gymfold.schema import BOOKING, BOOKINGS, CANCELLATION, MEMBERS, REGISTRATION
from gymfold.session import run_concurrently
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.scratch import staging_scope
from gymfold.sources.store import Output, Store


def lay_out_tables(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    tables: Sequence[str] = tuple(LAYOUT_KEYS),
) -> DataFrame:
    """Bucket the growing tables for key lookups, and return a summary of the layouts.

    Later jobs preserve the layout: they read only the data their keys need, append to the buckets,
    and rewrite only buckets with updated or deleted rows. Rerunning this job is a no-op.
    """
    return _describe_layouts(ensure_key_layouts(Store(spark, source, output), tables))


def lay_out_for_reports(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Build the reporting copy of bookings and sessions, and return a summary of the layouts.

    Both tables are bucketed identically and sorted by session date, so reports join them without a
    shuffle and a daily report reads only that day's bookings. Request jobs and streams keep the copy
    current by writing to change tables, which a rerun of this job merges in. Any other change to the
    source tables, such as renaming a class, makes the copy stale, and it is ignored until that rerun.
    """
    store = Store(spark, source, output)
    db = store.current()
    with staging_scope(spark):
        plan = plan_reporting_copy(db)
        return _describe_layouts(store.publish(db, plan) if plan else db)


def fetch_rows(
    spark: SparkSession,
    source: Source,
    *,
    table: str,
    keys: DataFrame | str | os.PathLike,
) -> DataFrame:
    """Return the full stored rows that match any row of ``keys`` on all key columns.

    Duplicate keys do not produce duplicate rows, and null keys never match. Any columns can be
    used as keys, but only the table's layout keys avoid a full scan.
    """
    keys_df = (
        keys if isinstance(keys, DataFrame) else spark.read.parquet(os.fspath(keys))
    )
    return open_database(spark, source).fetch(
        table, keys_df, **{c: c for c in keys_df.columns}
    )


def look_up_requests(
    spark: SparkSession, source: Source, *, requests: RequestSource = None
) -> DataFrame:
    """Look up the stored rows that match each request's key, without applying the requests.

    A registration matches members by e-mail, a cancellation matches its booking, and a booking
    request matches all bookings for its session. ``filas`` is the match count, ``id`` is the lowest
    matching id, and ``id_usuario`` is that booking's member.
    """
    db = open_database(spark, source)
    requests_df = read_requests(db, requests)
    email = left("correo", lit(MEMBERS["correo"].max_length))
    lookup_specs = {
        REGISTRATION: (MEMBERS.name, "correo", email, lit(None).cast("long")),
        CANCELLATION: (BOOKINGS.name, "id", col("id_reserva"), col("id_usuario")),
        BOOKING: (BOOKINGS.name, "id_horario", col("id_horario"), col("id_usuario")),
    }

    def run_lookup(request_type: str) -> DataFrame:
        table, key_column, key_expr, member_id = lookup_specs[request_type]
        request_keys = requests_df.where(col("tipo") == request_type).select(
            "seq", "tipo", key_expr.alias("key")
        )
        matches = (
            db.fetch(table, request_keys, **{key_column: "key"})
            .groupBy(col(key_column).alias("key"))
            .agg(count("*"), F.min("id"), min_by(member_id, "id"))
            .toDF("key", "filas", "id", "id_usuario")
        )
        return salted_lookup(
            request_keys.distinct(),
            matches,
            "key",
            spread_by=["seq"],
            shaped_like=request_keys,
        )

    results = run_concurrently(spark, run_lookup, lookup_specs)
    return union_all(df.drop("key") for df in results).fillna({"filas": 0})


def serve_key_lookups(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Run ``lay_out_tables`` on members and bookings, then ``look_up_requests`` on the result."""
    db = ensure_key_layouts(Store(spark, source, output), [MEMBERS.name, BOOKINGS.name])
    return look_up_requests(spark, db, requests=requests)


def ensure_key_layouts(store: Store, tables: Collection[str]) -> Database:
    """Publish any missing layouts for ``tables``, and return the latest database version."""
    db = store.current()
    with staging_scope(store.spark):
        plan = plan_layouts(db, tables)
        return store.publish(db, plan) if plan else db


def _describe_layouts(db: Database) -> DataFrame:
    rows = [
        (name, ",".join(files.by or files.clustered), files.buckets)
        for name, files in db.version.tables.items()
        if files.buckets
    ]
    return db.spark.createDataFrame(
        rows, "table_name string, key_columns string, buckets long"
    )
