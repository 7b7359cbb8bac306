"""Lookup keys for the growing tables, and plans that optimize their storage layout for reads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.functions import coalesce, lit

from gymfold import attendance
from gymfold.operators.joins import salt_hot_keys, union_all
from gymfold.plans import tallies
from gymfold.plans.workflow import LOG_KEY, outcome_logs
from gymfold.schema import BOOKINGS, MACHINES, MEMBERS, SESSIONS, STAFF, SUBSCRIPTIONS
from gymfold.session import shuffle_partitions
from gymfold.sources.database import Database, copy_name
from gymfold.sources.layout import required_bucket_count
from gymfold.sources.scratch import sized, stage
from gymfold.sources.store import Change, Plan

# Each table is laid out by its first key, with a secondary copy for each additional key.
LAYOUT_KEYS = {
    MEMBERS.name: (["id"], ["correo"]),
    STAFF.name: (["id"], ["correo"]),
    SUBSCRIPTIONS.name: (["id_usuario"],),
    SESSIONS.name: (["id"],),
    BOOKINGS.name: (["id"], ["id_horario", "id_usuario"]),
    MACHINES.name: (["id"],),
}

_INCREMENTAL_OPERATIONS = {
    (BOOKINGS.name, "append"),
    (BOOKINGS.name, "remove"),
    (SESSIONS.name, "append"),
}


def plan_layouts(db: Database, tables: Collection[str]) -> Plan:
    """Plan any missing layouts needed for key lookups on ``tables`` and the outcome logs."""
    layouts = {log: (log, LOG_KEY) for log in outcome_logs(db)}
    for table in tables:
        primary, *secondary = LAYOUT_KEYS[table]
        layouts |= {table: (table, primary)} | {
            copy_name(table, keys[0]): (table, keys) for keys in secondary
        }
    plan = {
        name: Change(replace=db[table], by=keys)
        for name, (table, keys) in layouts.items()
        if name not in db or db.version.tables[name].by != keys
    }
    if BOOKINGS.name in plan or (
        BOOKINGS.name in tables and not tallies.has_seat_counts(db)
    ):
        plan |= tallies.plan_seat_counts(db)
    if MACHINES.name in plan or (
        MACHINES.name in tables and not tallies.has_machine_queue(db)
    ):
        plan |= tallies.plan_machine_queue(db)
    # A layout change doesn't modify any rows, so it must not invalidate the reporting copy.
    return (
        plan | _plan_deltas(db, {}) if plan.keys() & attendance.SOURCE_TABLES else plan
    )


def plan_reporting_copy(db: Database) -> Plan:
    """Plan co-bucketed copies of bookings and enriched sessions, unless already up to date.

    Spark can't split a bucket during a join, so hot sessions are salted, with the session row
    replicated for each salt value.
    """
    if attendance.has_reporting_copy(db):
        return {}
    stored_bookings = db[BOOKINGS.name]
    sessions = stage(attendance.read_reporting_sessions(db))
    bookings, sessions, join_keys = salt_hot_keys(
        stored_bookings, sessions, ["id_horario"], ["id"]
    )
    sessions = sessions.withColumn("parte", coalesce(*join_keys[1:], lit(0)))
    bookings = bookings.join(sessions, join_keys).select(
        "id", "id_usuario", *attendance.BUCKET_COLUMNS
    )
    num_buckets = max(
        required_bucket_count(db.spark, stored_bookings.count()),
        shuffle_partitions(db.spark),
    )
    bucket_spec = attendance.BUCKET_COLUMNS, num_buckets
    return {
        attendance.BOOKINGS_BY_DAY: Change(bookings, clustered=bucket_spec),
        attendance.SESSIONS_BY_DAY: Change(
            sessions.drop(*join_keys[1:]), clustered=bucket_spec
        ),
    }


def update_reporting_copy(db: Database, changes: Plan) -> Plan:
    """Record ``changes`` as deltas to the reporting copy so that reports can keep using it.

    Supports every operation a request can cause: adding or removing bookings, and adding sessions.
    Only the affected sessions and bookings are read. Any other change leaves the copy stale.
    """
    operations = {
        (name, operation)
        for name in changes.keys() & attendance.SOURCE_TABLES
        for operation in ("replace", "append", "upsert", "remove")
        if getattr(changes[name], operation) is not None
    }
    return (
        _plan_deltas(db, changes)
        if operations and operations <= _INCREMENTAL_OPERATIONS
        else {}
    )


def _plan_deltas(db: Database, changes: Plan) -> Plan:
    is_fresh = attendance.has_reporting_copy(db)
    if not (is_fresh or attendance.has_amended_copy(db)):
        return {}
    bookings, sessions = (
        changes.get(table.name, Change()) for table in (BOOKINGS, SESSIONS)
    )
    empty_df = db[BOOKINGS.name].limit(0)
    added = empty_df if bookings.append is None else bookings.append
    removed = empty_df if bookings.remove is None else bookings.remove
    if sessions.append is not None:
        # An orphaned booking appears in reports once a session with the referenced id is added.
        added = union_all(
            [added, db.fetch(BOOKINGS.name, sessions.append, id_horario="id")]
        )
        db = db.with_new_rows(SESSIONS.name, sessions.append)
    added = sized(added.select("id", "id_usuario", "id_horario"))
    filtered_db = db.with_tables(
        horarios=sized(db.fetch(SESSIONS.name, added, id="id_horario"))
    )
    deltas = {
        attendance.ADDED_SINCE: added.join(
            attendance.read_reporting_sessions(filtered_db), "id_horario"
        ),
        attendance.REMOVED_SINCE: removed.select("id"),
    }
    return {
        name: Change(replace=df) if is_fresh else Change(append=df)
        for name, df in deltas.items()
    }
