"""Bookings joined to their sessions: the base dataset for all booking reports."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from gymfold.facts import branch_names, sessions_with_class
from gymfold.functions.clock import format_time_of_day
from gymfold.sources.database import Database

# The reporting copy's two tables, their source tables, and their bucketing columns.
BOOKINGS_BY_DAY = "reservas_por_dia"
SESSIONS_BY_DAY = "horarios_por_dia"
SOURCE_TABLES = ("reserva_clases", "horarios", "clases", "sedes", "trabajadores")
BUCKET_COLUMNS = ["fecha", "id_horario", "parte"]
# Changes from requests since the copy was built: new bookings with their sessions, and deleted ids.
ADDED_SINCE = "reservas_por_dia_nuevas"
REMOVED_SINCE = "reservas_por_dia_quitadas"


class Attendance(NamedTuple):
    """The joined ``rows``, plus a scan of roughly the same ``bookings`` for hot key detection."""

    rows: DataFrame
    bookings: DataFrame


def load_attendance(
    db: Database, day: date | None = None, *, described: bool = False
) -> Attendance:
    """Load bookings joined to sessions of known classes, optionally filtered to one day.

    If ``described`` is set, sessions must have a known branch and instructor and include both names.

    The reporting copy is preferred: it is sorted by day, so the date filter prunes both scans. If
    bookings are laid out by session instead, the day's sessions are used to prune the bookings scan.
    """
    day_filter = lit(True) if day is None else col("fecha") == day
    if has_reporting_copy(db) or has_amended_copy(db):
        session_filter = day_filter & (col("descrito") | lit(not described))
        bookings = db[BOOKINGS_BY_DAY].where(day_filter)
        joined = bookings.join(
            db[SESSIONS_BY_DAY].where(session_filter), BUCKET_COLUMNS
        ).drop("parte")
        if not has_reporting_copy(db):
            joined = _exclude_deleted_rows(
                db, joined.unionByName(db[ADDED_SINCE].where(session_filter))
            )
        return Attendance(joined, bookings)
    bookings = db["reserva_clases"]
    if day is not None:
        bookings = db.near(
            "reserva_clases", db["horarios"].where(day_filter), id_horario="id"
        )
    sessions = _sessions_with_details(db) if described else _sessions_with_times(db)
    return Attendance(bookings.join(sessions.where(day_filter), "id_horario"), bookings)


def has_reporting_copy(db: Database) -> bool:
    return db.is_up_to_date(BOOKINGS_BY_DAY, *SOURCE_TABLES)


def has_amended_copy(db: Database) -> bool:
    """Return whether the change tables cover every change since the reporting copy was built."""
    return db.is_up_to_date(ADDED_SINCE, BOOKINGS_BY_DAY, *SOURCE_TABLES)


def read_reporting_sessions(db: Database) -> DataFrame:
    """Return sessions for the reporting copy. ``descrito`` flags a known branch and instructor."""
    details = _sessions_with_details(db).selectExpr(
        "id_horario", "sede", "instructor", "true AS descrito"
    )
    return _sessions_with_times(db).join(details, "id_horario", "left")


def _exclude_deleted_rows(db: Database, df: DataFrame) -> DataFrame:
    """Filter out deleted bookings using a left join.

    Spark would push an anti-join below the bucketed join, which could introduce a shuffle.
    """
    deleted_ids = db[REMOVED_SINCE].withColumn("removed", lit(True))
    return df.join(deleted_ids, "id", "left").where(isnull("removed")).drop("removed")


def _sessions_with_times(db: Database) -> DataFrame:
    time_columns = (
        "fecha",
        format_time_of_day("hora_inicio"),
        format_time_of_day("hora_fin"),
    )
    return sessions_with_class(db, "id_sede", "id_trabajador", *time_columns)


def _sessions_with_details(db: Database) -> DataFrame:
    staff = db.keyed("trabajadores", "id_trabajador", col("nombre").alias("instructor"))
    return (
        _sessions_with_times(db)
        .join(branch_names(db), "id_sede")
        .join(staff, "id_trabajador")
    )
