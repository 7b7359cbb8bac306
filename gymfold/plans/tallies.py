"""Small derived tables that let a batch avoid scanning all of a session's bookings or all machines.

Each is used only while it is at least as recent as its source table. A job that updates only the
source leaves the derived table stale, and the next stream rebuilds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnotnull, lit, sequence, xxhash64

from gymfold.operators.joins import union_all
from gymfold.operators.running import with_row_number
from gymfold.schema import BOOKINGS, MACHINE_ACTIVE, MACHINES
from gymfold.sources.database import Database
from gymfold.sources.scratch import sized
from gymfold.sources.store import Change, Plan

# Net change in booking count per session and run.
SEAT_COUNTS = "plazas_ocupadas"
# Each branch's active machines in selection order, and the number already dequeued.
MACHINE_QUEUE = "cola_maquinas"
MACHINES_TAKEN = "maquinas_tomadas"

_POSITIONS_PER_SEGMENT = 64


def has_seat_counts(db: Database) -> bool:
    return db.is_up_to_date(SEAT_COUNTS, BOOKINGS.name)


def plan_seat_counts(db: Database) -> Plan:
    counts = sized(_sum_by_session(db[BOOKINGS.name].withColumn("taken", lit(1))))
    return {SEAT_COUNTS: Change(replace=counts, by=["id_horario"])}


def seats_taken(db: Database, df: DataFrame) -> DataFrame:
    """Return the booking count, ``taken``, for each session referenced in ``df``."""
    return _sum_by_session(db.fetch(SEAT_COUNTS, df, id_horario="id_horario"))


def update_seat_counts(db: Database, changes: Plan) -> Plan:
    """Plan seat count deltas for appended and removed bookings, if the counts are up to date."""
    change = changes.get(BOOKINGS.name)
    if change is None or not has_seat_counts(db):
        return {}
    deltas = []
    if change.append is not None:
        deltas.append(change.append.withColumn("taken", lit(1)))
        db = db.with_new_rows(BOOKINGS.name, change.append)
    if change.remove is not None:
        deltas.append(
            db.fetch(BOOKINGS.name, change.remove, id="id").withColumn("taken", lit(-1))
        )
    return {SEAT_COUNTS: Change(append=_sum_by_session(union_all(deltas)))}


def _sum_by_session(df: DataFrame) -> DataFrame:
    return df.groupBy("id_horario").agg(F.sum("taken").alias("taken"))


def has_machine_queue(db: Database) -> bool:
    return db.is_up_to_date(MACHINES_TAKEN, MACHINES.name)


def active_machines(db: Database) -> DataFrame:
    machines = db.keyed(MACHINES.name, "id_maquina", "id_sede", "estado")
    return machines.where(col("estado") == MACHINE_ACTIVE)


def plan_machine_queue(db: Database) -> Plan:
    ranked = with_row_number(active_machines(db), ["id_sede"], ["id_maquina"], "place")
    queue = sized(
        ranked.withColumn(
            "tramo", _segment_key(expr(f"place DIV {_POSITIONS_PER_SEGMENT}"))
        )
    )
    empty_offsets = queue.selectExpr("id_sede", "place AS gone").limit(0)
    return {
        MACHINE_QUEUE: Change(queue, by=["tramo"]),
        MACHINES_TAKEN: Change(empty_offsets),
    }


def next_machines(db: Database, df: DataFrame) -> DataFrame:
    """Return each branch's next active machines, at least one per row of ``df`` if available."""
    demand = df.groupBy("id_sede").count().join(db[MACHINES_TAKEN], "id_sede", "left")
    demand = sized(demand.where(isnotnull("id_sede")).fillna({"gone": 0}))
    bounds = (
        expr(f"({position}) DIV {_POSITIONS_PER_SEGMENT}")
        for position in ("gone + 1", "gone + count")
    )
    segments = demand.withColumn("n", explode(sequence(*bounds)))
    queued = db.fetch(MACHINE_QUEUE, segments, tramo=_segment_key(col("n")))
    available = queued.join(demand, "id_sede").where("place > gone")
    return available.select(*active_machines(db).columns)


def advance_machine_queue(db: Database, dequeued: DataFrame) -> Plan:
    counts = union_all(
        [db[MACHINES_TAKEN], dequeued.select("id_sede", lit(1).alias("gone"))]
    )
    return {
        MACHINES_TAKEN: Change(
            counts.groupBy("id_sede").agg(F.sum("gone").alias("gone"))
        )
    }


def _segment_key(segment_index: Column) -> Column:
    return xxhash64("id_sede", segment_index)
