"""Process bookings and cancellations together so that released seats can be rebooked.

Only persisted bookings can be cancelled, since callers receive new booking ids after the run.
Cancellations therefore never depend on booking requests and can all be evaluated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from gymfold.functions.outcomes import is_ok
from gymfold.operators.joins import union_all
from gymfold.operators.numbering import with_sequence_number
from gymfold.plans.admission import ADMISSIONS
from gymfold.plans.cancellation import CANCELLATIONS, cancelled_ids, judge_cancellations
from gymfold.plans.movements import extract_movements, enqueue_movements
from gymfold.plans.seats import judge_seats, singly
from gymfold.plans.workflow import Decision, Workflow
from gymfold.schema import BOOKING, BOOKINGS, CANCELLATION
from gymfold.sources.database import Database
from gymfold.sources.scratch import sized
from gymfold.sources.store import Change


def plan_desk(db: Database, requests: DataFrame) -> Decision:
    cancellations = sized(
        judge_cancellations(db, requests.where(CANCELLATIONS.handles))
    )
    bookings = singly(requests.where(ADMISSIONS.handles))
    evaluated = with_sequence_number(
        judge_seats(db, bookings, cancellations.where(is_ok())),
        "id",
        order=["seq"],
        where=expr(ADMISSIONS.handles) & is_ok(),
        after=db.last_id(BOOKINGS.name),
    )
    rejected = cancellations.where(~is_ok()).withColumn("tipo", lit(CANCELLATION))
    session_id = when(is_ok(), col("id_horario")).alias("id_horario")
    log = union_all([evaluated, rejected]).select(
        "seq", "tipo", is_ok().alias("aceptada"), session_id, "ocupados", "id"
    )
    new_bookings = evaluated.where(isnotnull("id")).select(*BOOKINGS.columns)
    changes = {
        BOOKINGS.name: Change(append=new_bookings, remove=cancelled_ids(cancellations))
    }
    return Decision(log, changes | enqueue_movements(db, extract_movements(evaluated)))


FRONT_DESK_WORKFLOW = Workflow(
    "mostrador", f"tipo IN ('{BOOKING}', '{CANCELLATION}')", plan_desk
)
