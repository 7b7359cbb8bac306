"""Accept or reject multi-row bookings, such as a group or a series, atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gymfold.operators.seating import TURN
from gymfold.plans.movements import extract_movements, enqueue_movements
from gymfold.plans.seats import all_or_nothing, in_statements, judge_seats
from gymfold.plans.workflow import Decision, Workflow, append_accepted, with_new_ids
from gymfold.schema import BOOKING, BOOKINGS
from gymfold.sources.database import Database


def plan_statements(db: Database, requests: DataFrame) -> Decision:
    evaluated = all_or_nothing(judge_seats(db, in_statements(requests), None, "lote"))
    numbered = with_new_ids(db, BOOKINGS, evaluated, TURN)
    log = numbered.select(
        "seq",
        col("statement").alias("seq_lote"),
        "lote",
        "filas",
        "outcome",
        "seq_fallo",
        "id",
    )
    movements_plan = enqueue_movements(db, extract_movements(numbered))
    return Decision(log, append_accepted(BOOKINGS, numbered) | movements_plan)


STATEMENTS_WORKFLOW = Workflow("lotes", f"tipo = '{BOOKING}'", plan_statements)
