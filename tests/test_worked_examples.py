"""Small test cases with hand-computed expected results. All personal data is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gymfold import open_database
from gymfold.jobs import bookings, maintenance, request_log
from gymfold.jobs.members import register_members
from gymfold.reports.duplicates import duplicate_member_groups
from gymfold.reports.payments import payment_totals
from tests.support.club import Club
from tests.support.compare import collect_rows, collect_values

SESSION_START = datetime(2025, 6, 10, 9)


@pytest.fixture
def club() -> Club:
    """Build a club with one branch, class and plan, and three members, the first two subscribed."""
    club = Club()
    for table in ("sedes", "clases", "membresias", "usuarios", "usuarios", "usuarios"):
        club.add(table)
    for member in (1, 2):
        club.add("usuarios_membresias", id_usuario=member)
    return club


def test_unknown_method_defaults_to_cash_and_rejected_email_is_reusable(
    spark, club, tmp_path
):
    club.add("metodos_pagos", nombre="Tarjeta")
    cash_method_id = club.add("metodos_pagos", nombre="Efectivo")
    applicant = {"nombre": "Eva", "correo": "e@example.test", "metodo_pago": "tarjeta"}
    for plan in (9, 1, 1):
        club.ask("alta", id_membresia=plan, **applicant)

    result = register_members(spark, club.write(tmp_path), tmp_path / "out")
    assert collect_values(result, "message") == [
        "Error al registrar usuario: UNKNOWN_PLAN",
        "Usuario Eva registrado exitosamente con ID 4",
        "Error al registrar usuario: DUPLICATE",
    ]
    db = open_database(spark, tmp_path / "out")
    assert collect_values(db["usuarios_membresias"], "fecha_fin", "id")[-1] == date(
        2025, 7, 1
    )
    assert [tuple(row.values()) for row in collect_rows(db["pagos"])] == [
        (1, 4, Decimal("100.00"), datetime(2025, 6, 1), cash_method_id)
    ]


def test_cancellation_boundaries(spark, club, tmp_path):
    session = club.add("horarios")
    subscriber_booking, nonsubscriber_booking = (
        club.add("reserva_clases", id_usuario=m, id_horario=session) for m in (1, 3)
    )
    deadline = SESSION_START - timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    cases = [
        (99, 1, deadline, "NOT_FOUND"),
        (subscriber_booking, 2, SESSION_START, "NOT_OWNER"),
        (subscriber_booking, 1, SESSION_START, "STARTED"),
        (subscriber_booking, 1, SESSION_START - epsilon, "TOO_LATE"),
        (subscriber_booking, 1, deadline + epsilon, "TOO_LATE"),
        (subscriber_booking, None, deadline, "NO_MEMBERSHIP"),
        (nonsubscriber_booking, 3, deadline, "NO_MEMBERSHIP"),
        (subscriber_booking, 1, deadline, "OK"),
        (subscriber_booking, 2, deadline, "NOT_FOUND"),
    ]
    for booking, member, timestamp, _ in cases:
        club.ask(
            "cancelacion", id_reserva=booking, id_usuario=member, momento=timestamp
        )
    result = bookings.cancel_bookings(spark, club.write(tmp_path))
    assert collect_values(result, "outcome") == [outcome for *_, outcome in cases]


def test_rejected_requests_do_not_consume_capacity(spark, club, tmp_path):
    session = club.add("horarios", cupo_max=3)
    cases = [(1, "OK"), (1, "DUPLICATE"), (9, "FOREIGN_KEY"), (9, "FOREIGN_KEY")]
    cases += [(None, "OK"), (None, "OK"), (2, "FULL"), (1, "FULL")]
    for member, _ in cases:
        club.ask("reserva", id_usuario=member, id_horario=session)
    result = bookings.admit_bookings(spark, club.write(tmp_path))
    assert collect_values(result, "outcome") == [outcome for _, outcome in cases]


def test_booking_batch_over_capacity_is_rejected_atomically(spark, club, tmp_path):
    small = club.add("horarios", cupo_max=2)
    large = club.add("horarios")
    batches = {
        1: [(1, large), (1, small), (2, small), (3, small)],
        2: [(1, large), (2, small), (3, small)],
        3: [(2, large), (1, large)],
    }
    for batch_id, requests in batches.items():
        for member, session in requests:
            club.ask("reserva", lote=batch_id, id_usuario=member, id_horario=session)
    result = bookings.admit_booking_statements(spark, club.write(tmp_path))
    assert sorted(map(tuple, result.collect())) == [
        (1, 1, 4, "FULL", 4),
        (5, 2, 3, "OK", None),
        (8, 3, 2, "DUPLICATE", 9),
    ]


def test_maintenance_alerts_start_at_tenth_booking(spark, club, tmp_path):
    session = club.add("horarios", id_sede=1, id_clase=1)
    club.add("maquinas", id_sede=1, estado=3)
    machine = club.add("maquinas", id_sede=1, estado=1)
    for _ in range(8):
        club.add("reserva_clases", id_horario=session)
    for _ in range(3):
        club.ask("reserva", id_horario=session)
    alerts_df = maintenance.schedule_maintenance(spark, club.write(tmp_path))
    assert collect_values(alerts_df, "total_reservas") == [10, 11]
    assert collect_values(alerts_df, "id_maquina") == [machine, None]


def test_request_outcome_depends_only_on_prior_state(spark, club, tmp_path):
    session = club.add("horarios", cupo_max=1)
    booking = club.add("reserva_clases", id_usuario=3, id_horario=session)
    renewal = {"id_usuario": "3", "id_membresia": "1"}
    renewal |= {"fecha_inicio": "2025-06-01", "fecha_fin": "2025-07-01"}
    new_member_booking = ("reserva", {"id_usuario": 4, "id_horario": session})
    owner_cancellation = ("cancelacion", {"id_usuario": 3, "id_reserva": booking})
    cases = [
        (*owner_cancellation, "NO_MEMBERSHIP"),
        (*new_member_booking, "FULL"),
        (
            "insercion",
            {"tabla": "usuarios_membresias", "fila": json.dumps(renewal)},
            "OK",
        ),
        (*owner_cancellation, "OK"),
        (*new_member_booking, "FOREIGN_KEY"),
        ("alta", {}, "OK"),
        (*new_member_booking, "OK"),
        ("prueba", {}, "IGNORED"),
    ]
    for request_type, values, _ in cases:
        club.ask(request_type, **values)
    result = request_log.process_request_log(spark, club.write(tmp_path))
    assert collect_values(result, "outcome") == [outcome for *_, outcome in cases]


def test_payment_total_overflow_is_isolated_per_member(spark, club, tmp_path):
    for member, amount in ((1, "99999999.99"), (2, "99999999.99"), (2, "0.01")):
        club.add("pagos", id_usuario=member, monto=Decimal(amount))
    club["pagos"].append(club["pagos"][0])
    totals_df = payment_totals(spark, club.write(tmp_path))
    assert collect_values(totals_df, "total_pagado", "id") == [
        Decimal("99999999.99"),
        None,
        0,
    ]
    assert collect_values(totals_df, "desborde", "id") == [False, True, False]


def test_duplicate_matching_is_transitive_and_ignores_placeholders(spark, tmp_path):
    accounts = [
        ("a@example.test", "555-01", 1, 4),
        (" A@EXAMPLE.test ", "555-02", 1, 4),
        ("b@example.test", "(555) 02", 1, 4),
        ("b@example.test", None, 1, 4),
        ("é@example.test", "000", 5, 1),
        ("É@example.test", "0-0-0", 6, 1),
        (" ", "none", 7, 1),
        ("", "none", 8, 1),
        ("55501", None, 9, 1),
        (None, "055501", 10, 1),
    ]
    club = Club()
    for email, phone, *_ in accounts:
        club.add("usuarios", correo=email, telefono=phone)
    groups = sorted(duplicate_member_groups(spark, club.write(tmp_path)).collect())
    assert [row[1:] for row in groups] == [account[2:] for account in accounts]
