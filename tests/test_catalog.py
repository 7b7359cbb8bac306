"""Test the tables, views and functions registered in the SQL catalog. All people are fictional."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from gymfold.jobs.bookings import cancel_bookings
from gymfold.reports.catalog import register_catalog
from tests.support.club import Club
from tests.support.compare import get_physical_plan
from tests.support.sessions import create_session

DAY = date(2025, 6, 10)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    club = Club()
    club.add("sedes", nombre="Puerto")
    club.add("membresias", nombre="Anual")
    club.add("trabajadores", nombre="Leo")
    club.add("maquinas", id_sede=1, estado=2)
    club.add("usuarios", nombre="Eva", id_sede=1)
    club.add("usuarios", nombre="Max", fecha_registro=DAY)
    club.add("usuarios_membresias", id_usuario=1)
    for name, day, member_ids in (
        ("Remo", DAY, (1, 2)),
        ("Boxeo", date(2025, 6, 20), (1,)),
    ):
        class_id = club.add("clases", nombre=name)
        session_id = club.add(
            "horarios", id_sede=1, id_trabajador=1, id_clase=class_id, fecha=day
        )
        club.add("pagos", id_usuario=1)
        for member_id in member_ids:
            club.add("reserva_clases", id_usuario=member_id, id_horario=session_id)
    return club.write(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="module")
def session(spark, source):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    register_catalog(session, source, as_of=DAY)
    return session


def run_query(session, query: str) -> list[tuple]:
    return [tuple(row) for row in session.sql(query).collect()]


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (
            "SELECT total_pagos_usuarios(1), total_pagos_usuarios(NULL)",
            [(Decimal(20), 0)],
        ),
        (
            "SELECT estado_membres(1), estado_membres(77)",
            [("VIGENTE", "SIN MEMBRESIA")],
        ),
        ("SELECT nombre FROM usuarios WHERE total_pagos_usuarios(id) = 0", [("Max",)]),
        (
            "SELECT nombre FROM usuarios WHERE estado_membres(id) LIKE 'VIG%'",
            [("Eva",)],
        ),
        ("FROM clases_reservadas(2)", [("Remo", DAY, "09:00:00", "10:00:00")]),
        (
            f"SELECT nombre_clase FROM clases_reservadas(1) WHERE fecha > '{DAY}'",
            [("Boxeo",)],
        ),
        ("SELECT count(*) FROM usuarios, LATERAL clases_reservadas(id)", [(3,)]),
        ("SELECT nombre FROM vista_usuarios WHERE sede = 'Puerto'", [("Eva",)]),
        ("SELECT max_by(nombre, fecha_registro) FROM vista_usuarios", [("Max",)]),
        ("FROM vista_reservas_por_clase LIMIT 1", [("Remo", 2)]),
        (
            "SELECT clase FROM vista_historial_clases WHERE id_usuario = 1",
            [("Boxeo",), ("Remo",)],
        ),
        ("SELECT id FROM vista_estado_usuarios WHERE tipo_membresia = 'Anual'", [(1,)]),
        (
            "SELECT e.nombre FROM maquinas JOIN estados e ON e.id = estado",
            [("En Mantenimiento",)],
        ),
    ],
)
def test_query_returns_expected_rows(session, query, rows):
    assert run_query(session, query) == rows


@pytest.mark.parametrize(
    "query",
    [
        "SELECT total_pagos_usuarios(2)",
        "SELECT estado_membres(2)",
        "FROM clases_reservadas(2)",
        "SELECT * FROM vista_historial_clases WHERE id_usuario = 2",
        "SELECT * FROM vista_estado_usuarios WHERE id = 2",
    ],
)
def test_member_filter_is_pushed_down(session, query):
    scans = [
        line
        for line in get_physical_plan(session.sql(query)).splitlines()
        if "FileScan" in line
    ]
    member_scans = [scan for scan in scans if "id_usuario" in scan]
    assert member_scans and all(
        "EqualTo(id_usuario,2)" in scan for scan in member_scans
    )


def test_catalog_is_refreshed_after_write_job(spark, source, tmp_path):
    session = create_session(spark)
    register_catalog(session, source, as_of=DAY)
    requests = session.sql(
        "SELECT 1L seq, 'cancelacion' tipo, TIMESTAMP_NTZ '2025-06-01' momento, "
        "1L id_usuario, 1L id_reserva"
    )
    cancel_bookings(session, source, tmp_path, requests=requests)
    assert run_query(session, "SELECT id FROM reserva_clases ORDER BY id") == [
        (2,),
        (3,),
    ]
    assert run_query(session, "FROM vista_reservas_por_clase") == [
        ("Boxeo", 1),
        ("Remo", 1),
    ]
    assert run_query(session, "SELECT nombre_clase FROM clases_reservadas(1)") == [
        ("Boxeo",)
    ]
