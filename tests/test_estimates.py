"""Test that approximate reports stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from gymfold.reports import estimates
from tests.support.compare import collect_rows, run_duckdb


@pytest.fixture(params=["large enough to overflow the sketches", "unruly", "empty"])
def source(request, data_dir):
    is_small = request.param in ("unruly", "empty")
    return request.getfixturevalue(request.param) if is_small else data_dir / "sf0.1"


def keyed(rows: list[dict], *key_columns: str) -> dict[tuple, dict]:
    by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_active_members_within_error_bounds(spark, source):
    query = """
        SELECT id_sede, date_trunc('month', fecha)::DATE AS mes, count(*) AS reservas,
               count(DISTINCT id_usuario) AS usuarios
        FROM reserva_clases JOIN horarios slot ON slot.id = id_horario
        WHERE id_usuario IS NOT NULL AND id_sede IS NOT NULL
        GROUP BY CUBE (id_sede, mes) HAVING count(*) > 0
    """
    exact = keyed(run_duckdb(source, query), "id_sede", "mes")
    estimated = keyed(
        collect_rows(estimates.approx_active_members(spark, source)), "id_sede", "mes"
    )
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        assert estimated[key]["reservas"] == row["reservas"]
        assert estimated[key]["usuarios"] == pytest.approx(
            row["usuarios"], rel=0.05, abs=3
        )


def test_lead_time_percentiles_within_error_bounds(spark, source):
    query = """
        SELECT id_clase, list_sort(list(
                   floor(epoch(fecha + to_seconds(hora_inicio) - fecha_reserva))::BIGINT)) AS leads
        FROM reserva_clases JOIN horarios slot ON slot.id = id_horario
        WHERE id_clase IN (SELECT id FROM clases) GROUP BY id_clase
    """
    exact = keyed(run_duckdb(source, query), "id_clase")
    estimated = keyed(
        collect_rows(estimates.approx_booking_lead_times(spark, source)), "id_clase"
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        lead_times = exact[key]["leads"]
        assert row["reservas"] == len(lead_times)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for quantile, lead_time in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert lead_time in lead_times
            assert (
                bisect_left(lead_times, lead_time)
                <= (quantile + 0.005) * len(lead_times) + 1
            )
            assert (
                bisect_right(lead_times, lead_time)
                >= (quantile - 0.005) * len(lead_times) - 1
            )


def test_hot_spots_within_error_bounds(spark, source):
    query = """
        WITH asked AS (FROM solicitudes WHERE tipo = 'reserva')
        SELECT 'horario' AS entidad, id_horario AS id, count(*) AS n FROM asked GROUP BY ALL
        UNION ALL SELECT 'usuario', id_usuario, count(*) FROM asked GROUP BY ALL
    """
    exact = keyed(run_duckdb(source, query), "entidad", "id")
    estimated = keyed(
        collect_rows(estimates.approx_request_hot_spots(spark, source)), "entidad", "id"
    )
    total = sum(row["n"] for row in exact.values()) / 2
    hot_keys = {
        key
        for key, row in exact.items()
        if row["id"] is not None and row["n"] >= 0.002 * total
    }
    assert hot_keys <= estimated.keys()
    for key, row in estimated.items():
        assert row["id"] is not None and exact[key]["n"] >= 0.001 * total
        assert row["solicitudes"] == pytest.approx(exact[key]["n"], abs=0.001 * total)
