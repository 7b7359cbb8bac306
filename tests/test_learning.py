"""Test that the models beat their baselines on holdout months and use no data after the cutoff."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest

from gymfold import open_database
from gymfold.learning import closing
from gymfold.learning.segments import FEATURE_COLUMNS
from tests.support.compare import collect_rows, run_duckdb
from tests.support.sessions import started

MODELS = {
    "renewal": closing.predict_renewal,
    "demand": closing.forecast_session_demand,
    "classes": closing.recommend_classes,
    "segments": closing.segment_members,
}

# Per-table filters that select the rows available at each model's cutoff date.
CUTOFF_FILTERS = {
    "renewal": {
        "usuarios": "fecha_registro <= '2025-03-31'",
        "usuarios_membresias": "fecha_inicio <= '2025-03-31'",
        "reserva_clases": "fecha_reserva < '2025-04-01'",
        "pagos": "fecha_pago < '2025-04-01'",
    },
    "demand": {
        "reserva_clases": "id_horario IN (SELECT id FROM sessions WHERE fecha < '2025-04-01')"
    },
    "classes": {"reserva_clases": "fecha_reserva < '2025-03-01'"},
}


def run(spark, model, source) -> list[dict]:
    return collect_rows(model(spark, source))


def run_without_the_future(spark, name: str, source) -> list[dict]:
    db = open_database(spark, source)
    db["horarios"].createTempView("sessions")
    filtered = {
        table: db[table].where(condition)
        for table, condition in CUTOFF_FILTERS[name].items()
    }
    return run(spark, MODELS[name], db.with_tables(**filtered))


@pytest.fixture(scope="module")
def sources(data_dir, unruly, empty):
    return {"history": data_dir / "sf0.1", "unruly": unruly, "empty": empty}


@pytest.fixture(scope="module")
def results(spark, sources):
    history = sources["history"]
    jobs = {"backtests": partial(run, model=closing.model_backtests, source=history)}
    for dataset, source in sources.items():
        for name, model in MODELS.items():
            jobs[name, dataset] = partial(run, model=model, source=source)
    jobs |= {
        (n, "blind"): partial(run_without_the_future, name=n, source=history)
        for n in CUTOFF_FILTERS
    }
    with started(spark, jobs) as futures:
        yield futures


@pytest.fixture(params=["history", "unruly", "empty"])
def tables(request) -> str:
    return request.param


def get_backtest_result(results, model: str) -> dict:
    return next(row for row in results["backtests"].result() if row["modelo"] == model)


def test_renewal_predictions(results, sources, tables):
    query = """
        WITH due AS (
            SELECT id_usuario AS id, max(fecha_fin) AS expiry FROM usuarios_membresias
            WHERE fecha_inicio <= '2025-03-31' AND id_usuario IN (SELECT id FROM usuarios)
            GROUP BY ALL HAVING expiry BETWEEN '2025-04-01' AND '2025-04-30'
        )
        SELECT *, EXISTS (FROM usuarios_membresias WHERE id_usuario = due.id
                          AND fecha_fin > expiry AND fecha_inicio <= expiry + 30) AS renewed
        FROM due ORDER BY id
    """
    expiring = run_duckdb(sources[tables], query)
    scored = sorted(results["renewal", tables].result(), key=lambda row: row["id"])
    assert [(r["id"], r["fecha_fin"]) for r in scored] == [
        (r["id"], r["expiry"]) for r in expiring
    ]
    assert all(0 <= row["probabilidad"] <= 1 for row in scored)
    if tables == "history":
        probabilities = np.array([row["probabilidad"] for row in scored])
        renewed = np.array([row["renewed"] for row in expiring])
        auc = (
            np.sign(probabilities[renewed, None] - probabilities[~renewed]).mean() + 1
        ) / 2
        assert auc >= 0.7
        assert abs(probabilities.mean() - renewed.mean()) <= 0.05
        assert get_backtest_result(results, "renovacion")["valor"] == pytest.approx(
            auc, abs=1e-4
        )


def test_demand_forecast(results, sources, tables):
    query = """
        SELECT id, fecha <= '2025-05-31' AS held, booked,
               cupo_max * sum(booked) FILTER (fecha < '2025-04-01') OVER ()
                        / sum(cupo_max) FILTER (fecha < '2025-04-01') OVER () AS naive
        FROM (SELECT *, (SELECT count(*) FROM reserva_clases
                         WHERE id_horario = horarios.id) AS booked
              FROM horarios)
        QUALIFY fecha >= '2025-04-01' ORDER BY id
    """
    sessions = run_duckdb(sources[tables], query)
    forecasts = sorted(results["demand", tables].result(), key=lambda row: row["id"])
    assert [row["id"] for row in forecasts] == [row["id"] for row in sessions]
    assert all(0 <= row["prevision"] < np.inf for row in forecasts)
    if tables == "history":
        holdout = [
            row | forecast for row, forecast in zip(sessions, forecasts) if row["held"]
        ]
        mae, baseline_mae = (
            np.mean([abs(row[prediction_col] - row["booked"]) for row in holdout])
            for prediction_col in ("prevision", "naive")
        )
        assert mae <= 0.8 * baseline_mae
        reported = get_backtest_result(results, "demanda")
        assert (reported["valor"], reported["base"]) == pytest.approx(
            (mae, baseline_mae)
        )


def test_recommendations(results, sources, tables):
    query = """
        SELECT id_usuario, id_clase, min(fecha_reserva) < '2025-03-01' AS tried
        FROM reserva_clases JOIN horarios slot ON slot.id = id_horario
        WHERE id_usuario IN (SELECT id FROM usuarios) AND id_clase IN (SELECT id FROM clases)
        GROUP BY ALL
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for row in run_duckdb(sources[tables], query):
        (train if row["tried"] else holdout)[row["id_usuario"]].add(row["id_clase"])
    for row in results["classes", tables].result():
        recommended[row["id_usuario"]][row["id_clase"]] = row["puesto"]
    member_counts = Counter(
        class_id for class_ids in train.values() for class_id in class_ids
    )
    by_popularity = sorted(
        member_counts, key=lambda class_id: (-member_counts[class_id], class_id)
    )

    assert recommended.keys() <= train.keys()
    hits = baseline_hits = 0
    for member, class_ids in train.items():
        candidates = [
            class_id for class_id in by_popularity if class_id not in class_ids
        ]
        assert recommended[member].keys() <= set(candidates)
        assert sorted(recommended[member].values()) == [1, 2, 3][: len(candidates)]
        hits += len(holdout[member] & recommended[member].keys())
        baseline_hits += len(holdout[member] & set(candidates[:3]))
    if tables == "history":
        assert hits >= 1.5 * baseline_hits
        reported = get_backtest_result(results, "recomendacion")
        assert reported["valor"] / reported["base"] == pytest.approx(
            hits / baseline_hits
        )


def test_segments(results, sources, tables):
    query = """
        SELECT ln(1 + (SELECT count(*) FROM reserva_clases WHERE id_usuario = member.id)),
               ln(1 + (SELECT greatest(sum(monto), 0) FROM (SELECT DISTINCT * FROM pagos)
                       WHERE id_usuario = member.id)),
               greatest(0, DATE '2025-05-31' - coalesce(
                   (SELECT max(fecha_reserva)::DATE FROM reserva_clases
                    WHERE id_usuario = member.id),
                   fecha_registro))
        FROM usuarios member ORDER BY id
    """
    expected = np.array(
        [list(row.values()) for row in run_duckdb(sources[tables], query)]
    )
    members = sorted(results["segments", tables].result(), key=lambda row: row["id"])
    features = np.array([[row[name] for name in FEATURE_COLUMNS] for row in members])
    np.testing.assert_allclose(features, expected)
    if members:
        segments = np.array([row["segmento"] for row in members])
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        clusters = [scaled[segments == segment_id] for segment_id in range(5)]
        assert set(segments) == set(range(5))
        assert (
            sum(((c - c.mean(axis=0)) ** 2).sum() for c in clusters)
            <= 0.4 * (scaled**2).sum()
        )


@pytest.mark.parametrize("name", CUTOFF_FILTERS)
def test_no_data_leakage_from_rows_after_cutoff(results, name):
    full, filtered = (
        results[name, dataset].result() for dataset in ("history", "blind")
    )
    assert Counter(tuple(r.values()) for r in filtered) == Counter(
        tuple(r.values()) for r in full
    )
