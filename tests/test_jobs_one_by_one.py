"""Test that each write job's outcomes and tables match the sequential reference model."""

from __future__ import annotations

from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from gymfold import Database, open_database
from gymfold.jobs import appends, bookings, loading, maintenance, members, request_log
from gymfold.plans.loading import quarantine_table_name
from gymfold.schema import INSERTABLE, TABLES
from tests.support.club import Club
from tests.support.compare import assert_columns, assert_rows, collect_rows
from tests.support.one_by_one import SequentialModel
from tests.support.scenarios import make_edge_case_club
from tests.support.sessions import SMALL_GROUP_CONF, started

JOBS = {
    "load": loading.load_database,
    "whole log": request_log.process_request_log,
    "registration": members.register_members,
    "cancellation": bookings.cancel_bookings,
    "admission": bookings.admit_bookings,
    "statements": bookings.admit_booking_statements,
    "desk": bookings.replay_booking_desk,
    "maintenance": maintenance.schedule_maintenance,
    "pagos": appends.append_payments,
    "horarios": appends.append_sessions,
    "usuarios_membresias": appends.append_subscriptions,
}


@dataclass
class JobRuns:
    club: Club
    folder: Path
    results: dict[str, Future]

    def check(
        self, job_name: str, expected: list[dict], model: SequentialModel, *tables: str
    ) -> Database:
        """Assert that the job returned the expected rows and its output tables match the model."""
        result = self.results[job_name].result()
        assert_columns(result, JOBS[job_name])
        assert_rows(result, expected)
        db = open_database(result.sparkSession, self.folder / job_name)
        for name in tables:
            assert db[name].schema == TABLES[name].schema
            assert_rows(db[name], model.rows(name))
        return db


@pytest.fixture(
    scope="module", params=["sample", "unruly", "unruly in slices", "empty"]
)
def runs(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("jobs")
    if request.param == "unruly in slices":
        source, settings = (
            make_edge_case_club(seed=2).write(folder / "source"),
            SMALL_GROUP_CONF,
        )
    else:
        source, settings = request.getfixturevalue(request.param), {}
    jobs = {
        name: partial(job, source=source, output=folder / name)
        for name, job in JOBS.items()
    }
    with started(spark, jobs, settings) as futures:
        yield JobRuns(Club.read(source), folder, futures)


@pytest.fixture
def model(runs):
    return SequentialModel(runs.club)


def test_load_matches_model(runs):
    model = SequentialModel(Club())
    group_key = itemgetter("table_name", "outcome")
    outcomes = sorted(model.load(runs.club), key=group_key)
    summary = []
    for (name, outcome), rows in groupby(outcomes, group_key):
        ids = [row["id"] for row in rows]
        stats = {"filas": len(ids), "min_id": min(ids), "max_id": max(ids)}
        summary.append({"table_name": name, "outcome": outcome, **stats})

    db = runs.check("load", summary, model, *TABLES)
    for name in TABLES:
        quarantined = [
            row
            for row in collect_rows(db[quarantine_table_name(name)])
            for _ in range(row["filas"])
        ]
        rejected = [
            row
            for row in outcomes
            if row["table_name"] == name and row["outcome"] != "OK"
        ]
        row_key = itemgetter("id", "outcome")
        assert sorted(map(row_key, quarantined)) == sorted(map(row_key, rejected))


def test_registration_matches_model(runs, model):
    expected = [model.register(request) for request in runs.club.requests("alta")]
    runs.check(
        "registration", expected, model, "usuarios", "usuarios_membresias", "pagos"
    )


def test_cancellation_matches_model(runs, model):
    expected = [model.cancel(request) for request in runs.club.requests("cancelacion")]
    runs.check("cancellation", expected, model, "reserva_clases")


def test_admission_matches_model(runs, model):
    expected = [model.book(request) for request in runs.club.requests("reserva")]
    runs.check("admission", expected, model, "reserva_clases")


def test_booking_statements_match_model(runs, model):
    expected = model.book_statements(runs.club.requests("reserva"))
    runs.check("statements", expected, model, "reserva_clases")


def test_booking_desk_replay_matches_model(runs, model):
    expected = [
        model.serve_desk(r) for r in runs.club.requests("reserva", "cancelacion")
    ]
    runs.check("desk", expected, model, "reserva_clases")


def test_maintenance_matches_model(runs, model):
    for request in runs.club.requests("reserva"):
        model.book_with_maintenance(request)
    runs.check("maintenance", model.alerts, model, "reserva_clases", "maquinas")
