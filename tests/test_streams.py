"""Test that streams match batch results across micro-batch boundaries, restarts and replays."""

from __future__ import annotations

import shutil
import time
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from gymfold import open_database
from gymfold.reports.closing import CLOSING_DAY
from gymfold.schema import REQUEST_LOG, TABLES
from gymfold.streaming import requests, totals
from gymfold.streaming.feed import Feed
from tests.support.club import Club, write_inbox_file
from tests.support.compare import assert_rows, collect_values
from tests.support.one_by_one import SequentialModel
from tests.support.scenarios import make_edge_case_club
from tests.support.sessions import create_session, started

STREAMS = {
    "whole log": (partial(requests.stream_request_log, more_to_come=True), REQUEST_LOG),
    "maintenance": (requests.stream_schedule_maintenance, REQUEST_LOG),
    "admission": (requests.stream_admit_bookings, REQUEST_LOG),
    "cancellation": (requests.stream_cancel_bookings, REQUEST_LOG),
    "registration": (requests.stream_register_members, REQUEST_LOG),
    "running_payment_totals": (totals.stream_payment_totals, "pagos"),
    "running_class_popularity": (totals.stream_class_popularity, "reserva_clases"),
    "request_rates": (totals.stream_request_rates, REQUEST_LOG),
    "running_membership_status": (
        partial(totals.stream_membership_status, as_of=CLOSING_DAY),
        "usuarios_membresias",
    ),
}


def await_version(spark, output: Path, min_version: int, stream_future: Future) -> None:
    deadline = time.monotonic() + 120
    while open_database(spark, output).version.number < min_version:
        if stream_future.done() or time.monotonic() > deadline:
            break
        time.sleep(0.2)


def run_with_a_crash(spark, source: Path, folder: Path, name: str):
    """Stream three files, simulating a crash and restart after the second is published.

    For requests and payments, the last file also contains late-arriving duplicates.
    """
    job, table = STREAMS[name]
    club = Club.read(source)
    rows = club.requests() if table == REQUEST_LOG else club[table]
    late_duplicates = rows[::5] if table in (REQUEST_LOG, "pagos") else []
    batch_size = len(rows) // 3
    feed = Feed(folder / "inbox", files_per_batch=1)
    write_inbox_file(feed.inbox, 0, table, rows[:batch_size])
    write_inbox_file(feed.inbox, 1, table, rows[batch_size : 2 * batch_size])
    job(spark, source, folder / "before", feed=feed)

    def ignore_last_commit(directory: str, _names: list[str]) -> list[str]:
        return ["1", ".1.crc"] if directory.endswith("commits") else []

    # Omit the second micro-batch's commit file from the checkpoint so that Spark replays it.
    shutil.copytree(folder / "before", folder / "after", ignore=ignore_last_commit)
    write_inbox_file(feed.inbox, 2, table, rows[2 * batch_size :] + late_duplicates)
    return job(spark, source, folder / "after", feed=feed), open_database(
        spark, folder / "after"
    )


@pytest.fixture(scope="module")
def linked(tmp_path_factory) -> Path:
    club = make_edge_case_club(seed=4, follow_ups=True)
    club.ask("prueba", seq=2**62)
    return club.write(tmp_path_factory.mktemp("linked"))


@pytest.fixture(scope="module")
def runs(spark, unruly, linked, tmp_path_factory):
    run = partial(run_with_a_crash, source=unruly)
    jobs = {
        n: partial(run, folder=tmp_path_factory.mktemp("stream"), name=n)
        for n in STREAMS
    }
    jobs["whole log"] = partial(jobs["whole log"], source=linked)
    with started(spark, jobs) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "kinds", "apply", "tables"),
    [
        ("admission", ["reserva"], SequentialModel.book, ["reserva_clases"]),
        ("cancellation", ["cancelacion"], SequentialModel.cancel, ["reserva_clases"]),
        (
            "registration",
            ["alta"],
            SequentialModel.register,
            ["usuarios", "usuarios_membresias", "pagos"],
        ),
        (
            "maintenance",
            ["reserva"],
            SequentialModel.book_with_maintenance,
            ["maquinas"],
        ),
    ],
)
def test_requests_are_applied_exactly_once_in_order(
    runs, unruly, name, kinds, apply, tables
):
    club = Club.read(unruly)
    model = SequentialModel(club)
    outcomes = [apply(model, request) for request in club.requests(*kinds)]
    result, db = runs[name].result()
    assert_rows(result, model.alerts if name == "maintenance" else outcomes)
    for table in tables:
        assert_rows(db[table], model.rows(table))
    # One version for the table layouts and one per file. The replayed micro-batch adds none.
    assert db.version.number == 4


def test_late_request_is_processed_in_arrival_order(spark, tmp_path):
    club = Club()
    session = club.add("horarios", cupo_max=1)
    for _ in range(2):
        club.ask("reserva", id_horario=session)
    feed = Feed(tmp_path / "inbox", files_per_batch=1)
    for file_index, request in enumerate(reversed(club.requests())):
        write_inbox_file(feed.inbox, file_index, REQUEST_LOG, [request])
    result = requests.stream_admit_bookings(spark, club.write(tmp_path), feed=feed)
    assert collect_values(result, "outcome") == ["FULL", "OK"]


def test_memberships_expire_without_new_input(spark, tmp_path):
    club = Club()
    club.add(
        "usuarios_membresias",
        id_usuario=club.add("usuarios"),
        fecha_fin=date(2025, 8, 1),
    )
    run = partial(
        totals.stream_membership_status, spark, club.write(tmp_path), tmp_path / "out"
    )
    for as_of, status in ((date(2025, 6, 1), "VIGENTE"), (date(2025, 8, 2), "VENCIDA")):
        assert collect_values(run(as_of=as_of), "estado_membresia", "id") == [status]


def test_active_stream_updates_membership_status_on_date_change(
    spark, tmp_path, monkeypatch
):
    club = Club()
    spark = create_session(spark)
    output = tmp_path / "out"
    club.add(
        "usuarios_membresias",
        id_usuario=club.add("usuarios"),
        fecha_fin=date(2025, 8, 1),
    )
    run_stream = partial(totals.stream_membership_status, feed=Feed(every="1 second"))
    monkeypatch.setattr(totals, "report_day", lambda _: date(2025, 6, 1))
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(run_stream, spark, club.write(tmp_path), output)
        await_version(spark, output, 2, stream_future)
        monkeypatch.setattr(totals, "report_day", lambda _: date(2025, 8, 2))
        await_version(spark, output, 3, stream_future)
        for query in spark.streams.active:
            query.stop()
    assert collect_values(stream_future.result(), "estado_membresia", "id") == [
        "VENCIDA"
    ]


def test_empty_inbox_returns_empty_table(spark, empty, tmp_path):
    result = totals.stream_payment_totals(spark, empty, feed=Feed(tmp_path))
    assert result.columns == ["id_usuario", "pagos", "total_pagado", "ultimo_pago"]
    assert result.isEmpty()
