"""Test that request log results do not depend on batch boundaries and alerts can be backfilled."""

from __future__ import annotations
from functools import partial

import pytest

from gymfold import open_database
from gymfold.jobs.bookings import cancel_bookings, replay_booking_desk
from gymfold.jobs.maintenance import catch_up_maintenance, close_booking_desk
from gymfold.jobs.request_log import process_request_log
from gymfold.schema import LINKED_REQUEST_LOG, REQUEST_LOG, TABLES
from gymfold.streaming.feed import Feed
from gymfold.streaming.requests import stream_request_log
from tests.support.club import Club, write_inbox_file
from tests.support.compare import assert_rows, collect_values
from tests.support.one_by_one import SequentialModel
from tests.support.scenarios import make_edge_case_club
from tests.support.sessions import started, watched


def small_club() -> Club:
    """Build a club with three members and a short request log.

    A books a one-seat session and cancels. B and C request it in one batch, then B books it
    alone. Finally, A and C book a larger session in one batch.
    """
    club = Club()
    a, b, c = (club.add("usuarios") for _ in range(3))
    club.add("usuarios_membresias", id_usuario=a)
    one_seat, nine_seats = (
        club.add("horarios", cupo_max=n, id_clase=1) for n in (1, 9)
    )
    club.add("clases")
    club.ask("reserva", id_usuario=a, id_horario=one_seat)
    club.ask("cancelacion", id_usuario=a, id_reserva=1)
    for member, session, batch_id in (
        (b, one_seat, 1),
        (c, one_seat, 1),
        (b, one_seat, None),
    ):
        club.ask("reserva", id_usuario=member, id_horario=session, lote=batch_id)
    for member in (a, c):
        club.ask("reserva", id_usuario=member, id_horario=nine_seats, lote=2)
    return club


def interleaved_batch_club() -> Club:
    """Build a club with two same-batch bookings for one seat, separated by another request."""
    club = Club()
    session = club.add("horarios", cupo_max=1)
    for request_type in ("reserva", "prueba", "reserva"):
        club.ask(request_type, id_horario=session, lote=1)
    return club


def stream_log(spark, club: Club, folder, cuts: tuple[int, ...]):
    feed = Feed(folder / "inbox", files_per_batch=1)
    for file_index, (start, end) in enumerate(zip((0, *cuts), (*cuts, None))):
        write_inbox_file(
            feed.inbox, file_index, REQUEST_LOG, club.requests()[start:end]
        )
    result = stream_request_log(
        spark, club.write(folder), folder / "out", feed=feed, threshold=3
    )
    return result, open_database(spark, folder / "out")


def catch_up_with_the_desk(spark, source, folder):
    """Replay bookings from half of the log, apply cancellations, then backfill maintenance."""
    log_df = open_database(spark, source)[REQUEST_LOG]
    split_seq = Club.read(source).requests()[250]["seq"]
    replay_booking_desk(
        spark, source, folder, requests=log_df.where(log_df.seq < split_seq)
    )
    cancel_bookings(spark, source, folder)
    db_before = open_database(spark, folder)
    alerts_by_run = [catch_up_maintenance(spark, folder, folder) for _ in range(2)]
    return split_seq, alerts_by_run, db_before, open_database(spark, folder)


def apply_given_log(spark, source, log: str):
    with watched(spark) as metrics:
        result = process_request_log(spark, source, requests=source / f"{log}.parquet")
    return result, len(metrics.jobs())


SPLIT_POINTS = [(), (1, 3, 6)]


@pytest.fixture(scope="module")
def linked(tmp_path_factory):
    return make_edge_case_club(seed=5, requests=700, follow_ups=True).write(
        tmp_path_factory.mktemp("log")
    )


@pytest.fixture(scope="module")
def runs(spark, linked, unruly, sample, tmp_path_factory):
    make_dir = partial(tmp_path_factory.mktemp, "run")
    jobs = {
        c: partial(stream_log, club=small_club(), folder=make_dir(), cuts=c)
        for c in SPLIT_POINTS
    }
    interleaved_club = interleaved_batch_club()
    jobs["row by row"] = partial(
        stream_log, club=interleaved_club, folder=make_dir(), cuts=(1, 2)
    )
    jobs["at once"] = partial(
        process_request_log, source=interleaved_club.write(make_dir())
    )
    for log in (REQUEST_LOG, LINKED_REQUEST_LOG):
        jobs[log] = partial(apply_given_log, source=sample, log=log)
    jobs["closed desk"] = partial(close_booking_desk, source=unruly)
    jobs["linked"] = partial(process_request_log, source=linked, output=linked / "out")
    jobs["catch up"] = partial(catch_up_with_the_desk, source=unruly, folder=make_dir())
    with started(spark, jobs) as futures:
        yield futures


def test_maintenance_backfill_emits_historical_alerts_idempotently(runs, unruly):
    club, (split_seq, alerts_by_run, db_before, db_after) = (
        Club.read(unruly),
        runs["catch up"].result(),
    )
    model = SequentialModel(club)
    for request in club.requests("reserva", "cancelacion"):
        if request["seq"] < split_seq:
            (
                model.book_with_maintenance
                if request["tipo"] == "reserva"
                else model.cancel
            )(request)
    for alerts_df in alerts_by_run:
        assert_rows(alerts_df, model.alerts)
    assert_rows(db_after["maquinas"], model.rows("maquinas"))
    assert model.alerts and db_after.version.number == db_before.version.number + 1
    assert (
        db_after.version.tables["reserva_clases"]
        == db_before.version.tables["reserva_clases"]
    )


def test_interleaved_request_ends_booking_batch_in_streaming_and_batch_modes(runs):
    for result in (runs["row by row"].result()[0], runs["at once"].result()):
        assert collect_values(result, "outcome") == ["OK", "IGNORED", "FULL"]


def test_sample_log_with_follow_ups_matches_sequential_model(runs, sample):
    club = Club.read(sample, LINKED_REQUEST_LOG)
    assert_rows(
        runs[LINKED_REQUEST_LOG].result()[0],
        SequentialModel(club).apply_log(club.requests()),
    )


def test_small_log_runs_fewer_than_100_spark_jobs(runs):
    assert runs[REQUEST_LOG].result()[1] < 100


def test_close_booking_desk_emits_maintenance_alerts(runs, unruly):
    club = Club.read(unruly)
    model = SequentialModel(club)
    for request in club.requests("reserva", "cancelacion"):
        (model.book_with_maintenance if request["tipo"] == "reserva" else model.cancel)(
            request
        )
    assert_rows(runs["closed desk"].result(), model.alerts)
