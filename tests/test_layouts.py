"""Test that tables bucketed by key return the same rows, with I/O that scales with key count.

All members and their emails are synthetic test data.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from gymfold import open_database
from gymfold.jobs.editing import delete_rows, insert_rows, update_rows
from gymfold.jobs.layouts import fetch_rows, lay_out_for_reports, lay_out_tables
from gymfold.operators.joins import union_all
from gymfold.quality.checks import check_unique
from gymfold.reports.catalog import register_catalog
from gymfold.session import BUCKET_ROWS, GROUP_LIMIT
from gymfold.sources import layout
from gymfold.sources.store import Change, Store
from tests.support.compare import collect_values
from tests.support.sessions import create_session, started, watched

LAYOUT_CONF = {BUCKET_ROWS: 10_000, GROUP_LIMIT: 20_000}
MEMBERS = 10_000
SESSIONS = 10_000
BOOKINGS = 40_000
DAY = date(2025, 7, 9)


def make_history(spark, empty: Path, folder: Path, times: int) -> Path:
    """Write a bucketed dataset where session 0 has a third of bookings and no session is full."""
    store = Store(spark, empty, folder)
    db = store.current()

    def make_change(name: str, row_count: int, *exprs: str) -> dict:
        return {
            name: Change(
                union_all([db[name], spark.range(row_count).selectExpr("id", *exprs)])
            )
        }

    plan_exprs = "CAST(1 AS DECIMAL(10, 2)) precio", "30 duracion_dias"
    member_exprs = "'Eva' nombre", "md5(string(id)) || '@example.test' correo"
    session_exprs = (
        "0L id_sede",
        "0L id_clase",
        "0L id_trabajador",
        "0 hora_inicio",
        "1000000 cupo_max",
    )
    date_expr = "DATE '2025-07-01' + int(id % 200) fecha"
    booking_exprs = (
        f"id % {MEMBERS * times} id_usuario",
        "if(id % 3 = 0, 0, id DIV 4) id_horario",
    )
    changes = [
        *(
            make_change(name, 1, "'Uno' nombre")
            for name in ("sedes", "clases", "trabajadores")
        ),
        make_change("membresias", 1, *plan_exprs),
        make_change("usuarios", MEMBERS * times, *member_exprs),
        make_change(
            "usuarios_membresias",
            MEMBERS * times,
            "id id_usuario",
            "DATE '2030' fecha_fin",
        ),
        make_change("horarios", SESSIONS * times, *session_exprs, date_expr),
        make_change(
            "reserva_clases",
            BOOKINGS * times,
            *booking_exprs,
            "TIMESTAMP_NTZ '2025' fecha_reserva",
        ),
        make_change("maquinas", 5000 * times, "0L id_sede", "1L estado"),
    ]
    store.publish(
        db, {name: change for entry in changes for name, change in entry.items()}
    )
    lay_out_tables(spark, folder, folder)
    return folder


def make_request_batch(db, batch_index: int, times: int):
    """Build ten requests of each type, with keys spread across the tables' key ranges."""
    key_expr = f"(id % 30 * 331 + {batch_index}) * {times}"
    requests = db.spark.range(
        30 * batch_index, 30 * batch_index + 30, numPartitions=1
    ).selectExpr(
        "id seq",
        "array('reserva', 'cancelacion', 'alta')[id % 3] tipo",
        "TIMESTAMP_NTZ '2025-06-01' momento",
        f"{key_expr} id_usuario",
        f"if(id % 30 = 3, 0, {key_expr}) id_horario",
        f"{key_expr} + id % 4 * {MEMBERS * times} id_reserva",
        f"md5(string(if(id % 2 = 0, {key_expr}, -id))) || '@example.test' correo",
        *("'Leo' nombre", "DATE '2000' fecha_nacimiento", "0L id_membresia"),
    )
    return union_all([db["solicitudes"], requests])


@pytest.fixture(scope="module")
def histories(spark, empty, tmp_path_factory) -> dict[int, Path]:
    folders = {scale: tmp_path_factory.mktemp("history") for scale in (1, 10)}
    jobs = {
        n: partial(make_history, empty=empty, folder=folders[n], times=n)
        for n in folders
    }
    with started(spark, jobs, LAYOUT_CONF) as futures:
        return {scale: future.result() for scale, future in futures.items()}


@pytest.fixture
def session(spark):
    return create_session(spark, LAYOUT_CONF)


def test_bloom_filters_skip_reads_for_missing_emails(session, histories):
    def measure_lookup(ids: range) -> tuple[int, int]:
        ids_df = session.range(ids.start, ids.stop, ids.step, 1)
        keys = ids_df.selectExpr("md5(string(id)) || '@example.test' AS correo")
        matches = fetch_rows(session, histories[10], table="usuarios", keys=keys)
        with watched(session) as tracker:
            match_count = len(matches.collect())
        return match_count, tracker.rows_read() - len(ids)

    assert measure_lookup(range(-500, 0)) == (0, 0)
    match_count, rows_read = measure_lookup(range(0, 10 * MEMBERS, 5000))
    assert match_count == 20 and rows_read < 10 * MEMBERS / 30


def test_fetch_handles_keys_over_pushdown_limit_and_edge_cases(session, histories):
    fetch = partial(fetch_rows, session, histories[1], table="reserva_clases")
    many_keys = session.range(0, 2 * layout.MAX_PUSHED_KEYS + 9, 2).selectExpr(
        "int(id) AS id"
    )
    assert collect_values(
        fetch(keys=many_keys.union(many_keys)), "id", "id"
    ) == collect_values(many_keys, "id", "id")
    assert fetch(keys=session.sql("VALUES (NULL), (-1) t(id_horario)")).isEmpty()
    assert (
        fetch(keys=session.sql("SELECT 7 AS id_usuario")).count() == BOOKINGS / MEMBERS
    )
    special_char_keys = session.createDataFrame(
        [("it's \\ é\0",), ("",)], "correo string"
    )
    assert fetch(table="usuarios", keys=special_char_keys).isEmpty()


def test_edits_rewrite_only_affected_buckets(session, histories, tmp_path):
    options = {"source": histories[10], "output": tmp_path, "table": "reserva_clases"}
    delete_rows(session, **options, label="a", ids=session.range(1, 300_001, 30_000))
    update_rows(
        session, **options, label="b", where="id = 50", values={"id_horario": "7500"}
    )
    insert_rows(
        session, **options, label="c", rows=session.sql("SELECT 1 seq, 7500 id_horario")
    )
    before, after = (
        open_database(session, folder) for folder in (histories[10], tmp_path)
    )
    for name in ("reserva_clases", *after.copies("reserva_clases")):
        old_paths, new_paths = (
            set(db.version.tables[name].paths) for db in (before, after)
        )
        assert len(old_paths) == 40 and 1 <= len(old_paths - new_paths) <= 11
        assert after[name].count() == 10 * BOOKINGS - 9
    matches = after.fetch(
        "reserva_clases", session.sql("VALUES (12), (7500) t(n)"), id_horario="n"
    )
    assert collect_values(matches, "id", "id") == [49, 50, 30_002, 10 * BOOKINGS]


def test_incremental_uniqueness_check_reads_only_new_keys(session, histories, tmp_path):
    store = Store(session, histories[1], tmp_path)
    db = store.publish(store.current(), {})
    duplicate = (
        db["usuarios"].where("id = 5").withColumn("id", db["usuarios"].id + MEMBERS)
    )
    store.publish(db, {"usuarios": Change(append=duplicate)})
    with watched(session) as tracker:
        violations = check_unique(session, tmp_path, since=1).collect()
    assert (
        violations == [("usuarios", MEMBERS + 5, "correo", 5)]
        and tracker.rows_read() < MEMBERS / 10
    )


def test_bucket_count_grows_with_table_size(spark, empty):
    store = Store(create_session(spark, {BUCKET_ROWS: 100}), empty, max_patches=2)
    db, bucket_counts = store.current(), []
    for start, end in (
        (0, 0),
        (0, 150),
        (150, 700),
        (700, 701),
        (701, 702),
        (702, 703),
    ):
        db = store.publish(
            db, {"ids": Change(append=spark.range(start, end), by=["id"])}
        )
        bucket_counts.append(db.version.tables["ids"].buckets)
    assert bucket_counts == [1, 1, 1, 8, 8, 8]
    assert collect_values(db["ids"], "id", "id") == list(range(703))


@pytest.fixture(scope="module")
def reporting(spark, histories, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("reporting")
    lay_out_for_reports(
        create_session(spark, {GROUP_LIMIT: 20_000}), histories[10], folder
    )
    return folder


def test_register_catalog_triggers_no_spark_jobs(session, sample):
    with watched(session) as tracker:
        register_catalog(session, sample)
    assert not tracker.jobs()
