"""Test that admin inserts, updates and deletes enforce schema constraints. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from gymfold import open_database
from gymfold.jobs.editing import delete_rows, insert_rows, update_rows
from gymfold.jobs.exchange import export_tables
from gymfold.jobs.lookups import store_lookup_tables
from tests.support.club import Club
from tests.support.compare import collect_values

NOW = datetime(2025, 6, 1, 8, 30)


@pytest.fixture
def edit(spark, tmp_path):
    """Return a function that runs an edit job and returns its outcomes and the updated table.

    The source data has four members, the first of whom has a payment.
    """
    club = Club()
    for email in "abcd":
        club.add("usuarios", correo=email)
    club.add("pagos", id_usuario=1)
    source = club.write(tmp_path / "in")

    def run_edit(job, table, label="cambio", **options):
        outcomes = job(
            spark, source, tmp_path / "out", label=label, table=table, **options
        )
        return outcomes, open_database(spark, tmp_path / "out")[table]

    return run_edit


def test_insert_rounds_amounts_and_defaults_missing_timestamps(spark, edit):
    amounts = [(1, 12.345), (2, 0.004), (3, 1e8), (4, None)]
    df = spark.createDataFrame(amounts, "seq long, monto double")
    for _ in range(2):
        outcomes, payments = edit(insert_rows, "pagos", rows=df, now=NOW)
    assert collect_values(outcomes, "outcome") == [
        "OK",
        "CHECK",
        "BAD_TEXT",
        "NULL_VALUE",
    ]
    assert collect_values(payments, "monto", "id") == [
        Decimal("10.00"),
        Decimal("12.35"),
    ]
    assert collect_values(payments, "fecha_pago", "id")[-1] == NOW


def test_insert_casts_strings_and_does_not_default_explicit_nulls(spark, edit):
    day = "2025-01-02"
    members = [(1, "a", day), (2, "x", None), (3, "x", day), (4, "x", day)]
    df = spark.createDataFrame(
        members, "seq long, correo string, fecha_registro string"
    )
    df = df.selectExpr("*", "'Eva' AS nombre", "'1990-01-01' AS fecha_nacimiento")
    outcomes, table = edit(insert_rows, "usuarios", rows=df)
    assert collect_values(outcomes, "outcome") == [
        "DUPLICATE",
        "NULL_VALUE",
        "OK",
        "DUPLICATE",
    ]
    assert collect_values(outcomes, "id") == [None, None, 5, None]
    assert collect_values(table, "fecha_registro", "id")[4:] == [date(2025, 1, 2)]


def test_rejected_update_leaves_row_unchanged(edit):
    assignments = {"correo": "CASE id WHEN 1 THEN 'a' WHEN 2 THEN 'a' ELSE 'x' END"}
    outcomes, members = edit(update_rows, "usuarios", where="true", values=assignments)
    assert collect_values(outcomes, "outcome", "id") == [
        "OK",
        "DUPLICATE",
        "OK",
        "DUPLICATE",
    ]
    assert collect_values(members, "correo", "id") == ["a", "b", "x", "d"]


def test_update_changes_only_matching_rows(edit):
    assignments = {"nombre": "upper(correo)", "id_sede": "IF(id = 4, 9, NULL)"}
    outcomes, members = edit(
        update_rows, "usuarios", where="id > 2", values=assignments
    )
    assert collect_values(outcomes, "outcome", "id") == ["OK", "FOREIGN_KEY"]
    assert collect_values(members, "nombre", "id") == [
        "Nombre",
        "Nombre",
        "C",
        "Nombre",
    ]


def test_delete_rejects_rows_referenced_by_foreign_key(spark, edit):
    ids = spark.createDataFrame([(1,), (2,), (2,), (9,)], "id int")
    outcomes, members = edit(delete_rows, "usuarios", ids=ids)
    assert collect_values(outcomes, "outcome", "id") == [
        "FOREIGN_KEY",
        "OK",
        "NOT_FOUND",
    ]
    assert collect_values(members, "id", "id") == [1, 3, 4]


def test_duplicate_payment_is_deleted_and_reported_once(spark, tmp_path):
    club = Club()
    for row_id in (7, 7, 8):
        club.add("pagos", id=row_id)
    options = {"label": "x", "table": "pagos", "ids": spark.range(7, 8)}
    assert delete_rows(spark, club.write(tmp_path), tmp_path, **options).collect() == [
        (7, "OK")
    ]
    assert collect_values(open_database(spark, tmp_path)["pagos"], "id", "id") == [8]


def test_lookup_tables_support_edits_export_and_constraints(spark, edit, tmp_path):
    names = [(1, "Socorrista"), (2, "x" * 101)]
    roles = spark.createDataFrame(names, "seq long, nombre_rol string")
    outcomes, _ = edit(insert_rows, "roles", "roles", rows=roles)
    assert collect_values(outcomes, "id") == [6, None]
    staff = spark.range(6, 8).selectExpr(
        "id seq", "id id_rol", "'Eva' nombre", "string(id) correo"
    )
    outcomes, _ = edit(insert_rows, "trabajadores", "personal", rows=staff)
    assert collect_values(outcomes, "outcome") == ["OK", "FOREIGN_KEY"]
    outcomes, _ = edit(delete_rows, "roles", "bajas", ids=spark.range(5, 7))
    assert collect_values(outcomes, "outcome", "id") == ["OK", "FOREIGN_KEY"]

    export_tables(spark, tmp_path / "out", tmp_path / "copy")
    usage = store_lookup_tables(spark, tmp_path / "copy").where(
        "table_name = 'roles' AND id > 3"
    )
    assert sorted(usage.collect()) == [
        ("roles", 4, "Gerente", 0),
        ("roles", 6, "Socorrista", 1),
    ]


def test_lookup_usage_includes_unknown_codes(spark, tmp_path):
    club = Club()
    for state in (2, 2, 9, None):
        club.add("maquinas", estado=state)
    usage = store_lookup_tables(spark, club.write(tmp_path), tmp_path / "out")
    expected = [("estados", 2, "En Mantenimiento", 2), ("estados", 9, None, 1)]
    assert usage.count() == 11 and sorted(usage.where("usos > 0").collect()) == expected
    assert {"roles", "estados"} <= set(
        open_database(spark, tmp_path / "out").stored_tables()
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"values": {"id": "7"}}, "id"),
        ({"values": {"apodo": "'x'"}}, "apodo"),
        ({"values": {"nombre": "'x'"}, "label": "../x"}, "label"),
    ],
)
def test_invalid_edit_fails_before_writing(edit, tmp_path, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        edit(update_rows, "usuarios", where="true", **options)
    assert not (tmp_path / "out").exists()
