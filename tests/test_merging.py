"""Test merging duplicate member accounts. All personal data is synthetic."""

from __future__ import annotations

from datetime import date

from gymfold import open_database
from gymfold.jobs.members import merge_duplicate_members
from gymfold.plans.merging import REMOVED_ACCOUNTS, REMOVED_BOOKINGS
from tests.support.club import Club


def test_merge_reassigns_related_rows_to_lowest_member_id(spark, tmp_path):
    club = Club()
    contacts = (
        ("a", None),
        (" A", "5-5"),
        ("b", "55"),
        ("c", None),
        ("d", "7"),
        ("e", "7"),
    )
    for email, phone in contacts:
        club.add("usuarios", correo=email, telefono=phone)
    for member, year in ((1, 2025), (3, 2026), (4, 2027)):
        club.add("usuarios_membresias", id_usuario=member, fecha_fin=date(year, 6, 1))
    bookings = (2, 8), (1, 8), (3, 8), (2, None), (3, None), (4, 8), (4, 8), (None, 8)
    for member, session in bookings:
        club.add("reserva_clases", id_usuario=member, id_horario=session)
    for row_id, member, amount in ((1, 2, 10), (1, 2, 10), (2, 1, -3), (3, 99, 5)):
        club.add("pagos", id=row_id, id_usuario=member, monto=amount)

    source = club.write(tmp_path)
    output = tmp_path / "out"
    for _ in range(2):
        assert sorted(merge_duplicate_members(spark, source, output).collect()) == [
            (1, 3, 2, 3, 2, 2, 7, date(2026, 6, 1)),
            (5, 2, 0, 0, 0, 0, 0, None),
        ]
    db = open_database(spark, output)

    def get_member_ids_by_row(table: str) -> dict:
        return dict(db[table].select("id", "id_usuario").collect())

    assert db.version.number == 1
    assert dict(db["usuarios"].select("id", "correo").collect()) == {
        1: "a",
        4: "c",
        5: "d",
    }
    assert dict(db[REMOVED_ACCOUNTS].collect()) == {2: 1, 3: 1, 6: 5}
    assert get_member_ids_by_row("usuarios_membresias") == {1: 1, 2: 1, 3: 4}
    assert get_member_ids_by_row("reserva_clases") == {
        1: 1,
        4: 1,
        5: 1,
        6: 4,
        7: 4,
        8: None,
    }
    assert get_member_ids_by_row(REMOVED_BOOKINGS) == {2: 1, 3: 3}
    assert get_member_ids_by_row("pagos") == {1: 1, 2: 1, 3: 99}
