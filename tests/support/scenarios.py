"""Generate small random club datasets with a high rate of edge cases and invalid data.

All names, emails, phone numbers and malformed strings are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.support.club import Club

# Consecutive IDs of this size collide when cast to double.
_LARGE_INT = 2**60
_NAMES = [
    "Ana",
    "ana",
    "",
    " ",
    "Ñu 😀",
    "é" * 51,
    "é" * 100,
    "x" * 99 + "   ",
    "y" * 101,
    None,
]
_PHONES = [
    "555 0100",
    "(555) 01-00",
    "555-0101",
    "000",
    "",
    "1" * 15 + "  ",
    "2" * 16,
    None,
    None,
]
_AMOUNTS = ["10.00"] * 8 + ["25.50", "0.00", "-5.00", "99999999.99"]
_CLOSING_DATE = date(2025, 5, 31)


def make_edge_case_club(
    seed: int, requests: int = 420, follow_ups: bool = False
) -> Club:
    builder = _ScenarioBuilder(seed)
    builder.add_catalogues()
    builder.add_people()
    builder.add_activity()
    builder.add_requests(requests)
    if follow_ups:
        builder.make_follow_ups()
    for rows in builder.club.tables.values():
        builder.shuffle(rows)
    return builder.club


class _ScenarioBuilder(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.club = Club()

    def link(self, table: str, nullable: bool = True) -> int | None:
        """Return a foreign key: usually valid (a third hit the first ID), else null or orphaned."""
        ids = [row["id"] for row in self.club[table]]
        draw = self.random()
        if draw < 0.06 and nullable:
            return None
        if draw < 0.14:
            return max(ids) + self.randint(1, 3)
        return ids[0] if draw < 0.45 else self.choice(ids)

    def mostly(self, default, edge_cases: list):
        return default if self.random() < 0.75 else self.choice(edge_cases)

    def day(self, min_offset: int, max_offset: int) -> date:
        return _CLOSING_DATE + timedelta(days=self.randint(min_offset, max_offset))

    def moment(self, day: date) -> datetime:
        minutes = self.choice([0, 530, 540, 550])
        offset = timedelta(minutes=minutes, microseconds=self.mostly(0, [1]))
        return datetime.combine(day, time()) + offset

    def contact(self) -> dict:
        email = f"p{self.randint(1, 45)}@example.test"
        email_variants = [
            email.upper(),
            f" {email}",
            email.ljust(103),
            email.ljust(100),
            "",
            None,
        ]
        return {
            "nombre": self.mostly("Eva", _NAMES),
            "correo": self.mostly(email, email_variants),
            "telefono": self.mostly(f"555 {self.randint(200, 260)}", _PHONES),
            "id_sede": self.link("sedes"),
        }

    def add_catalogues(self) -> None:
        for name in ("Club Almirén", "Club Almirén", "CLUB ALMIRÉN", "z" * 101):
            self.club.add("sedes", nombre=name)
        for name in (
            "Pedal Volcán",
            "Pedal Volcán",
            "Pedal Volcán ",
            "Ámbar",
            "Zumba",
            "Yoga",
        ):
            self.club.add("clases", nombre=name)
        for name, price, days in (
            ("Cumbre", 300, 30),
            ("Cumbre", 90, 7),
            ("Gratis", 0, 365),
        ):
            self.club.add(
                "membresias", nombre=name, precio=Decimal(price), duracion_dias=days
            )
        for name in ("Tarjeta", "Efectivo", "Tarjeta", "Efectivo"):
            self.club.add("metodos_pagos", nombre=name)

    def add_people(self) -> None:
        for member_id in (-3, 0, *range(_LARGE_INT, _LARGE_INT + 28)):
            birth_date = self.mostly(
                date(1990, 1, 1), [date(1900, 1, 1), date(1500, 3, 1), None]
            )
            dates = {
                "fecha_nacimiento": birth_date,
                "fecha_registro": self.day(-130, 5),
            }
            self.club.add("usuarios", id=member_id, **self.contact(), **dates)
        for _ in range(6):
            self.club.add(
                "trabajadores", **self.contact(), id_rol=self.mostly(1, [0, 5, 6, None])
            )
        for _ in range(90):
            start = self.mostly(
                self.day(-150, 20), [date(2025, 4, 1), date(2025, 5, 1), _CLOSING_DATE]
            )
            self.club.add(
                "usuarios_membresias",
                id_usuario=self.link("usuarios", nullable=False),
                id_membresia=self.link("membresias", nullable=False),
                fecha_inicio=start,
                fecha_fin=start
                + timedelta(days=self.choice([-9, -1, 0, 1, 7, 29, 30, 30, 90])),
            )

    def add_activity(self) -> None:
        for id_offset in range(24):
            start = self.choice(
                [0, 8 * 3600, 9 * 3600, 9 * 3600, 9 * 3600 + 1801, 86399]
            )
            past_dates = [
                date(2025, 2, 19),
                date(2024, 9, 8),
                _CLOSING_DATE,
                self.day(-90, 0),
            ]
            self.club.add(
                "horarios",
                id=_LARGE_INT + id_offset,
                id_sede=self.link("sedes"),
                id_clase=self.link("clases"),
                id_trabajador=self.link("trabajadores"),
                fecha=self.choice(past_dates) if id_offset % 2 else self.day(3, 5),
                hora_inicio=start,
                hora_fin=(start + self.mostly(3600, [0, 1, 7200])) % 86400,
                cupo_max=self.choice([-1, 0, 4, 5, 6, 8, 9, 12, 12]),
            )
        for id_offset in self.sample(range(400), 150):
            self.club.add(
                "reserva_clases",
                id=_LARGE_INT + id_offset,
                id_usuario=self.link("usuarios"),
                id_horario=self.link("horarios"),
                fecha_reserva=self.moment(
                    self.mostly(self.day(-3, 0), [self.day(-120, 9)])
                ),
            )
        hot_session = self.club["horarios"][0]
        booking_count = sum(
            row["id_horario"] == hot_session["id"]
            for row in self.club["reserva_clases"]
        )
        hot_session["cupo_max"] = booking_count + self.randint(-2, 5)
        for _ in range(120):
            self.club.add(
                "pagos",
                id_usuario=self.link("usuarios"),
                monto=Decimal(self.choice(_AMOUNTS)),
                fecha_pago=self.moment(
                    self.choice([date(2024, 9, 8), self.day(-250, 0)])
                ),
                metodo_pago=self.link("metodos_pagos"),
            )
        self.club["pagos"].extend(self.choices(self.club["pagos"][:20], k=15))
        for _ in range(30):
            self.club.add(
                "maquinas",
                nombre=self.mostly("Remo", _NAMES),
                id_sede=self.link("sedes"),
                estado=self.mostly(1, [2, 3, 9, None]),
                precio=self.mostly(Decimal(50), [Decimal(0), None]),
            )

    def add_requests(self, count: int) -> None:
        factories = {
            "reserva": self.booking,
            "cancelacion": self.cancellation,
            "alta": self.registration,
            "insercion": self.insertion,
            "prueba": dict,
        }
        seq = -50
        for kind in self.choices(list(factories), weights=[40, 25, 12, 22, 1], k=count):
            seq += self.choice([1, 1, 7, 10**12])
            self.club.ask(
                kind, seq=seq, momento=self.moment(self.day(1, 3)), **factories[kind]()
            )
        self.club["solicitudes"].extend(
            self.choices(self.club["solicitudes"], k=count // 10)
        )

    def make_follow_ups(self) -> None:
        """Make many requests reference rows that others create, and add non-contiguous batches."""
        requests = self.club.requests()
        next_booking_id = 1 + max(r["id"] for r in self.club["reserva_clases"])
        member_seqs, session_seqs, bookings = [], [], []
        for session in self.club["horarios"]:
            session["cupo_max"] += 4
        for previous, request in zip([requests[-1], *requests], requests):
            edge_case_seqs = [self.choice(requests)["seq"], request["seq"], -99]
            kind = request["tipo"]
            for ref_column, seqs in (
                ("seq_usuario", member_seqs),
                ("seq_horario", session_seqs),
            ):
                if seqs and self.random() < 0.15:
                    request[ref_column] = self.mostly(
                        self.choice(seqs), [*seqs, *edge_case_seqs]
                    )
            if kind == "reserva":
                same_batch = previous["tipo"] == kind and self.random() < 0.6
                batch_ids = [None, request["seq"] % 7]
                request["lote"] = (
                    previous["lote"] if same_batch else self.choice(batch_ids)
                )
                bookings.append(request)
            elif kind == "cancelacion" and bookings and self.random() < 0.7:
                index = self.randrange(max(0, len(bookings) - 6), len(bookings))
                booking = bookings[index]
                seq_ref = {
                    "seq_reserva": self.mostly(
                        booking["seq"], [booking["seq"], *edge_case_seqs]
                    )
                }
                request |= {
                    name: booking[name] for name in ("id_usuario", "seq_usuario")
                }
                request |= self.choice(
                    [seq_ref, {"id_reserva": next_booking_id + index}]
                )
            elif kind == "alta" or request["tabla"] == "horarios":
                (member_seqs if kind == "alta" else session_seqs).append(request["seq"])

    def booking(self) -> dict:
        return {
            "id_usuario": self.link("usuarios"),
            "id_horario": self.link("horarios"),
            "lote": self.choice([None, self.randint(1, 70), self.randint(1, 70)]),
            "con_fecha": self.choice([True, False, None]),
            "fecha_reserva": self.mostly(self.moment(_CLOSING_DATE), [None]),
        }

    def cancellation(self) -> dict:
        booking = self.choice(self.club["reserva_clases"])
        return {
            "id_reserva": self.mostly(
                booking["id"], [booking["id"], booking["id"], 7, None]
            ),
            "id_usuario": self.mostly(
                booking["id_usuario"], [self.link("usuarios"), None]
            ),
        }

    def registration(self) -> dict:
        return {
            **self.contact(),
            "fecha_nacimiento": self.mostly(
                date(2000, 2, 29), [date(1900, 1, 1), None]
            ),
            "id_membresia": self.link("membresias"),
            "metodo_pago": self.choice(["Tarjeta", "tarjeta", "Efectivo", "", None]),
        }

    def insertion(self) -> dict:
        rows = {
            "pagos": {
                "id_usuario": self.link("usuarios"),
                "monto": self.mostly(
                    "12.345", ["0.004", "-1", "99999999.995", ".5", "1e2", "1,5"]
                ),
                "fecha_pago": self.choice(["2025-06-01", "2024-09-08 00:30:00"]),
                "metodo_pago": self.link("metodos_pagos"),
            },
            "horarios": {
                "id_sede": self.link("sedes"),
                "id_clase": self.link("clases"),
                "id_trabajador": self.link("trabajadores"),
                "fecha": self.day(5, 9),
                "hora_inicio": self.choice(["08:00", "08:00:30"]),
                "hora_fin": self.mostly("09:00", ["08:00", "24:00", "23:59:59"]),
                "cupo_max": self.mostly(9, [0, "12.5", 2**31]),
            },
            "usuarios_membresias": {
                "id_usuario": self.link("usuarios"),
                "id_membresia": self.link("membresias"),
                "fecha_inicio": self.day(-5, 5),
                "fecha_fin": self.mostly(
                    self.day(3, 40), ["2025-02-30", "2025-7-1", self.day(-9, 0)]
                ),
            },
        }
        table = self.choice(list(rows))
        row = {
            name: None if value is None else str(value)
            for name, value in rows[table].items()
        }
        target_table = self.mostly(table, [table] * 4 + ["sedes", None])
        return {"tabla": target_table, "fila": self.mangle(row)}

    def mangle(self, row: dict) -> str | None:
        column = self.choice(list(row))
        partial_row = {
            key: value
            for key, value in row.items()
            if key not in (column, "fecha_pago")
        }
        mutated_rows = [
            row | {column: value} for value in (None, "", f" {row[column]} ", 5)
        ]
        payloads = map(
            json.dumps, (partial_row, partial_row, row | {"caja": "1"}, *mutated_rows)
        )
        return self.mostly(
            json.dumps(row), [*payloads, json.dumps(row)[:-4], "[]", None]
        )
