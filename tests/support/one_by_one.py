"""Row-by-row reference implementation of the business rules, used to verify the set-based jobs."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

from gymfold import schema
from tests.support.club import Club

# Response message for each cancellation outcome.
_RESPONSE_MESSAGES = {
    "NOT_FOUND": "ERROR: LA RESERVA NO EXISTE",
    "NOT_OWNER": "ERROR: LA RESERVA NO COINCIDE CON EL USUARIO INDICADO",
    "STARTED": "Error: No se puede cancelar una clase que ya pasó o está en curso",
    "TOO_LATE": "ERROR: Las cancelaciones deben hacerse con al menos 24 horas de anticipación",
    "NO_MEMBERSHIP": "Error: No se puede cancelar la reserva porque la membresía está vencida",
    "OK": "Reserva cancelada exitosamente",
}
_NONEXISTENT_ID = -999


class SequentialModel:
    """In-memory tables keyed by ID and updated one request at a time."""

    def __init__(self, club: Club):
        self.tables = {name: {} for name in schema.TABLES}
        self.tables |= {
            name: dict.fromkeys(range(1, 6)) for name in ("roles", "estados")
        }
        self.last_id = {}
        self.keys = Counter()
        self.seats_taken = Counter()
        self.copies = {name: [] for name in schema.TABLES}
        for name in schema.TABLES:
            for row in club[name]:
                if row["id"] in self.tables[name]:
                    self.copies[name].append(row)
                self._store(name, dict(row))
        self.cancellable = set(self.tables["reserva_clases"])
        self.alerts = []

    def rows(self, table: str) -> list[dict]:
        return [*self.tables[table].values(), *self.copies[table]]

    def apply_log(self, requests: list[dict]) -> list[dict]:
        """Replay a mixed request log with references, atomic statements and the maintenance rule."""
        bookings = [request for request in requests if request["tipo"] == "reserva"]
        first_id = self.last_id.get("reserva_clases", 0) + 1
        booking_ids = {
            request["seq"]: new_id for new_id, request in enumerate(bookings, first_id)
        }
        statements = {
            rows[0]["seq"]: rows for rows in _group_contiguous_statements(requests)
        }
        results_by_seq = {}
        for request in requests:
            seq = request["seq"]
            if seq in statements:
                rows = [
                    _resolve_references(row, results_by_seq) for row in statements[seq]
                ]
                results_by_seq |= {
                    row["seq"]: row for row in self._book_with_ids(rows, booking_ids)
                }
            if seq in booking_ids:
                self.cancellable.add(booking_ids[seq])
            else:
                results_by_seq[seq] = self._apply(
                    _resolve_references(request, results_by_seq)
                )
        return list(results_by_seq.values())

    def _apply(self, request: dict) -> dict:
        kind = request["tipo"]
        if kind == "alta":
            return self.register(request)
        if kind == "cancelacion":
            return self.cancel(request)
        if kind == "insercion" and request["tabla"] in schema.INSERTABLE:
            return self.insert_text(request)
        return request | {
            "tabla": None,
            "outcome": "IGNORED",
            "id": None,
            "message": None,
        }

    def _book_with_ids(
        self, rows: list[dict], booking_ids: dict[int, int]
    ) -> list[dict]:
        inserted = []
        for row in rows:
            self.last_id["reserva_clases"] = booking_ids[row["seq"]] - 1
            booking = self.book(row)
            if booking["outcome"] != "OK":
                for previous in inserted:
                    self.remove("reserva_clases", previous["id"])
                return [booking | {"seq": row["seq"]} for row in rows]
            inserted.append(booking)
        for booking in inserted:
            self._maintain(booking)
        return inserted

    def register(self, request: dict) -> dict:
        day = request["momento"].date()
        plan = self.tables["membresias"].get(request["id_membresia"])
        member = request | {"fecha_registro": day}
        outcome = self.judge("usuarios", member)
        if outcome == "OK" and plan is None:
            outcome = "UNKNOWN_PLAN"
        new_id = None
        message = f"Error al registrar usuario: {outcome}"
        if outcome == "OK":
            new_id = self.insert("usuarios", member)
            period = {
                "fecha_inicio": day,
                "fecha_fin": day + timedelta(plan["duracion_dias"]),
            }
            self.insert(
                "usuarios_membresias", request | period | {"id_usuario": new_id}
            )
            method_id = self._method(request["metodo_pago"]) or self._method("Efectivo")
            payment = {
                "monto": plan["precio"],
                "fecha_pago": datetime.combine(day, time()),
            }
            self.insert(
                "pagos", payment | {"id_usuario": new_id, "metodo_pago": method_id}
            )
            message = (
                f"Usuario {request['nombre']} registrado exitosamente con ID {new_id}"
            )
        ids = {"id": new_id, "id_usuario": new_id}
        return (
            request
            | ids
            | {"tabla": "usuarios", "outcome": outcome, "message": message}
        )

    def _method(self, name: str | None) -> int | None:
        ids = [
            method["id"]
            for method in self.rows("metodos_pagos")
            if method["nombre"] == name
        ]
        return min(ids, default=None)

    def cancel(self, request: dict) -> dict:
        booking = self.tables["reserva_clases"].get(request["id_reserva"])
        outcome = self._cancellation_outcome(request, booking)
        messages = {
            "resultado": _RESPONSE_MESSAGES[outcome],
            "message": _RESPONSE_MESSAGES[outcome],
        }
        result = (
            request
            | messages
            | {"tabla": "reserva_clases", "outcome": outcome, "id": None}
        )
        if outcome == "OK":
            self.remove("reserva_clases", booking["id"])
            result |= {"id": booking["id"], "id_horario": booking["id_horario"]}
        return result

    def _cancellation_outcome(self, request: dict, booking: dict | None) -> str:
        session = booking and self.tables["horarios"].get(booking["id_horario"])
        if (
            not session
            or booking["id_usuario"] is None
            or booking["id"] not in self.cancellable
        ):
            return "NOT_FOUND"
        member_id = request["id_usuario"]
        now = request["momento"]
        if member_id not in (None, booking["id_usuario"]):
            return "NOT_OWNER"
        midnight = datetime.combine(session["fecha"], time())
        start = midnight + timedelta(seconds=session["hora_inicio"])
        if start < now + timedelta(days=1):
            return "TOO_LATE" if start > now else "STARTED"
        memberships = [
            row
            for row in self.rows("usuarios_membresias")
            if row["id_usuario"] == member_id
        ]
        return (
            "OK"
            if any(row["fecha_fin"] >= now.date() for row in memberships)
            else "NO_MEMBERSHIP"
        )

    def book(self, request: dict) -> dict:
        row = (
            request
            if request["con_fecha"]
            else request | {"fecha_reserva": request["momento"]}
        )
        session = self.tables["horarios"].get(request["id_horario"])
        result = row | {"tabla": "reserva_clases", "id": None, "message": None}
        if session and self.seats_taken[session["id"]] >= session["cupo_max"]:
            message = f"No hay cupos disponibles para la clase {session['id']}"
            return result | {
                "outcome": "FULL",
                "fecha_reserva": None,
                "message": message,
            }
        outcome = self.judge("reserva_clases", row)
        if outcome != "OK":
            return result | {"outcome": outcome, "fecha_reserva": None}
        return result | {"outcome": outcome, "id": self.insert("reserva_clases", row)}

    def book_with_maintenance(self, request: dict) -> dict:
        return self._maintain(self.book(request))

    def _maintain(self, booking: dict) -> dict:
        session = self.tables["horarios"].get(booking["id_horario"])
        gym_class = session and self.tables["clases"].get(session["id_clase"])
        if booking["outcome"] == "OK" and gym_class:
            class_sessions = (
                s for s in self.rows("horarios") if s["id_clase"] == gym_class["id"]
            )
            total = sum(self.seats_taken[s["id"]] for s in class_sessions)
            if total >= 10:
                self._raise_alert(booking["seq"], gym_class, total, session["id_sede"])
        return booking

    def _raise_alert(
        self, seq: int, gym_class: dict, total: int, branch_id: int | None
    ) -> None:
        active = [
            m
            for m in self.rows("maquinas")
            if m["estado"] == 1 and m["id_sede"] is not None
        ]
        machine_id = min(
            (m["id"] for m in active if m["id_sede"] == branch_id), default=None
        )
        if machine_id is not None:
            self.tables["maquinas"][machine_id]["estado"] = 2
        branch_label = "<NULL>" if branch_id is None else branch_id
        message = (
            f"MANTENIMIENTO PROGRAMADO: La clase {gym_class['nombre']} ha alcanzado {total} reservas. "
            f"Se ha programado mantenimiento para máquinas en la sede {branch_label}"
        )
        self.alerts.append(
            {
                "seq": seq,
                "id_clase": gym_class["id"],
                "clase": gym_class["nombre"],
                "total_reservas": total,
            }
            | {
                "id_sede": branch_id,
                "asignada": machine_id is not None,
                "id_maquina": machine_id,
            }
            | {"message": message}
        )

    def serve_desk(self, request: dict) -> dict:
        result = (
            self.book(request) if request["tipo"] == "reserva" else self.cancel(request)
        )
        accepted = result["outcome"] == "OK"
        session_id = result["id_horario"] if accepted else None
        occupancy = None if session_id is None else self.seats_taken[session_id]
        return result | {
            "aceptada": accepted,
            "id_horario": session_id,
            "ocupados": occupancy,
        }

    def book_statements(self, requests: list[dict]) -> list[dict]:
        return [self._book_statement(rows) for rows in _group_statements(requests)]

    def _book_statement(self, rows: list[dict]) -> dict:
        result = rows[0] | {"filas": len(rows)}
        inserted_ids = []
        saved_last_id = dict(self.last_id)
        for row in rows:
            booking = self.book(row)
            if booking["outcome"] != "OK":
                for booking_id in inserted_ids:
                    self.remove("reserva_clases", booking_id)
                self.last_id = saved_last_id
                return result | {"outcome": booking["outcome"], "seq_fallo": row["seq"]}
            inserted_ids.append(booking["id"])
        return result | {"outcome": "OK", "seq_fallo": None}

    def insert_text(self, request: dict) -> dict:
        table = schema.TABLES[request["tabla"]]
        result = request | dict.fromkeys([*table.columns, "message"])
        try:
            row = _parse_row(
                table, request["fila"], request["momento"], request.get("linked")
            )
        except ValueError:
            return result | {"outcome": "BAD_TEXT"}
        outcome = self.judge(table.name, row)
        if outcome == "OK":
            result |= row | {"id": self.insert(table.name, row)}
        return result | {"outcome": outcome}

    def load(self, club: Club) -> list[dict]:
        """Validate and load raw tables, returning every input row with its table and outcome."""
        results = []
        for name in schema.TABLES:
            previous = None
            for row in sorted(club[name], key=lambda row: row["id"]):
                outcome = "REPEATED" if row == previous else self.judge(name, row)
                if outcome == "OK":
                    self._store(name, _truncate_strings(name, row) | {"id": row["id"]})
                results.append(row | {"table_name": name, "outcome": outcome})
                previous = row
        return results

    def judge(self, name: str, row: dict) -> str:
        fields = schema.TABLES[name].fields
        non_null = [
            (field, row[field.name]) for field in fields if row[field.name] is not None
        ]
        if any(
            f.max_length and len(value.rstrip(" ")) > f.max_length
            for f, value in non_null
        ):
            return "TOO_LONG"
        if any(field.required and row[field.name] is None for field in fields):
            return "NULL_VALUE"
        for check in schema.TABLES[name].checks:
            left, right = check.split(" > ")
            if row[left] <= row.get(right, 0):
                return "CHECK"
        if self.keys[_unique_key(name, _truncate_strings(name, row))]:
            return "DUPLICATE"
        if any(
            f.parent and value not in self.tables[f.parent] for f, value in non_null
        ):
            return "FOREIGN_KEY"
        return "OK"

    def insert(self, name: str, row: dict) -> int:
        new_id = self.last_id.get(name, 0) + 1
        self._store(name, _truncate_strings(name, row) | {"id": new_id})
        return new_id

    def remove(self, name: str, row_id: int) -> None:
        self._tally(name, self.tables[name].pop(row_id), -1)

    def _store(self, name: str, row: dict) -> None:
        self.tables[name][row["id"]] = row
        self.last_id[name] = max(row["id"], self.last_id.get(name, row["id"]))
        self._tally(name, row, 1)

    def _tally(self, name: str, row: dict, delta: int) -> None:
        if key := _unique_key(name, row):
            self.keys[key] += delta
        if name == "reserva_clases":
            self.seats_taken[row["id_horario"]] += delta


def _group_statements(requests: list[dict]) -> list[list[dict]]:
    statements = {}
    for request in requests:
        key = (
            ("seq", request["seq"])
            if request["lote"] is None
            else ("lote", request["lote"])
        )
        statements.setdefault(key, []).append(request)
    return list(statements.values())


def _group_contiguous_statements(requests: list[dict]) -> list[list[dict]]:
    statements, previous_batch_id = [], None
    for request in requests:
        batch_id = request["lote"] if request["tipo"] == "reserva" else None
        if batch_id is not None and batch_id == previous_batch_id:
            statements[-1].append(request)
        elif request["tipo"] == "reserva":
            statements.append([request])
        previous_batch_id = batch_id
    return statements


def _resolve_references(request: dict, results_by_seq: dict[int, dict]) -> dict:
    id_sources = {
        "usuario": ("alta", "usuarios"),
        "horario": ("insercion", "horarios"),
        "reserva": ("reserva", "reserva_clases"),
    }
    resolved_ids = {}
    for entity, source in id_sources.items():
        if (parent_seq := request[f"seq_{entity}"]) is not None:
            parent = results_by_seq.get(parent_seq)
            is_valid = parent and (
                parent["tipo"],
                parent["tabla"],
                parent["outcome"],
            ) == (*source, "OK")
            resolved_ids[f"id_{entity}"] = parent["id"] if is_valid else _NONEXISTENT_ID
    return request | resolved_ids | {"linked": resolved_ids.get("id_usuario")}


def _truncate_strings(name: str, row: dict) -> dict:
    values = ((field, row[field.name]) for field in schema.TABLES[name].fields)
    return {
        f.name: value[: f.max_length] if f.max_length and value else value
        for f, value in values
    }


def _unique_key(name: str, row: dict) -> tuple | None:
    values = [row[column] for column in schema.TABLES[name].unique]
    return (name, *values) if values and None not in values else None


def _parse_row(
    table: schema.Table, text: str | None, now: datetime, member_id: int | None
) -> dict:
    payload = json.loads(text or "")
    if not isinstance(payload, dict) or payload.keys() - set(table.columns[1:]):
        raise ValueError(text)
    if member_id is not None and "id_usuario" in table.columns:
        payload["id_usuario"] = str(member_id)
    defaults = {
        field.name: now if field.defaults_to_clock else None for field in table.fields
    }
    return defaults | {
        name: _parse_value(table[name], value) for name, value in payload.items()
    }


def _parse_value(field: schema.Field, raw_value: object):
    if raw_value is None:
        return None
    if not isinstance(raw_value, str):
        raise ValueError(raw_value)
    text = raw_value.strip(" ")
    if field.time_of_day:
        parsed_time = _parse_timestamp(text, "%H:%M", "%H:%M:%S")
        return parsed_time.hour * 3600 + parsed_time.minute * 60 + parsed_time.second
    if field.type == schema.DATE:
        return _parse_timestamp(text, "%Y-%m-%d").date()
    if field.type == schema.TIMESTAMP:
        return _parse_timestamp(text, "%Y-%m-%d", "%Y-%m-%d %H:%M:%S")
    if not re.fullmatch(r"[+-]?[0-9]+", text.replace(".", "", 1)):
        raise ValueError(text)
    if field.type == schema.MONEY:
        value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        in_range = abs(value) < 10**8
    else:
        value = int(text)
        bound = 2**31 if field.type == schema.INTEGER else 2**63
        in_range = -bound <= value < bound
    if not in_range:
        raise ValueError(text)
    return value


def _parse_timestamp(text: str, *formats: str) -> datetime:
    for fmt in formats:
        if len(text) == len(datetime(2000, 1, 1).strftime(fmt)):
            return datetime.strptime(text, fmt)
    raise ValueError(text)
