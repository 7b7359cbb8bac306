"""In-memory test tables stored as lists of dicts, with Parquet read and write helpers."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gymfold.schema import REQUEST_LOG, REQUEST_SCHEMA, TABLES

SCHEMAS = {name: to_arrow_schema(table.schema) for name, table in TABLES.items()}
SCHEMAS[REQUEST_LOG] = to_arrow_schema(REQUEST_SCHEMA)

# Defaults that satisfy all constraints, used for columns that a test doesn't set.
_DEFAULTS = {
    "nombre": "Nombre",
    "direccion": "Calle 1",
    "precio": Decimal("100.00"),
    "monto": Decimal("10.00"),
    "duracion_dias": 30,
    "id_membresia": 1,
    "fecha_nacimiento": date(1990, 1, 1),
    "fecha_registro": date(2025, 1, 1),
    "fecha_inicio": date(2025, 1, 1),
    "fecha_fin": date(2025, 12, 31),
    "fecha": date(2025, 6, 10),
    "hora_inicio": 9 * 3600,
    "hora_fin": 10 * 3600,
    "cupo_max": 20,
    "fecha_reserva": datetime(2025, 5, 1),
    "fecha_pago": datetime(2025, 5, 1),
    "momento": datetime(2025, 6, 1, 12),
}


class Club:
    def __init__(self):
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def __getitem__(self, table: str) -> list[dict]:
        return self.tables[table]

    @classmethod
    def read(cls, folder: Path, log: str = REQUEST_LOG) -> Club:
        """Read all tables from Parquet, filling missing columns with nulls as the jobs do."""
        club = cls()
        for name, schema in SCHEMAS.items():
            arrow_table = pq.read_table(
                folder / f"{log if name == REQUEST_LOG else name}.parquet"
            )
            club.tables[name] = [
                dict.fromkeys(schema.names) | row for row in arrow_table.to_pylist()
            ]
        return club

    def add(self, table: str, **values) -> int:
        """Append a row and return its primary key, which defaults to its 1-based row number."""
        key_column, *columns = SCHEMAS[table].names
        row_number = len(self[table]) + 1
        defaults = {**_DEFAULTS, "correo": f"{table}{row_number}@example.test"}
        row = {
            key_column: row_number,
            **{column: defaults.get(column) for column in columns},
        }
        assert values.keys() <= row.keys()
        self[table].append(row | values)
        return self[table][-1][key_column]

    def ask(self, kind: str, **values) -> int:
        return self.add(REQUEST_LOG, tipo=kind, **values)

    def requests(self, *kinds: str) -> list[dict]:
        """Return requests of the given kinds (default: all), deduplicated and sorted by ``seq``."""
        by_seq = {
            r["seq"]: r for r in self[REQUEST_LOG] if not kinds or r["tipo"] in kinds
        }
        return [by_seq[seq] for seq in sorted(by_seq)]

    def write(self, folder: Path) -> Path:
        for name, rows in self.tables.items():
            write_rows(folder / f"{name}.parquet", name, rows)
        return folder


def write_rows(path: Path, table: str, rows: list[dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)
    return path


def write_inbox_file(
    inbox: Path, file_number: int, table: str, rows: list[dict]
) -> None:
    """Write an inbox file atomically, with a modification time 30 days after the previous one."""
    temp_path = write_rows(inbox / f"_{file_number}", table, rows)
    os.utime(temp_path, (0, 1_700_000_000 + file_number * 30 * 86400))
    temp_path.rename(inbox / f"{file_number}.parquet")
