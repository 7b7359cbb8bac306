"""Table schemas and constraints for a chain of fitness clubs.

Table and column names are in Spanish to match the source data. Parquet does not enforce
constraints, so they are declared once here and enforced by the load, write and validation jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition with its column-level constraints."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    parent: str | None = None
    defaults_to_clock: bool = False
    time_of_day: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The primary key ``id`` is the first column and is not in ``fields``."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[str, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    @property
    def all_fields(self) -> tuple[Field, ...]:
        return Field("id", ID), *self.fields

    @property
    def schema(self) -> StructType:
        return _struct(*self.all_fields)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]


def _struct(*fields: Field) -> StructType:
    return StructType([StructField(field.name, field.type) for field in fields])


_NAME = Field("nombre", TEXT, required=True, max_length=100)
_EMAIL = Field("correo", TEXT, required=True, max_length=100)
_PHONE = Field("telefono", TEXT, max_length=15)
_DESCRIPTION = Field("descripcion", TEXT)
_BRANCH = Field("id_sede", ID, parent="sedes")
_MEMBER = Field("id_usuario", ID, parent="usuarios")
_PRICE = Field("precio", MONEY, required=True)

BRANCHES = Table("sedes", (_NAME, Field("direccion", TEXT, required=True), _PHONE))

CLASSES = Table("clases", (_NAME, _DESCRIPTION))

PLANS = Table(
    "membresias",
    (_NAME, _DESCRIPTION, _PRICE, Field("duracion_dias", INTEGER, required=True)),
    checks=("precio > 0", "duracion_dias > 0"),
)

PAYMENT_METHODS = Table("metodos_pagos", (_NAME,))

MEMBERS = Table(
    "usuarios",
    (
        _NAME,
        _EMAIL,
        _BRANCH,
        _PHONE,
        Field("fecha_nacimiento", DATE, required=True),
        Field("fecha_registro", DATE, required=True, defaults_to_clock=True),
    ),
    unique=("correo",),
)

STAFF = Table(
    "trabajadores",
    (_BRANCH, _NAME, _EMAIL, _PHONE, Field("id_rol", ID, parent="roles")),
    unique=("correo",),
)

SUBSCRIPTIONS = Table(
    "usuarios_membresias",
    (
        Field("id_usuario", ID, required=True, parent="usuarios"),
        Field("id_membresia", ID, required=True, parent="membresias"),
        Field("fecha_inicio", DATE, required=True),
        Field("fecha_fin", DATE, required=True),
    ),
    checks=("fecha_fin > fecha_inicio",),
)

SESSIONS = Table(
    "horarios",
    (
        _BRANCH,
        Field("id_clase", ID, parent="clases"),
        Field("id_trabajador", ID, parent="trabajadores"),
        Field("fecha", DATE, required=True),
        Field("hora_inicio", INTEGER, required=True, time_of_day=True),
        Field("hora_fin", INTEGER, required=True, time_of_day=True),
        Field("cupo_max", INTEGER, required=True),
    ),
    checks=("cupo_max > 0", "hora_fin > hora_inicio"),
)

BOOKINGS = Table(
    "reserva_clases",
    (
        _MEMBER,
        Field("id_horario", ID, parent="horarios"),
        Field("fecha_reserva", TIMESTAMP, required=True, defaults_to_clock=True),
    ),
    unique=("id_usuario", "id_horario"),
)

PAYMENTS = Table(
    "pagos",
    (
        _MEMBER,
        Field("monto", MONEY, required=True),
        Field("fecha_pago", TIMESTAMP, required=True, defaults_to_clock=True),
        Field("metodo_pago", ID, parent="metodos_pagos"),
    ),
    checks=("monto > 0",),
)

MACHINES = Table(
    "maquinas",
    (_NAME, _DESCRIPTION, _BRANCH, Field("estado", ID, parent="estados"), _PRICE),
    checks=("precio > 0",),
)

# In dependency order: each table comes after the tables it references.
TABLES = {
    table.name: table
    for table in (
        BRANCHES,
        CLASSES,
        PLANS,
        PAYMENT_METHODS,
        MEMBERS,
        STAFF,
        SUBSCRIPTIONS,
        SESSIONS,
        BOOKINGS,
        PAYMENTS,
        MACHINES,
    )
}

ROLES = Table(
    "roles", (Field("nombre_rol", TEXT, required=True, max_length=100), _DESCRIPTION)
)

STATES = Table("estados", (_NAME,))

# Default staff roles and machine states, with IDs from 1. Used until a database stores its own.
LOOKUPS = {
    ROLES.name: (
        ("Instructor", "Dirige las clases"),
        ("Limpieza", "Cuida de salas y vestuarios"),
        ("Recepcionista", "Atiende el mostrador"),
        ("Gerente", "Lleva una sede"),
        ("Nutricionista", "Aconseja sobre alimentación"),
    ),
    STATES.name: (
        ("Activo",),
        ("En Mantenimiento",),
        ("Fuera de Servicio",),
        ("Nuevo",),
        ("Descontinuado",),
    ),
}
ALL_TABLES = {ROLES.name: ROLES, STATES.name: STATES, **TABLES}
MACHINE_ACTIVE = 1
MACHINE_IN_MAINTENANCE = 2

# The log of write requests. ``seq`` is the arrival order and ``momento`` the request timestamp.
# Optional link columns reference a member, session or booking by the ``seq`` of the request that
# creates it. They are read as null from files that do not contain them.
REQUEST_LOG = "solicitudes"
LINKED_REQUEST_LOG = "solicitudes_enlazadas"
LINKS = ("seq_usuario", "seq_horario", "seq_reserva")
REQUEST_SCHEMA = _struct(
    Field("seq", ID),
    Field("tipo", TEXT),
    Field("momento", TIMESTAMP),
    Field("id_usuario", ID),
    Field("id_horario", ID),
    Field("lote", ID),
    Field("con_fecha", BooleanType()),
    Field("fecha_reserva", TIMESTAMP),
    Field("id_reserva", ID),
    Field("nombre", TEXT),
    Field("correo", TEXT),
    Field("id_sede", ID),
    Field("telefono", TEXT),
    Field("fecha_nacimiento", DATE),
    Field("id_membresia", ID),
    Field("metodo_pago", TEXT),
    Field("tabla", TEXT),
    Field("fila", TEXT),
    *(Field(link, ID) for link in LINKS),
)

# Request types (the values of ``tipo``) and the tables that an insert request may target.
REGISTRATION = "alta"
BOOKING = "reserva"
CANCELLATION = "cancelacion"
INSERTION = "insercion"
INSERTABLE = (PAYMENTS.name, SESSIONS.name, SUBSCRIPTIONS.name)


def references_to(parent: str) -> list[tuple[str, str]]:
    """Return a (table, column) pair for each foreign key that references ``parent``."""
    return [
        (t.name, f.name)
        for t in TABLES.values()
        for f in t.fields
        if f.parent == parent
    ]
