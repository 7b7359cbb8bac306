"""Detect duplicate member accounts that the exact-match unique constraint on email misses."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    translate,
    trim,
)

from gymfold.operators.components import connected_components
from gymfold.operators.joins import salted_lookup
from gymfold.sources.database import Source, open_database


def duplicate_member_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Emails are trimmed and ASCII-lowercased, and phone numbers are normalised to digits. Empty
    emails and all-zero phone numbers are placeholders and are excluded from matching.
    """
    members = open_database(spark, source)["usuarios"]
    email = translate(trim("correo"), ascii_uppercase, ascii_lowercase)
    digits = regexp_replace("telefono", "[^0-9]", "")
    emails = members.where(trim("correo") != "").select("id", email.alias("contact"))
    phones = members.where(col("telefono").rlike("[1-9]")).select(
        "id", digits.alias("contact")
    )

    components = connected_components(
        _build_contact_edges(emails).union(_build_contact_edges(phones))
    )
    component_sizes = components.groupBy("component").count()
    account_groups = salted_lookup(
        components, component_sizes, "component", spread_by=["node"]
    )
    return members.join(
        account_groups.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        "id",
        coalesce("component", "id").alias("id_grupo"),
        coalesce("count", lit(1)).alias("cuentas"),
    )


def _build_contact_edges(contacts: DataFrame) -> DataFrame:
    """Link each account to the lowest ID that shares its contact, avoiding pairwise edges."""
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("a"), count("*").alias("accounts"))
        .where("accounts > 1")
    )
    matches = salted_lookup(
        contacts, shared_contacts, "contact", spread_by=["id"], how="inner"
    )
    return matches.select("a", col("id").alias("b"))
