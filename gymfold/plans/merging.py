"""Merge a person's duplicate accounts into the one with the lowest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gymfold.functions import money
from gymfold.operators.joins import lookup, salted_lookup, union_all
from gymfold.schema import BOOKINGS, MEMBERS, PAYMENTS, SUBSCRIPTIONS
from gymfold.session import run_concurrently
from gymfold.sources.database import Database
from gymfold.sources.scratch import stage
from gymfold.sources.store import Change, Plan

MERGES = "fusiones"
REMOVED_ACCOUNTS = "cuentas_fusionadas"
REMOVED_BOOKINGS = "reservas_fusionadas"


def plan_merge(db: Database, accounts: DataFrame) -> Plan:
    """Reassign each ``id_usuario``'s records to the surviving account ``kept`` (possibly itself).

    Bookings are deduplicated per person and session, keeping the lowest id.
    """

    def reassign(name: str) -> DataFrame:
        matched = salted_lookup(
            db[name], accounts, "id_usuario", spread_by=["id"], how="inner"
        )
        return stage(
            matched.withColumns(
                {"former": col("id_usuario"), "id_usuario": col("kept")}
            )
        )

    tables = SUBSCRIPTIONS.name, BOOKINGS.name, PAYMENTS.name
    subscriptions, bookings, payments = run_concurrently(db.spark, reassign, tables)
    min_ids = bookings.groupBy("kept", "id_horario").agg(F.min("id").alias("first"))
    is_duplicate = (col("first") < col("id")).eqNullSafe(True)
    bookings = stage(
        lookup(bookings, min_ids, "kept", "id_horario").withColumn(
            "surplus", is_duplicate
        )
    )

    removed_accounts = accounts.where("id_usuario != kept").toDF("id", "id_conservado")
    duplicates = bookings.where("surplus").withColumn("id_usuario", col("former"))
    is_reassigned = col("former") != col("kept")
    return {
        MEMBERS.name: Change(remove=removed_accounts.select("id")),
        SUBSCRIPTIONS.name: Change(upsert=subscriptions.where(is_reassigned)),
        PAYMENTS.name: Change(upsert=payments.where(is_reassigned)),
        BOOKINGS.name: Change(
            upsert=bookings.where(is_reassigned), remove=duplicates.select("id")
        ),
        REMOVED_ACCOUNTS: Change(append=removed_accounts),
        REMOVED_BOOKINGS: Change(append=duplicates.select(*BOOKINGS.columns)),
        MERGES: Change(
            append=_summarize_merge(accounts, subscriptions, bookings, payments)
        ),
    }


def _summarize_merge(
    accounts: DataFrame,
    subscriptions: DataFrame,
    bookings: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    account_records = [
        accounts,
        subscriptions.select("kept", "fecha_fin"),
        bookings.select("kept", "surplus"),
        payments.select("kept", "id", "monto").distinct(),
    ]
    return (
        union_all(account_records)
        .groupBy(col("kept").alias("id"))
        .agg(
            count("id_usuario").alias("cuentas"),
            count("fecha_fin").alias("suscripciones"),
            count_if(~col("surplus")).alias("reservas"),
            count("monto").alias("pagos"),
            count_if("surplus").alias("reservas_quitadas"),
            money.total("monto").alias("total_pagado"),
            F.max("fecha_fin").alias("fecha_fin"),
        )
    )
