"""Payment and revenue reports. Resent payments are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    least,
    to_date,
    when,
    year,
)

from gymfold.facts import payment_totals_per_member
from gymfold.functions import money
from gymfold.functions.clock import (
    explode_months,
    month_index,
    month_start,
    seconds_between,
)
from gymfold.operators.running import with_previous
from gymfold.schema import MONEY
from gymfold.sources.database import Source, open_database


def payment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lifetime total paid by each member.

    A total that overflows ``MONEY`` is set to null and flagged in ``desborde``, without affecting
    other members' totals.
    """
    db = open_database(spark, source)
    total = money.coalesce_to_zero("pagado").try_cast(MONEY)
    return (
        db["usuarios"]
        .join(
            payment_totals_per_member(db).withColumnRenamed("id_usuario", "id"),
            "id",
            "left",
        )
        .select(
            "id",
            "nombre",
            total.alias("total_pagado"),
            total.isNull().alias("desborde"),
        )
    )


def monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payments by payer's home branch and month, with prior-month and year-to-date totals."""
    db = open_database(spark, source)
    month_window = Window.partitionBy("id_sede").orderBy(month_index("mes"))
    ytd_window = Window.partitionBy("id_sede", year("mes")).orderBy("mes")
    return (
        db.payments("id_usuario", "monto", "fecha_pago")
        .groupBy("id_usuario", month_start("fecha_pago").alias("mes"))
        .agg(count("*").alias("pagos"), F.sum("monto").alias("total"))
        .join(db.keyed("usuarios", "id_usuario", "id_sede"), "id_usuario", "left")
        .groupBy("id_sede", "mes")
        .agg(F.sum("pagos").alias("pagos"), money.total("total").alias("total"))
        .withColumns(
            {
                "total_anterior": money.coalesce_to_zero(
                    F.sum("total").over(month_window.rangeBetween(-1, -1))
                ),
                "acumulado": money.coalesce_to_zero(F.sum("total").over(ytd_window)),
            }
        )
    )


def daily_takings_by_method(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment count, distinct payers, receipts and refunds by day and payment method name."""
    db = open_database(spark, source)
    methods = db.keyed("metodos_pagos", "metodo_pago", col("nombre").alias("metodo"))
    amount = col("monto")
    return (
        db.payments("id_usuario", "monto", "fecha_pago", "metodo_pago")
        .join(methods, "metodo_pago", "left")
        .groupBy(to_date("fecha_pago").alias("dia"), "metodo")
        .agg(
            count("*").alias("pagos"),
            count_distinct("id_usuario").alias("pagadores"),
            money.total(when(amount > 0, amount)).alias("cobrado"),
            money.total(when(amount < 0, amount)).alias("devuelto"),
        )
    )


def earned_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return recognised revenue per plan and month, prorating each subscription's price by day.

    Revenue accrues from the start date (inclusive) to the end date (exclusive).
    """
    db = open_database(spark, source)
    start = col("fecha_inicio")
    end = col("fecha_fin")
    month = col("mes")
    days_in_month = datediff(least(end, add_months(month, 1)), greatest(start, month))
    subscription_days = col("count") * days_in_month
    daily_price = col("precio").cast("double") / datediff(end, start)
    return (
        db["usuarios_membresias"]
        .where(end > start)
        .groupBy("id_membresia", start, end)
        .count()
        .join(db.keyed("membresias", "id_membresia", "precio"), "id_membresia")
        .withColumn("mes", explode_months(start, date_sub(end, 1)))
        .groupBy("id_membresia", month)
        .agg(
            F.sum("count").alias("suscripciones"),
            F.sum(subscription_days).alias("dias"),
            F.sum(subscription_days * daily_price).alias("devengado"),
        )
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return members whose billed and paid totals differ. A positive balance is an amount due."""
    db = open_database(spark, source)
    billed_totals = (
        db["usuarios_membresias"]
        .join(db.keyed("membresias", "id_membresia", "precio"), "id_membresia")
        .groupBy("id_usuario")
        .agg(F.sum("precio").alias("facturado"))
    )
    return (
        db.keyed("usuarios", "id_usuario")
        .join(billed_totals, "id_usuario", "left")
        .join(payment_totals_per_member(db), "id_usuario", "left")
        .select(
            col("id_usuario").alias("id"),
            money.coalesce_to_zero("facturado").alias("facturado"),
            money.coalesce_to_zero("pagado").alias("pagado"),
        )
        .withColumn(
            "saldo", (col("facturado") - col("pagado")).cast(money.MONEY_TOTAL_TYPE)
        )
        .where("saldo != 0")
    )


def double_charges(
    spark: SparkSession, source: Source, *, seconds: int = 600
) -> DataFrame:
    """Find payments within ``seconds`` of a prior one with the same member, amount and method."""
    db = open_database(spark, source)
    match_keys = ("id_usuario", "monto", "metodo_pago")
    charges = db.payments(*match_keys, "fecha_pago").where(
        "id_usuario IS NOT NULL AND monto > 0"
    )
    return (
        with_previous(
            charges, match_keys, ["fecha_pago", "id"], shaped_like=db["pagos"]
        )
        .where(
            seconds_between(col("previous.fecha_pago"), col("fecha_pago")) <= seconds
        )
        .selectExpr(
            "id", "id_usuario", "monto", "fecha_pago", "previous.id AS id_anterior"
        )
    )
