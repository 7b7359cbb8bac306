"""Approximate aggregations using mergeable sketches. They scan all rows but shuffle only sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    spark_partition_id,
)

from gymfold.facts import sessions_with_class
from gymfold.functions.clock import month_start, seconds_between, session_start
from gymfold.schema import BOOKING, REQUEST_LOG
from gymfold.sources.database import Source, open_database

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# A frequent-items sketch with k counters has a maximum error of 3.5 / k of the total row count.
_COUNTER_ERROR = 3.5
# Number of intermediate tasks that merge the per-partition sketches before the final merge.
_MERGE_FANOUT = 256


def approx_active_members(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct members with bookings per branch and month. Null keys mark cube totals."""
    db = open_database(spark, source)
    sessions = db.keyed(
        "horarios", "id_horario", "id_sede", month_start("fecha").alias("mes")
    )
    return (
        db["reserva_clases"]
        .join(sessions, "id_horario")
        .where("id_usuario IS NOT NULL AND id_sede IS NOT NULL")
        .groupBy("id_sede", "mes")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("id_usuario", _HLL_BITS).alias("sketch"),
        )
        .cube("id_sede", "mes")
        .agg(
            F.sum("rows").alias("reservas"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("usuarios"),
        )
    )


def approx_booking_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 booking lead time per class, in seconds."""
    db = open_database(spark, source)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    lead_seconds = floor(seconds_between(col("fecha_reserva"), col("start"))).cast(
        "long"
    )
    percentiles = percentile_approx(
        lead_seconds, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        db["reserva_clases"]
        .join(sessions_with_class(db, session_start().alias("start")), "id_horario")
        .groupBy("id_clase")
        .agg(
            count("*").alias("reservas"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def approx_request_hot_spots(
    spark: SparkSession, source: Source, *, share: float = 0.002
) -> DataFrame:
    """Find the heavy-hitter session and member IDs in booking requests, including retries.

    Every ID with at least ``share`` of the requests is returned. IDs below half that threshold are
    never returned.
    """
    requests = open_database(spark, source)[REQUEST_LOG].where(col("tipo") == BOOKING)
    margin = share / 4
    num_counters = math.ceil(_COUNTER_ERROR / margin)
    sketch = expr(f"approx_top_k_accumulate(id, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    frequent_items = expr(f"approx_top_k_estimate({merge_sql}, {num_counters})")
    return (
        requests.select(
            col("id_horario").alias("horario"), col("id_usuario").alias("usuario")
        )
        .unpivot([], ["horario", "usuario"], "entidad", "id")
        .withColumn("lane", spark_partition_id() % _MERGE_FANOUT)
        .groupBy("entidad", "lane")
        .agg(count("*").alias("requests"), sketch.alias("sketch"))
        .groupBy("entidad")
        .agg(F.sum("requests").alias("requests"), frequent_items.alias("frequent"))
        .select("entidad", "requests", inline("frequent").alias("id", "solicitudes"))
        .where(
            isnotnull("id") & (col("solicitudes") >= col("requests") * (share - margin))
        )
        .drop("requests")
    )
