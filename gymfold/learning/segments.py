"""Segment members by booking frequency, spend and days of inactivity."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    to_date,
)

from gymfold.facts import payment_totals_per_member
from gymfold.functions.clock import report_day
from gymfold.sources.database import Database, Source, open_database
from gymfold.sources.scratch import stage

FEATURE_COLUMNS = ["frecuencia", "gasto", "inactividad"]
_SEED = 1


def segment_members(
    spark: SparkSession, source: Source, *, as_of: date | None = None, segments: int = 5
) -> DataFrame:
    """Cluster all members with k-means on standardised features. Segment 0 books most often."""
    members_df = stage(
        _build_member_features(open_database(spark, source), report_day(as_of))
    )
    if members_df.isEmpty():
        return members_df.withColumn("segmento", lit(0))
    assembled_df = VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol="measures"
    ).transform(members_df)
    scaler = StandardScaler(withMean=True, inputCol="measures", outputCol="features")
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    model = KMeans(k=segments, seed=_SEED, tol=0.01).fit(scaled_df)

    frequencies = [centre[0] for centre in model.clusterCenters()]
    clusters_by_frequency = sorted(
        range(len(frequencies)), key=frequencies.__getitem__, reverse=True
    )
    segment = array_position(lit(clusters_by_frequency), col("prediction")) - 1
    return model.transform(scaled_df).select(
        *members_df.columns, segment.cast("int").alias("segmento")
    )


def _build_member_features(db: Database, as_of: date) -> DataFrame:
    bookings_df = (
        db["reserva_clases"]
        .groupBy("id_usuario")
        .agg(
            count("*").alias("reservas"),
            to_date(F.max("fecha_reserva")).alias("last_booked"),
        )
    )
    inactive_days = datediff(lit(as_of), coalesce("last_booked", "fecha_registro"))
    return (
        db.keyed("usuarios", "id_usuario", "fecha_registro")
        .join(bookings_df, "id_usuario", "left")
        .join(payment_totals_per_member(db), "id_usuario", "left")
        .select(
            col("id_usuario").alias("id"),
            log1p(coalesce("reservas", lit(0))).alias("frecuencia"),
            log1p(greatest("pagado", lit(0))).alias("gasto"),
            greatest(inactive_days, lit(0)).alias("inactividad"),
        )
    )
