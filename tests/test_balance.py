"""Test skew handling for a hot key with a third of all rows, and predicate pushdown in scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gymfold import open_database
from gymfold.jobs.bookings import admit_bookings
from gymfold.operators.joins import lookup, union_all
from gymfold.operators.running import with_row_number
from gymfold.reports import closing
from gymfold.reports.requests import registration_records
from gymfold.session import GROUP_LIMIT, defaults_within
from gymfold.sources.scratch import stage
from tests.support.club import Club
from tests.support.compare import get_physical_plan, collect_values
from tests.support.sessions import create_session, watched

ROW_COUNT = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows in a session with scaled-down thresholds. Key 0 arrives in one burst."""
    session = create_session(
        spark,
        {
            GROUP_LIMIT: 2000,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        },
    )
    df = session.range(ROW_COUNT, numPartitions=16)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "IF(id % 3 = 0, id, id * id) AS seq"
    )


def get_max_task_share(df) -> float:
    """Return the fraction of rows processed by the largest task in the final stage."""
    partition_stats = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(row[1] for row in partition_stats.collect()) / ROW_COUNT


def test_lookup_avoids_skew_of_plain_join_to_aggregate(skewed):
    counts = skewed.groupBy("key").count()
    assert get_max_task_share(skewed.join(counts, "key", "left")) > 0.33
    assert get_max_task_share(lookup(skewed, counts, "key")) < 0.1


def test_row_number_distributes_hot_key_across_tasks(skewed):
    assert (
        get_max_task_share(with_row_number(skewed, ["key"], ["seq"], "position")) < 0.1
    )


def test_row_number_avoids_skew_when_input_is_partitioned_by_key(skewed):
    assert (
        get_max_task_share(
            with_row_number(skewed.repartition("key"), ["key"], ["seq"], "n")
        )
        < 0.1
    )


def test_row_number_does_not_recompute_join_for_hot_keys(skewed):
    """A join over only the hot rows would have a single key, so Spark may run it in one task."""
    joined = lookup(skewed, skewed.groupBy("key").count(), "key")
    plan = get_physical_plan(
        with_row_number(joined, ["key"], ["seq"], "position", shaped_like=skewed)
    )
    assert plan.count("Join") == 1


@pytest.fixture(scope="module")
def lopsided(skewed, empty):
    """Return a database with a third of bookings on one member and of requests on one email."""
    db = open_database(skewed.sparkSession, empty)

    def make_table(name: str, row_count: int, *exprs: str):
        df = db.spark.range(row_count, numPartitions=8).selectExpr(*exprs)
        return stage(union_all([db[name], df]))

    skewed_key = "IF(id % 3 = 0, 0, id % 20000)"
    session_exprs = (
        "0 id_sede",
        "0 id_clase",
        "0 id_trabajador",
        "DATE '2025-01-01' fecha",
    )
    applicant_exprs = (
        "'Eva' nombre",
        "DATE '2000-01-01' fecha_nacimiento",
        "0 id_membresia",
    )
    request_exprs = (
        "id seq",
        "'alta' tipo",
        f"string({skewed_key}) correo",
        "TIMESTAMP_NTZ '2025-06-01' momento",
    )
    booking_exprs = f"{skewed_key} id_usuario", "id % 5000 id_horario"
    dimensions = "sedes", "clases", "trabajadores"
    return db.with_tables(
        **{
            name: make_table(name, 1, "id", f"'{closing.CLASS}' nombre")
            for name in dimensions
        },
        membresias=make_table("membresias", 1, "id", "1.0 precio", "30 duracion_dias"),
        usuarios=make_table("usuarios", 20_000, "id", "md5(string(id)) nombre"),
        horarios=make_table("horarios", 5000, "id", *session_exprs),
        reserva_clases=make_table("reserva_clases", ROW_COUNT, "id", *booking_exprs),
        solicitudes=make_table(
            "solicitudes", ROW_COUNT, *request_exprs, *applicant_exprs
        ),
    )


@pytest.mark.parametrize(
    "report",
    [closing.customers_per_branch, closing.history_of_class, registration_records],
)
def test_large_shuffles_are_balanced_across_tasks(lopsided, report):
    with (
        defaults_within(
            lopsided.spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}
        ),
        watched(lopsided.spark) as tracker,
    ):
        report(lopsided.spark, lopsided).write.format("noop").mode("append").save()
    large_shuffles = [
        counts
        for counts in tracker.shuffled_rows_per_task()
        if sum(counts) >= ROW_COUNT
    ]
    assert large_shuffles and all(
        max(counts) < 0.1 * sum(counts) for counts in large_shuffles
    )


def test_incremental_batch_pushes_down_key_ranges(spark, tmp_path, staged_plans):
    club = Club()
    spark = create_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    for i in range(1, 10):
        club.ask("reserva", id_horario=club.add("horarios", id=10 * i))
    request_log = open_database(spark, club.write(tmp_path))["solicitudes"]
    admit_bookings(spark, tmp_path, tmp_path, requests=request_log.where("seq <= 7"))
    outcomes = admit_bookings(
        spark, tmp_path, tmp_path, requests=request_log.where("seq >= 6")
    )
    assert collect_values(outcomes, "id") == list(range(1, 10))
    for column, low, high in (("seq", 6, 9), ("id_horario", 80, 90), ("id", 80, 90)):
        pushed_filters = (
            f"GreaterThanOrEqual({column},{low}), LessThanOrEqual({column},{high})"
        )
        assert any(pushed_filters in plan for plan in staged_plans)


def test_status_report_scans_each_table_once(spark, sample):
    assert (
        get_physical_plan(closing.member_status_report(spark, sample)).count("FileScan")
        == 3
    )


def get_table_scans(spark, report, source) -> dict[str, str]:
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    matches = re.finditer(
        r"FileScan.*/(\w+)\.parquet.*", get_physical_plan(report(session, source))
    )
    return {match[1]: match[0] for match in matches}


@pytest.mark.parametrize(
    ("report", "table", "pushed"),
    [
        (closing.history_of_audited_day, "horarios", "EqualTo(fecha,2025-02-19)"),
        (closing.bookings_on_closing_day, "horarios", "EqualTo(fecha,2025-05-31)"),
        (closing.history_of_class, "clases", f"EqualTo(nombre,{closing.CLASS})"),
        (closing.branch_directory, "sedes", f"EqualTo(nombre,{closing.BRANCH})"),
    ],
)
def test_report_filters_are_pushed_down(spark, sample, report, table, pushed):
    assert pushed in get_table_scans(spark, report, sample)[table]
