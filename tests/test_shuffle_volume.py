"""Test that jobs avoid unnecessary shuffles of full rows. All data is synthetic."""

from __future__ import annotations

from gymfold import open_database
from gymfold.jobs.seeding import write_seed_script
from gymfold.operators.numbering import Ranking
from gymfold.plans.loading import validate_tables
from gymfold.schema import MACHINES
from gymfold.session import GROUP_LIMIT
from gymfold.sources.layout import write_by_key
from gymfold.sources.scratch import stage
from tests.support.sessions import create_session, watched

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
ROW_COUNT = 10_000
TABLE_BYTES = 128 * ROW_COUNT


def create_db_with_machines(spark, folder, more: list[int]):
    """Return a database whose machines have long, incompressible descriptions.

    Machine 7 references a nonexistent branch.
    """
    ids_df = spark.range(ROW_COUNT).union(spark.createDataFrame(more, "long"))
    machines_df = ids_df.selectExpr(
        *("id", "'Remo' nombre", "sha2(string(id), 512) descripcion"),
        *("if(id = 7, 9, NULL) id_sede", "1 estado", "5 precio"),
    )
    return open_database(spark, folder).with_tables(
        maquinas=stage(machines_df.to(MACHINES.schema))
    )


def test_validation_shuffles_full_rows_only_for_suspected_violations(spark, empty):
    db = create_db_with_machines(
        create_session(spark, {GROUP_LIMIT: 1000}), empty, more=[3]
    )
    with watched(db.spark) as metrics:
        validated_df = validate_tables(db)["maquinas"]
    assert metrics.shuffled_bytes() < TABLE_BYTES / 4
    counts = sorted(validated_df.groupBy("outcome", "filas").count().collect())
    assert counts == [("FOREIGN_KEY", 1, 1), ("OK", 1, ROW_COUNT - 2), ("OK", 2, 1)]


def test_seed_script_shuffles_rows_once(spark, empty, tmp_path):
    db = create_db_with_machines(spark, empty, more=[])
    with watched(spark) as metrics:
        id_mapping_df = write_seed_script(spark, db, tmp_path)
    assert metrics.shuffled_bytes() < 1.7 * TABLE_BYTES
    assert (
        id_mapping_df.where("id_nuevo = if(id < 7, id + 1, id)").count()
        == ROW_COUNT - 1
    )


def test_sparse_and_negative_ids_get_consecutive_ranks(spark):
    ids = [-(2**63), -65, -64, -1, *range(130), *range(1000, 90_000, 999), 2**63 - 1]
    df = (
        create_session(spark, {GROUP_LIMIT: 12})
        .createDataFrame(ids[::-1], "long")
        .toDF("id")
    )
    ranking = Ranking.of(df, "id")
    ranked_df = ranking.with_place(df, "id", "place", df).select("place", "id")
    assert (sorted(ranked_df.collect()), ranking.count) == (
        list(enumerate(ids, 1)),
        len(ids),
    )


def test_bucketed_write_does_not_shuffle_key_hashes(spark, tmp_path):
    with watched(spark) as metrics:
        write_stats = write_by_key(
            spark.range(ROW_COUNT), str(tmp_path / "rows"), ["id"], buckets=2
        )
    assert write_stats == {"count": ROW_COUNT, "held": [0, 1]}
    assert metrics.shuffled_bytes() < 8 * ROW_COUNT
