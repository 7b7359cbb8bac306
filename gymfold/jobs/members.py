"""Jobs that register members and merge duplicate accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gymfold.jobs.runner import RequestSource, apply_requests
from gymfold.plans.merging import MERGES, plan_merge
from gymfold.plans.registration import REGISTRATIONS
from gymfold.reports.duplicates import duplicate_member_groups
from gymfold.sources.database import Source
from gymfold.sources.scratch import stage, staging_scope
from gymfold.sources.store import Output, Store


def register_members(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    requests: RequestSource = None,
) -> DataFrame:
    """Register new members, creating each member, subscription and first payment atomically."""
    return apply_requests(Store(spark, source, output), REGISTRATIONS, requests)[
        REGISTRATIONS.log
    ]


def merge_duplicate_members(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Merge each group from ``duplicate_member_groups`` into its lowest id, and summarise each merge.

    All payments and subscriptions are preserved. Removed accounts and duplicate bookings are
    published alongside the main tables. A rerun is a no-op.
    """
    store = Store(spark, source, output)
    db = store.current()
    with staging_scope(spark):
        duplicate_groups = duplicate_member_groups(spark, db).where("cuentas > 1")
        id_mapping = stage(
            duplicate_groups.selectExpr("id AS id_usuario", "id_grupo AS kept")
        )
        if MERGES not in db or not id_mapping.isEmpty():
            db = store.publish(db, plan_merge(db, id_mapping))
    return db[MERGES]
