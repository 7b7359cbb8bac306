"""Reports for the May 2025 month-end close, with fixed dates and filters.

The parameters are pinned so that results are reproducible. To use another date or filter, call the
underlying report directly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gymfold.functions.membership import LABELS, STATES
from gymfold.reports import bookings, branches, catalog, members, retention, timetable
from gymfold.sources.database import Source

CLOSING_DAY = date(2025, 5, 31)
BRANCH = "Club Almirén"
CLASS = "Pedal Volcán"
PLAN = "Cumbre"
AUDITED_DAY = date(2025, 2, 19)


def membership_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the state of each membership as of the closing date."""
    return members.membership_status(spark, source, as_of=CLOSING_DAY)


def member_status_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's label, latest plan and expiry date as of the closing date."""
    return members.member_status_report(spark, source, as_of=CLOSING_DAY)


def member_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's profile as of the closing date."""
    return members.member_overview(spark, source, as_of=CLOSING_DAY)


def current_members(spark: SparkSession, source: Source) -> DataFrame:
    """Return members with at least a month of membership remaining on the closing date."""
    return members.members_by_status(
        spark, source, state=STATES.current, as_of=CLOSING_DAY
    )


def customers_due_to_renew(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose membership expires within a month of the closing date."""
    return members.report_by_label(
        spark, source, label=LABELS.expiring, as_of=CLOSING_DAY
    )


def customers_on_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose latest plan is ``PLAN``."""
    return members.report_by_plan(spark, source, plan=PLAN, as_of=CLOSING_DAY)


def branch_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the members of ``BRANCH``."""
    return members.members_by_branch(spark, source, branch=BRANCH)


def bookings_on_closing_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sessions booked for the closing date."""
    return bookings.bookings_today(spark, source, as_of=CLOSING_DAY)


def history_of_class(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booking history for ``CLASS``."""
    return bookings.history_by_class(spark, source, class_name=CLASS)


def history_of_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booking history for ``BRANCH``."""
    return bookings.history_by_branch(spark, source, branch=BRANCH)


def history_of_audited_day(spark: SparkSession, source: Source) -> DataFrame:
    """Return the booking history for ``AUDITED_DAY``."""
    return bookings.history_by_date(spark, source, day=AUDITED_DAY)


def active_members_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Count members with a valid subscription per branch and day, up to the closing date."""
    return retention.active_members_daily(spark, source, as_of=CLOSING_DAY)


def membership_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count members by state at each month end, up to the closing date."""
    return retention.membership_status_history(spark, source, as_of=CLOSING_DAY)


def renewal_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return renewal rates per plan and month, for grace periods ended by the closing date."""
    return retention.renewal_rates(spark, source, as_of=CLOSING_DAY)


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly retention for each registration cohort, up to the closing date."""
    return retention.cohort_retention(spark, source, as_of=CLOSING_DAY)


def branch_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each branch's KPIs as of the closing date."""
    return branches.branch_scorecard(spark, source, as_of=CLOSING_DAY)


def slot_utilisation(spark: SparkSession, source: Source) -> DataFrame:
    """Return session occupancy by branch, weekday and hour, up to the closing date."""
    return timetable.slot_utilisation(spark, source, as_of=CLOSING_DAY)


def requester_standing(spark: SparkSession, source: Source) -> DataFrame:
    """Return total paid and membership state per member in the request log, using the SQL UDFs."""
    return catalog.requester_standing(spark, source, as_of=CLOSING_DAY)


def booked_session_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count each member's booked sessions, using the SQL table function."""
    return catalog.booked_session_counts(spark, source, as_of=CLOSING_DAY)


def customers_per_branch(spark: SparkSession, source: Source) -> DataFrame:
    """Count members and their classes by branch and customer label, using the SQL views."""
    return catalog.customers_per_branch(spark, source, as_of=CLOSING_DAY)
