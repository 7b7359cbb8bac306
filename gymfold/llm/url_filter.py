"""Filter web captures against the blocklists and allowlists in effect at fetch time.

If a domain was hijacked for a month, only that month's pages should be blocked. Timestamped list
entries are therefore converted to validity intervals and matched to captures with an as-of join.

Only DataFrame operations are used. The join is an equi-join on time buckets: each interval is
assigned to the one or two buckets it overlaps, with a bucket size scaled to its length. This bounds
the number of candidate intervals per capture and list, however long a pattern's history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from gymfold.llm.corpus import columns_except
from gymfold.operators.joins import salted_lookup
from gymfold.operators.running import with_previous
from gymfold.sources.scratch import self_contained, stage

# In ascending priority, used to break ties between entries with the same timestamp.
_ACTIONS = ["remove", "allow", "block"]
_MAX_TIME_MICROS = 1 << 59
_MATCHED_ENTRY_COLUMNS = ("list_name", "pattern", "valid_from", "valid_to")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a history of list changes into validity intervals for each pattern.

    An entry has a ``list_name``, a ``pattern`` such as ``example.org`` or ``example.org/forum``,
    an ``action`` of ``block``, ``allow`` or ``remove``, and a ``listed_at`` timestamp. It is valid
    until the next entry for that list and pattern. On equal timestamps, ``block`` takes precedence,
    then ``allow``, then ``remove``. Entries without a host, a timestamp or a known action are
    ignored, duplicates count once, and a null list name is treated as its own list.

    The result has ``list_name``, the normalised ``pattern``, a ``blocks`` flag, ``valid_from``,
    and ``valid_to``, which is exclusive and null for entries that are still active.
    """
    parsed_url = _parse_url(col("pattern"))
    changes = (
        entries.select(
            "list_name",
            when(size(parsed_url.labels) > 0, _pattern(parsed_url)).alias("pattern"),
            _to_timestamp("listed_at").alias("valid_from"),
            array_position(lit(_ACTIONS), lower(trim("action"))).alias("strength"),
        )
        .where("pattern IS NOT NULL AND valid_from IS NOT NULL AND strength > 0")
        .withColumn("age", -_to_micros("valid_from"))
    )
    group_keys = ["list_name", "pattern"]
    deduplicated = changes.groupBy(*group_keys, "valid_from", "age").agg(
        element_at(lit(_ACTIONS), F.max("strength").cast("int")).alias("action")
    )
    return (
        with_previous(
            deduplicated, group_keys, ["age"], "valid_from", shaped_like=changes
        )
        .where("action != 'remove'")
        .selectExpr(
            *group_keys,
            "action = 'block' AS blocks",
            "valid_from",
            "previous.valid_from AS valid_to",
        )
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each capture's ``url`` against the ``entries`` that were active at ``fetched_at``.

    A pattern matches its host and all subdomains, and its path and all subpaths. Scheme, user,
    port, query, fragment and host case are ignored. Active entries are ranked by longest host,
    then longest path, then block before allow, then list name.

    Return every row, including duplicates, with its original columns, ``blocked``, the active entry
    count ``n_active``, and the top-ranked entry's ``list_name``, ``pattern``, ``valid_from`` and
    ``valid_to``; input columns with those names are replaced. A capture without a host or a
    timestamp matches nothing and isn't blocked. Timestamps are compared without a time zone.
    """
    visit = struct("url", _to_timestamp("fetched_at").alias("fetched_at")).alias(
        "visit"
    )
    payload = struct(
        *columns_except(
            captures.columns, ["blocked", "n_active", *_MATCHED_ENTRY_COLUMNS]
        )
    )
    rows = captures.select(payload.alias("row"), visit)
    actions = _resolve_actions(rows.select("visit").distinct(), entries)
    hashed = rows.withColumn("place", xxhash64(col("row").cast("string")))
    return salted_lookup(hashed, actions, "visit", spread_by=["place"]).select(
        "row.*",
        coalesce(~col("entry.allows"), lit(False)).alias("blocked"),
        coalesce("n_active", lit(0)).alias("n_active"),
        *(f"entry.{name}" for name in _MATCHED_ENTRY_COLUMNS),
    )


@self_contained
def _resolve_actions(visits: DataFrame, entries: DataFrame) -> DataFrame:
    intervals = stage(_bucket_by_time(build_validity_intervals(entries)))
    candidates = _candidate_patterns(stage(visits), intervals)
    scales = intervals.select("pattern", "scale").distinct()
    matched = salted_lookup(
        candidates, scales, "pattern", spread_by=["visit"], how="inner"
    )
    timestamped = matched.withColumn("at", _to_micros("visit.fetched_at"))
    bucketed = stage(timestamped.withColumn("bucket", expr("shiftright(at, scale)")))
    join_keys = "pattern", "scale", "bucket"
    precedence = struct(
        (-col("labels")).alias("wider_host"),
        (-col("segments")).alias("wider_path"),
        (~col("blocks")).alias("allows"),
        *_MATCHED_ENTRY_COLUMNS,
    )
    return (
        salted_lookup(bucketed, intervals, *join_keys, spread_by=["visit"], how="inner")
        .where("at BETWEEN first AND last")
        .groupBy("visit")
        .agg(count("*").alias("n_active"), F.min(precedence).alias("entry"))
    )


def _bucket_by_time(intervals: DataFrame) -> DataFrame:
    """Assign each interval to buckets of ``2 ** scale`` microseconds, 1 to 16 times its length."""
    parsed_url = _parse_url(col("pattern"))
    derived_columns = {
        "labels": size(parsed_url.labels),
        "segments": size(parsed_url.segments),
        "first": _to_micros("valid_from"),
        "last": coalesce(_to_micros("valid_to") - 1, lit(_MAX_TIME_MICROS)),
    }
    buckets = expr("sequence(shiftright(first, scale), shiftright(last, scale))")
    return (
        intervals.withColumns(derived_columns)
        .withColumn("scale", expr("4 * length(hex(last - first))"))
        .withColumn("bucket", explode(buckets))
    )


def _candidate_patterns(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Generate the patterns that could match each visit, within the lists' range of depths."""
    depths = intervals.agg(F.min("labels"), F.max("labels"), F.max("segments")).head()
    min_labels, max_labels, max_segments = (depth or 0 for depth in depths)
    labels = col("address.labels")
    segments = col("address.segments")
    parent = struct(
        F.slice(labels, -col("kept_labels"), "kept_labels").alias("labels"),
        F.slice(segments, 1, "kept_segments").alias("segments"),
    )
    host_depths = sequence(lit(min_labels), least(size(labels), lit(max_labels)))
    path_depths = sequence(lit(0), least(size(segments), lit(max_segments)))
    return (
        visits.withColumn("address", _parse_url(col("visit.url")))
        .where(lit(min_labels > 0) & (size(labels) >= min_labels))
        .withColumn("kept_labels", explode(host_depths))
        .withColumn("kept_segments", explode(path_depths))
        .select("visit", _pattern(parent).alias("pattern"))
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into host ``labels`` and path ``segments``. The scheme is optional."""
    regex = r"^(?:(?:[a-zA-Z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^/?#]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
    host, path = (regexp_extract(btrim(url, lit(" \t\r\n")), regex, n) for n in (1, 2))
    return struct(
        array_remove(split(lower(host), r"\."), "").alias("labels"),
        array_remove(split(path, "/"), "").alias("segments"),
    )


def _pattern(parsed_url: Column) -> Column:
    return concat_ws("/", array_join(parsed_url.labels, "."), parsed_url.segments)


def _to_timestamp(name: str) -> Column:
    return col(name).try_cast("timestamp_ntz")


def _to_micros(name: str) -> Column:
    elapsed = col(name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("long")
