"""Incremental sessionization of user actions that may arrive out of order.

Each batch merges its new action timestamps with nearby stored sessions. It appends the resulting sessions, plus a
tombstone (``moments = 0``) for each session they replace. A batch reads only what earlier batches wrote, so a retry
appends identical rows, which are deduplicated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr
from pyspark.sql.streaming import StreamingQuery

from kithmart.functions.times import period_number, week_start
from kithmart.operators.combine import union_all
from kithmart.operators.lineage import materialize
from kithmart.streaming.live import start_upsert_stream
from kithmart.streaming.runner import drop_nearby_repeats
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import get_latest_versions
from kithmart.warehouse.tables import Table, columns_of_type

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * 60
SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"

SESSIONS = Table(
    "live",
    "sessions_versions",
    {
        "user_id": "string",
        **columns_of_type("timestamp_ntz", "session_start", "session_end"),
        **columns_of_type("bigint", "moments", "batch_no"),
        **columns_of_type("date", "first_week", "last_week"),
    },
    key=("user_id", "session_start", "session_end", "first_week", "last_week"),
    partitioned_by=("first_week", "last_week"),
)


def get_current_sessions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each session from rows of ``SESSIONS``, excluding tombstones."""
    latest = get_latest_versions(versions, SESSIONS.key, "batch_no")
    return latest.filter("moments > 0").select(
        "user_id", "session_start", "session_end", "moments"
    )


def track_sessions(
    warehouse: Warehouse, actions: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert all sessions, including open ones, into ``SESSIONS``. A late action can extend a session or merge two."""

    def merge_sessions(batch: DataFrame, batch_id: int) -> DataFrame:
        partial_sessions = _build_partial_sessions(batch)
        if batch_id > 0:
            partial_sessions = materialize(partial_sessions)
            stored_versions = _filter_nearby_sessions(
                warehouse.read(SESSIONS).filter(f"batch_no < {batch_id}"),
                partial_sessions,
            )
            partial_sessions = union_all(
                [
                    get_current_sessions(stored_versions).selectExpr(
                        "*", "true AS stored"
                    ),
                    partial_sessions,
                ]
            )
        partition_columns = {
            "first_week": week_start("session_start"),
            "last_week": week_start("session_end"),
        }
        return _compute_session_changes(partial_sessions).withColumns(partition_columns)

    action_times = drop_nearby_repeats(
        actions.select("user_id", "created_at").dropna()
    ).dropDuplicates()
    return start_upsert_stream(
        warehouse,
        SESSIONS,
        action_times,
        trigger_interval,
        merge_sessions,
        "append",
        stands="moments > 0",
    )


def _build_partial_sessions(action_times: DataFrame) -> DataFrame:
    """Pre-aggregate actions into one partial session per user and tumbling window.

    The window is as long as the session gap, so a user's actions within it always belong to the same session.
    """
    grouped = action_times.groupBy(
        "user_id", period_number("created_at", SESSION_GAP_SECONDS).alias("period")
    )
    return grouped.agg(
        expr("min(created_at) AS session_start"),
        expr("max(created_at) AS session_end"),
        expr("count(*) AS moments"),
        expr("false AS stored"),
    ).drop("period")


def _filter_nearby_sessions(
    versions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the affected users' stored rows, from partitions covering a week within the gap of a partial session."""
    boundary_weeks = array(
        week_start(f"session_start - {SESSION_GAP_INTERVAL}"),
        week_start(f"session_end + {SESSION_GAP_INTERVAL}"),
    )
    weeks = [
        week
        for (week,) in partial_sessions.select(explode(boundary_weeks))
        .distinct()
        .collect()
    ]
    partition_filter = (
        " OR ".join(f"DATE '{week}' BETWEEN first_week AND last_week" for week in weeks)
        or "false"
    )
    return versions.filter(partition_filter).join(
        partial_sessions.select("user_id").distinct(), "user_id", "left_semi"
    )


def _compute_session_changes(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial sessions within the session gap of each other, and return the resulting upserts and tombstones."""
    window_prefix = "PARTITION BY user_id ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    numbered = partial_sessions.selectExpr(
        "*",
        f"session_start > max(session_end) OVER ({window_prefix} 1 PRECEDING) + {SESSION_GAP_INTERVAL} AS after_pause",
    ).selectExpr(
        "*", f"count_if(after_pause) OVER ({window_prefix} CURRENT ROW) AS visit"
    )
    over_session = "OVER (PARTITION BY user_id, visit)"
    merged = numbered.selectExpr(
        "*",
        f"min(session_start) {over_session} AS visit_start",
        f"max(session_end) {over_session} AS visit_end",
        f"sum(moments) {over_session} AS visit_moments",
    ).filter("NOT stored OR moments < visit_moments")
    changes = merged.selectExpr(
        "user_id",
        """stack(2,
            session_start = visit_start, visit_start, visit_end, visit_moments,
            stored AND (session_start > visit_start OR session_end < visit_end), session_start, session_end, 0L
        ) AS (needed, session_start, session_end, moments)""",
    )
    return changes.filter("needed").drop("needed")
