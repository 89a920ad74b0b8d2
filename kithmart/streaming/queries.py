"""Run the streaming jobs on the tables in ``data_dir``.

Each job processes the rows that landed before ``restart_at``, stops, and resumes from its checkpoint for the rest.
It writes to a temporary warehouse, from which the final result is read.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from kithmart.entities import ACTIVITY, COMMENT, FRIEND, POST, REACTION, Entity, Layer
from kithmart.functions.times import DateLike, is_before_day
from kithmart.marts.activity import union_activity_events
from kithmart.periods import LAST_MONTH
from kithmart.sources.tables import SourceTables
from kithmart.streaming import counts
from kithmart.streaming.early_comments import EARLY_COMMENTS, track_early_comments
from kithmart.streaming.live import read_current_rows
from kithmart.streaming.sessions import SESSIONS, track_sessions
from kithmart.warehouse.catalog import Warehouse
