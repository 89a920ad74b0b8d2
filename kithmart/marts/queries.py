"""Mart jobs that run on the accepted rows of the tables in ``data_dir``. Each job uses a temporary warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kithmart.detail.rules import compute_accepted_layer
from kithmart.entities import (
    ACTIVITY,
    FRIEND,
    GROUP_MEMBER,
    Entity,
    Layer,
    with_ancestors,
)
from kithmart.functions.times import DateLike, DayRange, as_date, is_before_day
from kithmart.operators.lineage import materialize_layer
from kithmart.periods import MID_LAST_MONTH, REPORTING_DAYS
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import (
    COMMUNITY_STATS,
    GRAPH_STATS,
    PLATFORM_STATS,
    USER_CENTRALITY,
    Table,
)

MART_ENTITIES = (*ACTIVITY, GROUP_MEMBER, FRIEND)


def _load_accepted(spark: SparkSession, data_dir: str, *entities: Entity) -> Layer:
    accepted = compute_accepted_layer(
        SourceTables(spark, data_dir).landed_layer(*with_ancestors(*entities))
    )
    return {entity: accepted[entity] for entity in entities}


def _materialize_accepted(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> Layer:
    """Materialize only the columns the marts read, for reuse by jobs that publish more than once."""
    required_columns = ("user_id", "friend_id", "created_at", "joined_at", "loaded_at")
    detail = _load_accepted(spark, data_dir, *entities)
    return materialize_layer(
        {
            entity: df.select(
                *[name for name in required_columns if name in df.columns]
            )
            for entity, df in detail.items()
        }
    )
