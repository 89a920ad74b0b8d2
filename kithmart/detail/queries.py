"""Detail-layer jobs over the source tables in ``data_dir``. Each job uses a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithmart.detail.admission import simulate_scheduled_loads
from kithmart.detail.deletion import delete_cascading, find_deletion_requests
from kithmart.detail.load import (
    build_load_audit,
    load_entity,
    load_layer,
    get_load_statuses,
    read_detail,
)
from kithmart.detail.quarantine import write_quarantine
from kithmart.detail.rules import compute_accepted_layer, with_load_status
from kithmart.entities import (
    COMMENT,
    COMMUNITY,
    EVENT_TYPES,
    FRIEND,
    GROUP_MEMBER,
    LIKE,
    MEDIA,
    PINNED_POST,
    POST,
    REACTION,
    USER,
    Entity,
    Layer,
    with_ancestors,
)
from kithmart.functions.times import DateLike, is_before_day, time_range_predicates
from kithmart.ingest.parsing import route_messages
from kithmart.operators.combine import values_to_df, union_all
from kithmart.operators.lineage import materialize_layer, ensure_min_partitions
from kithmart.periods import LAST_MONTH, RUN_END_DATES
from kithmart.session import run_concurrently
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import (
    ARRIVAL_ORDER,
    DETAIL_TABLES,
    LOAD_REPORTS,
    MESSAGE_POSITION_EXPRS,
    QUARANTINE,
)


def load_users(
    spark: SparkSession, data_dir: str, first_run_cutoff: DateLike = LAST_MONTH
) -> DataFrame:
    """Load users landed before ``first_run_cutoff``, then all users, and return each with the run that inserted it."""
    warehouse = Warehouse.temporary(spark)
    landed_df = SourceTables(spark, data_dir).landed(USER)
    load_entity(
        warehouse,
        USER,
        landed_df.filter(is_before_day("loaded_at", first_run_cutoff)),
        run_no=1,
    )
    load_entity(warehouse, USER, landed_df, run_no=2)
    return warehouse.read(DETAIL_TABLES[USER]).select(*USER.fields, "raw_id", "run_no")


def load_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first complete row for each community."""
    return _load_and_read_entity(spark, data_dir, COMMUNITY)


def load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first complete row for each post whose author exists."""
    return _load_and_read_entity(spark, data_dir, POST)


def load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first complete row for each comment whose author and post exist."""
    return _load_and_read_entity(spark, data_dir, COMMENT)


def load_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first membership for each existing community and user, by arrival order rather than ``joined_at``."""
    return _load_and_read_entity(spark, data_dir, GROUP_MEMBER)


def load_pinned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pinned posts whose community and post exist, deduplicated on that pair."""
    return _load_and_read_entity(spark, data_dir, PINNED_POST)


def load_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load friendships between distinct, existing users, deduplicated on the ordered pair."""
    return _load_and_read_entity(spark, data_dir, FRIEND)


def load_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first valid row for each like by an existing user. A user may like the same target many times."""
    return _load_and_read_entity(spark, data_dir, LIKE)


def load_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first valid row for each reaction by an existing user, whether or not its target exists."""
    return _load_and_read_entity(spark, data_dir, REACTION)


def load_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load media and return the load status of every landed row."""
    warehouse, landed_layer = _load_entities(spark, data_dir, *with_ancestors(MEDIA))
    return with_load_status(
        MEDIA, landed_layer[MEDIA], warehouse.read(DETAIL_TABLES[MEDIA])
    ).select("raw_id", "media_id", "status")


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten entities and count each status per entity."""
    return build_load_audit(*_load_entities(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every landed row that a load rejects, and return each with its status and failing field."""
    warehouse = Warehouse.temporary(spark)
    landed_layer = SourceTables(spark, data_dir).landed_layer()
    accepted_layer = {
        entity: df.select(*entity.key, *ARRIVAL_ORDER)
        for entity, df in compute_accepted_layer(landed_layer).items()
    }
    write_quarantine(warehouse, landed_layer, materialize_layer(accepted_layer))
    return warehouse.read(QUARANTINE).select(
        "entity_type", "raw_id", "status", "bad_field"
    )


def _load_entities(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> tuple[Warehouse, Layer]:
    warehouse = Warehouse.temporary(spark)
    landed_layer = SourceTables(spark, data_dir).landed_layer(*entities)
    load_layer(warehouse, landed_layer)
    return warehouse, landed_layer


def _load_and_read_entity(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    warehouse, _ = _load_entities(spark, data_dir, *with_ancestors(entity))
    return warehouse.read(DETAIL_TABLES[entity]).select(*entity.fields, "raw_id")
