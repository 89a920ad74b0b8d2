"""Table and view definitions for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from kithmart.entities import ACTIVITY, ENTITIES, EVENT_COLUMNS, Entity

# Writer options for long-lived or frequently copied files. Parquet v2 delta-encodes IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table definition. ``key`` lists the primary key columns, if any.

    A ``sharded`` table is hash-partitioned, so changing a few rows rewrites only the affected shards.
    """

    layer: str
    name: str
    columns: Mapping[str, str] = field(repr=False)
    key: tuple[str, ...] = ()
    partitioned_by: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    sharded: bool = False

    @property
    def file_options(self) -> Mapping[str, str]:
        """Parquet writer options. The raw and detail layers retain all events, so they use stronger compression."""
        return COMPACT_PARQUET_OPTIONS if self.layer in ("raw", "dds") else {}


@dataclass(frozen=True, eq=False)
class View:
    """A view definition. The SQL ``statement`` references its ``sources`` as ``{0}``, ``{1}`` and so on."""

    layer: str
    name: str
    statement: str = field(repr=False)
    sources: tuple[Table | View, ...] = field(repr=False)


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


# Ingestion metadata for an event. The field order defines arrival order: the load run that first saw the event (null
# in the raw layer), transport (topics before files), broker timestamp, source topic or file, log partition,
# offset or position in the file, and the file's storage system.
DELIVERY_TYPE = (
    "struct<run_no: int, transport: int, sent_at: timestamp_ntz, origin: string, partition_no: bigint, "
    "position: bigint, storage: string>"
)
BY_TOPIC, BY_FILE = 1, 2
MESSAGE_POSITION_EXPRS = (
    "delivery.origin AS topic",
    "delivery.partition_no",
    "delivery.position AS offset_no",
)

# Each row has either a delivery or, if it was already landed as a table row, a raw_id. Rows with a raw_id sort first.
ARRIVAL_ORDER = ("delivery", "raw_id")
LINEAGE_COLUMNS = {
    "raw_id": "bigint",
    "delivery": DELIVERY_TYPE,
    "loaded_at": "timestamp_ntz",
}


def add_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any of ``columns`` that are missing from ``df`` as typed nulls."""
    existing = set(df.columns)
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in columns.items()
        if name not in existing
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def add_lineage_columns(df: DataFrame) -> DataFrame:
    return add_missing_columns(df, LINEAGE_COLUMNS)


def _define_pending_view(layer: str, name: str, columns: Mapping[str, str]) -> View:
    """Define a view of rows queued on an ``awaited`` dependency and not yet released; see ``warehouse.waiting``."""
    queued = Table(
        layer,
        f"{name}_filed",
        {**columns, "awaited": "bigint", "filed_run": "int", "ticket": "binary"},
    )
    released = Table(
        layer, f"{name}_released", {"ticket": "binary", "released_run": "int"}
    )
    return View(
        layer,
        name,
        "SELECT * FROM {0} ANTI JOIN {1} USING (ticket)",
        (queued, released),
    )


def _define_run_log(layer: str, name: str) -> Table:
    return Table(layer, name, {"run_no": "int"}, key=("run_no",))


RAW_COLUMNS = {
    **columns_of_type("string", "batch_id", "entity_type", "event_json"),
    **LINEAGE_COLUMNS,
}
# Batches are small and short-lived, so their files are only sorted by entity. Daily data is partitioned by entity.
RAW_BATCHES = Table("raw", "batches", RAW_COLUMNS, partitioned_by=("batch_id",))
RAW_DAYS = Table(
    "raw",
    "days",
    {**RAW_COLUMNS, "load_date": "date"},
    partitioned_by=("load_date", "entity_type"),
)
# During a rollup, a batch is read from its landing partition until that is removed. The broadcast is small: one ID
# per batch, all of which the catalog already lists.
ROLLED_EVENTS = View(
    "raw",
    "rolled_events",
    "SELECT /*+ BROADCAST(apart) */ * FROM {0} ANTI JOIN (SELECT DISTINCT batch_id FROM {1}) apart USING (batch_id)",
    (RAW_DAYS, RAW_BATCHES),
)
RAW_EVENTS = View(
    "raw",
    "events",
    " UNION ALL ".join(
        f"SELECT {', '.join(RAW_COLUMNS)} FROM {source}" for source in ("{0}", "{1}")
    ),
    (RAW_BATCHES, ROLLED_EVENTS),
)

# In the two tracking tables below, each batch has its own ``part`` partition until rollup moves it to this shared one.
ROLLED_UP_MARKER = "_rolled_up"
PROCESSED_OBJECTS = Table(
    "raw",
    "processed_objects",
    {
        **columns_of_type("string", "storage", "object_key"),
        **columns_of_type("timestamp_ntz", "modified_at", "processed_at"),
        **columns_of_type("bigint", "events", "rows_inserted"),
        **columns_of_type("string", "batch_id", "part"),
    },
    key=("storage", "object_key"),
    partitioned_by=("part",),
)
# One row per partition per topic read. The bookmark is the broker position to resume from.
TOPIC_PROGRESS = Table(
    "raw",
    "topic_progress",
    {
        **columns_of_type("string", "batch_id", "consumer", "topic", "read_id"),
        **columns_of_type(
            "bigint", "batch_no", "partition_no", "messages", "next_offset"
        ),
        "bookmark": "struct<log: bigint, position: bigint>",
        "part": "string",
    },
    key=("batch_id", "read_id", "partition_no"),
    partitioned_by=("part",),
)
NAMED_BATCHES = Table("raw", "named_batches", {"batch_id": "string"})


def _define_detail_table(entity: Entity) -> Table:
    """Define an entity's detail table. Activity is partitioned by month so marts scan only the months they need."""
    partition_cols = {"month_key": "int"} if entity in ACTIVITY else {}
    columns = {**entity.columns, **LINEAGE_COLUMNS, "run_no": "int", **partition_cols}
    return Table(
        "dds",
        entity.table,
        columns,
        key=entity.key,
        partitioned_by=tuple(partition_cols),
        bucketed_by=entity.key,
    )


DETAIL_TABLES = {entity: _define_detail_table(entity) for entity in ENTITIES}
# Orphan events, with their unresolved reference, their key hash and the run that first saw them.
WAITING_EVENTS = _define_pending_view(
    "dds",
    "waiting_events",
    {
        **columns_of_type("string", "entity_type", "status", "bad_field", "event_json"),
        **EVENT_COLUMNS,
        **LINEAGE_COLUMNS,
        "key_hash": "bigint",
        "run_no": "int",
    },
)
REJECTED_EVENTS = Table(
    "dds",
    "rejected_events",
    {
        **columns_of_type("string", "entity_type", "status", "bad_field", "event_json"),
        **LINEAGE_COLUMNS,
        "run_no": "int",
    },
    key=("entity_type", *ARRIVAL_ORDER),
)
QUARANTINE = View(
    "dds",
    "quarantine",
    " UNION ALL ".join(
        f"SELECT {', '.join(REJECTED_EVENTS.columns)} FROM {source}"
        for source in ("{0}", "{1}")
    ),
    (REJECTED_EVENTS, WAITING_EVENTS),
)
LOAD_REPORTS = Table(
    "dds",
    "load_reports",
    {
        "run_no": "int",
        "entity_type": "string",
        **columns_of_type(
            "bigint", "inserted", "orphans_admitted", "waiting", "ok_rows", "error_rows"
        ),
    },
    key=("run_no", "entity_type"),
)
LOADED_BATCHES = Table(
    "dds", "loaded_batches", {"batch_id": "string", "run_no": "int"}, key=("batch_id",)
)
LOADED_RUNS = _define_run_log("dds", "loaded_runs")
# Tombstones: the key of each deleted row, with its event time and the deletion run that removed it.
DELETED_KEYS = Table(
    "dds",
    "deleted_keys",
    {
        **columns_of_type("string", "entity_type", "key_1", "key_2"),
        "event_time": "timestamp_ntz",
        "run_no": "int",
    },
    key=("entity_type", "key_1", "key_2"),
)
PROPAGATED_DELETIONS = _define_run_log("dds", "propagated_deletions")

VERTEX_COLUMNS = {
    **columns_of_type(
        "string",
        "label",
        "vertex_id",
        "second_id",
        "content",
        "owner_id",
        "ref_id",
        "kind",
    ),
    "created_at": "timestamp_ntz",
}
EDGE_COLUMNS = {
    **columns_of_type(
        "string", "rel", "src_label", "src", "dst_label", "dst", "reaction"
    ),
    "ts": "timestamp_ntz",
}
# A vertex's ``shard`` is the lower bound of its key range; see ``graph.shards``.
VERTICES = Table(
    "graph",
    "vertices",
    {**VERTEX_COLUMNS, "shard": "string"},
    key=("label", "vertex_id", "second_id"),
    partitioned_by=("label", "shard"),
)
# An edge's ``part`` is the month of its timestamp, or a shard number if it has no timestamp.
EDGES = Table(
    "graph",
    "edges",
    {**EDGE_COLUMNS, **columns_of_type("int", "offered_run", "added_run", "part")},
    key=tuple(EDGE_COLUMNS),
    partitioned_by=("rel", "part"),
    sharded=True,
)
# Edges with a missing vertex: either an endpoint or the third vertex that comment edges also require.
CANDIDATE_EDGE_COLUMNS = {
    **EDGE_COLUMNS,
    **columns_of_type("string", "also_label", "also"),
}
WAITING_EDGES = _define_pending_view(
    "graph", "waiting_edges", {**CANDIDATE_EDGE_COLUMNS, "offered_run": "int"}
)
SYNCED_RUNS = _define_run_log("graph", "synced_runs")


def define_daily_mart(
    name: str, measures: Mapping[str, str], dimensions: tuple[str, ...] = ()
) -> Table:
    """Define a mart partitioned by day, so that each day can be overwritten independently."""
    columns = {"dt": "date", **columns_of_type("string", *dimensions), **measures}
    return Table(
        "data_mart", name, columns, key=("dt", *dimensions), partitioned_by=("dt",)
    )


PLATFORM_STATS = define_daily_mart(
    "daily_platform_stats",
    {
        **columns_of_type("bigint", "total_posts", "total_comments", "total_reactions"),
        "interactions_per_post": "double",
        **columns_of_type("bigint", "dau", "wau", "mau"),
        **columns_of_type("double", "dau_wau_ratio", "wau_mau_ratio"),
    },
)
COMMUNITY_STATS = define_daily_mart(
    "community_daily_stats",
    columns_of_type("bigint", "new_members", "posts", "comments", "reactions"),
    ("community_id",),
)
GRAPH_STATS = define_daily_mart(
    "social_graph_stats", {"avg_friends": "double", "total_friendships": "bigint"}
)
USER_CENTRALITY = define_daily_mart(
    "social_user_centrality",
    {"degree": "bigint", "degree_centrality": "double"},
    ("user_id",),
)
MARTS = (PLATFORM_STATS, COMMUNITY_STATS, GRAPH_STATS, USER_CENTRALITY)
RESTATED_RUNS = _define_run_log("data_mart", "restated_runs")

# One table per layer with Bloom filters of each data file's keys. They can be rebuilt, so backups exclude them.
KEY_FILTER_TABLES = {
    layer: Table(
        layer,
        "key_filters",
        {"table_name": "string", "file_id": "bigint", "bits": "binary"},
    )
    for layer in ("raw", "dds", "graph")
}

CORE_TABLES = (
    *(RAW_BATCHES, RAW_DAYS, PROCESSED_OBJECTS, TOPIC_PROGRESS, NAMED_BATCHES),
    *(*DETAIL_TABLES.values(), *WAITING_EVENTS.sources, REJECTED_EVENTS),
    *(LOAD_REPORTS, LOADED_BATCHES, LOADED_RUNS, DELETED_KEYS, PROPAGATED_DELETIONS),
    *(VERTICES, EDGES, *WAITING_EDGES.sources, SYNCED_RUNS),
    *(*MARTS, RESTATED_RUNS),
)
RAW_ENTITY_VIEWS = tuple(
    View(
        "raw",
        entity.table,
        f"SELECT * FROM {{0}} WHERE entity_type = '{entity.name}'",
        (RAW_EVENTS,),
    )
    for entity in ENTITIES
)
CORE_VIEWS = (RAW_EVENTS, *RAW_ENTITY_VIEWS, WAITING_EVENTS, QUARANTINE, WAITING_EDGES)
