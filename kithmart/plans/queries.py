"""End-to-end jobs that span the layers. Each runs on the tables in ``data_dir`` and uses a temporary warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, json_tuple, when

from kithmart.detail.deletion import find_deletion_requests
from kithmart.detail.load import load_layer, read_detail, append_accepted_rows
from kithmart.detail.rules import compute_accepted_layer
from kithmart.entities import ENTITIES, EVENT_TYPES, Entity
from kithmart.functions.measures import totals
from kithmart.functions.times import (
    DateLike,
    DayRange,
    is_before_day,
    time_range_predicates,
)
from kithmart.ingest.batches import land_batches, land_tables
from kithmart.ingest.parsing import route_messages
from kithmart.ingest.rollup import LOAD_DATE, summarize_raw_layout, roll_up_batches
from kithmart.operators.combine import values_to_df, union_all
from kithmart.operators.lineage import materialize, materialize_layer
from kithmart.periods import (
    BACKUP_TIMES,
    FIRST_ROLLUP_TIME,
    LAST_BACKUP,
    LOSS,
    REPORTING_DAYS,
    TRANSPORT_DAYS,
    SCHEDULED_RUN_END_DATES,
)
from kithmart.session import (
    map_concurrently,
    create_scratch_folder,
    get_shuffle_partitions,
    run_concurrently,
)
from kithmart.sources.brokers import FolderBroker
from kithmart.sources.buckets import get_latest_object_states
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.backups import BackupStore
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import RAW_EVENTS, WAITING_EVENTS

DAILY_COUNT_COLUMNS = (
    *("total_posts", "total_comments", "total_reactions", "new_members"),
    *("dau", "wau", "mau", "total_friendships"),
)


def backup_restore_warehouse(
    spark: SparkSession, data_dir: str, backup_times: Sequence[datetime] = BACKUP_TIMES
) -> DataFrame:
    """Load a warehouse incrementally, back it up at the given times, then restore and profile each retained backup."""
    warehouse = Warehouse.temporary(spark)
    landed = SourceTables(spark, data_dir).landed_layer()
    store = BackupStore(spark, create_scratch_folder(spark, "backups").path)
    accepted = materialize_layer(compute_accepted_layer(landed))
    for run_no, (is_new, backup_time) in enumerate(
        zip(time_range_predicates("loaded_at", backup_times), [*backup_times, None]),
        start=1,
    ):
        land_tables(
            warehouse,
            {entity: df.filter(is_new) for entity, df in landed.items()},
            f"tables_{run_no}",
        )
        map_concurrently(
            spark,
            lambda entity: append_accepted_rows(
                warehouse, entity, accepted[entity].filter(is_new), run_no
            ),
            landed,
        )
        if backup_time:
            store.nightly(warehouse, backup_time)
    profiles = []
    for backup in store.backups():
        store.restore(backup, warehouse)
        profile = materialize(_profile_warehouse(warehouse))
        profiles.append(
            profile.selectExpr(f"TIMESTAMP_NTZ '{backup.taken_at}' AS taken_at", "*")
        )
    return union_all(profiles)


def _add_first_run_no(
    messages: DataFrame, run_end_dates: Sequence[DateLike]
) -> DataFrame:
    """Add the first ``run_no`` to consume each message. Runs stop at a partition's first message past their cutoff."""
    partition_keys = ["topic", "partition_no"]
    end_columns = [f"end_{i}" for i in range(len(run_end_dates))]
    end_offsets = [
        F.min(when(~is_before_day("sent_at", day), col("offset_no"))).alias(name)
        for day, name in zip(run_end_dates, end_columns)
    ]
    missed_runs_sql = " + ".join(
        f"zeroifnull(int(offset_no >= {name}))" for name in end_columns
    )
    # Safe to broadcast: the aggregate has one row per topic partition, regardless of message volume.
    joined_df = messages.join(
        broadcast(materialize(messages.groupBy(*partition_keys).agg(*end_offsets))),
        partition_keys,
    )
    return joined_df.selectExpr(*messages.columns, f"1 + {missed_runs_sql} AS run_no")


def _profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count, null count, string bytes and latest event time per entity in the raw and detail layers."""

    def compute_row_metrics(layer: str, entity: Entity, df: DataFrame) -> DataFrame:
        string_fields = [name for name in entity.fields if name != entity.time_field]
        return df.selectExpr(
            f"'{layer}' AS layer",
            f"'{entity.table}' AS table_name",
            "1 AS row_count",
            f"{' + '.join(f'int({name} IS NULL)' for name in entity.fields)} AS null_fields",
            f"{' + '.join(f'zeroifnull(octet_length({name}))' for name in string_fields)} AS string_bytes",
            f"CAST({entity.time_field or 'NULL'} AS timestamp_ntz) AS latest_time",
        )

    raw_df = warehouse.read(RAW_EVENTS)
    metric_dfs = []
    for entity, detail_df in read_detail(warehouse).items():
        parsed_df = raw_df.filter(col("entity_type") == entity.name).select(
            json_tuple("event_json", *entity.fields)
        )
        metric_dfs += [
            compute_row_metrics("raw", entity, parsed_df.toDF(*entity.fields)),
            compute_row_metrics("dds", entity, detail_df),
        ]
    table_names_df = values_to_df(
        warehouse.spark, "table_name", [entity.table for entity in ENTITIES]
    )
    return (
        union_all(
            [
                *metric_dfs,
                table_names_df.selectExpr("*", "explode(array('raw', 'dds')) AS layer"),
            ]
        )
        .groupBy("layer", "table_name")
        .agg(
            *totals("row_count", "null_fields", "string_bytes"),
            F.max("latest_time").alias("latest_time"),
        )
    )
