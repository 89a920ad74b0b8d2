"""Table creation and layout jobs over the source tables in ``data_dir``. Each job uses a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from kithmart.entities import ACTIVITY, ENTITIES, POST
from kithmart.functions.times import month_key
from kithmart.ingest.batches import land_tables
from kithmart.marts.activity import union_activity_events
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import append_clustered
from kithmart.warehouse.tables import (
    DETAIL_TABLES,
    MARTS,
    PROCESSED_OBJECTS,
    Table,
    columns_of_type,
)

# Spark config key for the external database's JDBC URL, used when the caller does not pass one.
JDBC_URL_KEY = "spark.kithmart.jdbc.url"

ACTIVITY_BY_MONTH = Table(
    "data_mart",
    "activity",
    {
        **columns_of_type("string", "kind", "event_id", "user_id"),
        "created_at": "timestamp_ntz",
        "dt": "date",
        "month_key": "int",
    },
    key=("kind", "event_id"),
    partitioned_by=("month_key",),
)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, land the raw data, rerun creation, and return row counts for raw, detail and mart tables."""
    warehouse = Warehouse.temporary(spark)
    warehouse.create()
    land_tables(warehouse, SourceTables(spark, data_dir).landed_layer())
    Warehouse(spark, warehouse.root.path).create()
    tables = [("raw", entity.table) for entity in ENTITIES]
    tables += [
        (table.layer, table.name)
        for table in (PROCESSED_OBJECTS, *DETAIL_TABLES.values(), *MARTS)
    ]
    rows_sql = " UNION ALL ".join(
        f"SELECT '{layer}', '{name}', 1 FROM {warehouse.namespace(layer)}.{name}"
        for layer, name in tables
    )
    zero_counts_sql = ", ".join(f"('{layer}', '{name}', 0)" for layer, name in tables)
    counts_df = spark.sql(f"{rows_sql} UNION ALL VALUES {zero_counts_sql}").toDF(
        "layer", "table_name", "row_count"
    )
    return counts_df.groupBy("layer", "table_name").agg(
        F.sum("row_count").alias("row_count")
    )


def clustered_activity_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts, comments and reactions to one table, partitioned by month and sorted by day and user; read it back."""
    warehouse = Warehouse.temporary(spark)
    activity_df = union_activity_events(
        SourceTables(spark, data_dir).kept_layer(*ACTIVITY)
    )
    dated_df = activity_df.withColumn("dt", to_date("created_at")).withColumn(
        "month_key", month_key("dt")
    )
    append_clustered(warehouse, ACTIVITY_BY_MONTH, dated_df, sort_by=["dt", "user_id"])
    return warehouse.read(ACTIVITY_BY_MONTH)
