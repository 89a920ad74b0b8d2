"""Merge-on-read tables maintained by streaming upserts.

Each batch appends its changed rows to ``<name>_versions``, tagged with the batch number, so the cost is proportional
to the changes and retries are idempotent. The view ``<name>`` exposes the latest version of each key, and periodic
compaction drops older versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from kithmart.streaming.runner import run_stream
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import compact_versions
from kithmart.warehouse.tables import Table

BATCHES_PER_COMPACTION = 16


def start_upsert_stream(
    warehouse: Warehouse,
    table: Table,
    stream: DataFrame,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch,
    output_mode: str = "update",
    stands: str = "true",
) -> StreamingQuery:
    """Start a query that applies ``transform`` to each batch and upserts the result.

    A key is treated as deleted if its latest version fails the SQL predicate ``stands``.
    """
    view_columns = ", ".join(
        name
        for name in table.columns
        if name not in ("batch_no", *table.partitioned_by)
    )
    version_rank = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY batch_no DESC)"
    warehouse.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {get_view_name(warehouse, table)} AS SELECT {view_columns} "
        f"FROM (SELECT *, {version_rank} AS age FROM {warehouse.table_name(table)}) WHERE age = 1 AND {stands}"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            # Compact only committed batches, so that a retry of this batch sees the same history.
            compact_versions(
                warehouse, table, "batch_no", among=f"batch_no < {batch_id}"
            )
            warehouse.expire(table)
        updates = transform(batch, batch_id).withColumn("batch_no", lit(batch_id))
        warehouse.append(
            table,
            (
                updates.hint("rebalance", *table.partitioned_by)
                if table.partitioned_by
                else updates
            ),
        )
        warehouse.spark.catalog.refreshTable(warehouse.table_name(table))

    return run_stream(
        warehouse, table.name, stream, upsert, trigger_interval, output_mode
    )


def get_view_name(warehouse: Warehouse, table: Table) -> str:
    return warehouse.table_name(table).removesuffix("_versions")


def read_current_rows(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the current row for each key, from the same view that SQL users query."""
    return warehouse.spark.table(get_view_name(warehouse, table))
