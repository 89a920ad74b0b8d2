"""A queue of rows with missing dependencies. Pending rows never expire.

Each row is keyed by a hash of its missing dependency, so a run can look up the relevant rows by that column alone. Both
backing tables are append-only: a resolved row has its ticket released, and a row whose missing dependency changes is
released and enqueued again. A run therefore writes only the changes and leaves all other rows untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import Table, View, add_missing_columns

# Metadata columns that a row read from the queue carries until it has been re-evaluated.
PENDING_METADATA_COLUMNS = {"ticket": "binary", "awaited_before": "bigint"}


class PendingQueue:
    """Manages the two tables backing the ``WAITING_EVENTS`` or ``WAITING_EDGES`` view."""

    def __init__(self, warehouse: Warehouse, view: View):
        self.warehouse = warehouse
        self.filed, self.released = view.sources

    def was_used(self) -> bool:
        return self.warehouse.has_files(self.filed)

    def entries(self) -> DataFrame:
        """Return all entries not yet removed by ``sweep``, released or not. Filter them before calling ``still_due``."""
        return self.warehouse.read(self.filed)

    def still_due(self, entries: DataFrame, before_run: int | None = None) -> DataFrame:
        """Return the entries pending now, or at the start of ``before_run``, with ``PENDING_METADATA_COLUMNS``."""
        released = self.warehouse.read(self.released)
        if before_run is not None:
            entries = entries.filter(f"filed_run < {before_run}")
            released = released.filter(f"released_run < {before_run}")
        return entries.join(released, "ticket", "left_anti").withColumnRenamed(
            "awaited", "awaited_before"
        )

    def refile(self, evaluated_df: DataFrame, run_no: int) -> None:
        """Record each row's current missing dependency (``awaited``, null if resolved). This is idempotent."""
        changed = add_missing_columns(evaluated_df, PENDING_METADATA_COLUMNS).filter(
            "NOT awaited <=> awaited_before"
        )
        changed = changed.withColumns(
            {"filed_run": lit(run_no), "released_run": lit(run_no)}
        )
        hash_inputs = ", ".join(
            f"string({name})" for name in self.filed.columns if name != "ticket"
        )
        entries = add_missing_columns(
            changed.filter("awaited IS NOT NULL"), self.filed.columns
        )
        entries = entries.withColumn(
            "ticket", expr(f"unhex(sha2(to_json(array({hash_inputs})), 256))")
        )
        had_entries = self.was_used()
        # Enqueue before releasing, so that a failure between the two writes duplicates a row rather than losing it.
        self._add(self.filed, entries, f"filed_run = {run_no}")
        if had_entries:
            self._add(
                self.released,
                changed.filter("ticket IS NOT NULL"),
                f"released_run = {run_no}",
            )

    def sweep(
        self,
        finished_run: int | None = None,
        filter_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the queue: drop rows released up to ``finished_run`` (default: any run), then apply ``filter_fn``."""
        if not self.was_used():
            return
        released = self.warehouse.read(self.released)
        is_final = (
            lit(True) if finished_run is None else col("released_run") <= finished_run
        )
        if filter_fn or not released.filter(is_final).isEmpty():
            remaining = self.entries().join(
                released.filter(is_final), "ticket", "left_anti"
            )
            self.warehouse.rewrite(
                self.filed,
                (filter_fn(remaining) if filter_fn else remaining).hint("rebalance"),
            )
            self.warehouse.rewrite(
                self.released, released.filter(~is_final).hint("rebalance")
            )

    def _add(self, table: Table, df: DataFrame, run_predicate: str) -> None:
        if self.warehouse.has_files(table):
            df = df.join(
                self.warehouse.read(table).filter(run_predicate).select("ticket"),
                "ticket",
                "left_anti",
            )
        self.warehouse.append(table, df.hint("rebalance"))
