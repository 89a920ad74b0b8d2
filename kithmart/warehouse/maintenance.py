"""Table maintenance: daily partition overwrites, deduplication by version, compaction and clustering."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from kithmart.functions.times import is_on_days
from kithmart.operators.combine import join_dimension
from kithmart.operators.lineage import materialize
from kithmart.operators.ranking import first_per_key
from kithmart.session import get_shuffle_partitions
from kithmart.warehouse.catalog import (
    Warehouse,
    partition_filter_sql,
    partition_path_sql,
    collect_partitions,
)
from kithmart.warehouse.tables import Table

TARGET_FILE_BYTES = 256 << 20


def overwrite_daily_partitions(
    warehouse: Warehouse,
    mart: Table,
    df: DataFrame,
    days: Collection[date],
    prepartitioned: bool = False,
) -> None:
    """Overwrite the given days of a daily mart, truncating days with no new rows. Rows for other days are ignored.

    Null measures are stored as zero, and nothing is written if a column is missing. Unless ``prepartitioned`` is set,
    rows are range-partitioned by the mart's key, which spreads small days across tasks and splits large ones.
    """
    df = df.filter(is_on_days("dt", days)).fillna(0)
    if not prepartitioned:
        # Range partitioning needs an extra sampling pass, which is unnecessary for a mart with one row per day.
        repartition = df.repartition if mart.key == ("dt",) else df.repartitionByRange
        df = repartition(get_shuffle_partitions(warehouse.spark), *mart.key)
    warehouse.replace_partitions(mart, df, days)


def get_latest_versions(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate an append-only table, keeping the row with the highest ``version_col`` for each key."""
    return first_per_key(df, key, [desc(version_col)])


def read_matching_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> DataFrame:
    """Read only the table partitions that the rows in ``df`` belong to."""
    return warehouse.read(table).filter(
        partition_filter_sql(table, collect_partitions(table, df))
    )


def compact_versions(
    warehouse: Warehouse, table: Table, version_col: str, among: str = "true"
) -> DataFrame:
    """Rewrite a table with only the latest version of each key. Rows failing the SQL predicate ``among`` are unchanged.

    Partitions without older versions are skipped. Returns the deduplicated keys with a ``versions_dropped`` count.
    """
    stored_df = warehouse.read(table)
    partitions = None
    counts_df = (
        stored_df.filter(among)
        .groupBy(*table.key)
        .agg(expr("count(*) - 1 AS versions_dropped"))
    )
    duplicate_keys_df = materialize(counts_df.filter("versions_dropped > 0"))
    if not duplicate_keys_df.isEmpty():
        if table.partitioned_by:
            partitions = collect_partitions(table, duplicate_keys_df)
            stored_df = stored_df.filter(partition_filter_sql(table, partitions))
        deduped_df = get_latest_versions(
            stored_df.filter(among), table.key, version_col
        ).unionByName(stored_df.filter(f"NOT ({among})"))
        warehouse.rewrite(
            table,
            (
                deduped_df.hint("rebalance", *table.partitioned_by)
                if partitions
                else deduped_df
            ),
            partitions,
        )
    return duplicate_keys_df


def get_partition_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) of each partition."""
    files_df = warehouse.read_with_files(table).filter("_row = 0")
    return files_df.groupBy(*table.partitioned_by).agg(
        expr("count(*) AS files"), expr("sum(_file_bytes) AS bytes")
    )


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that would fit in fewer files of ``target_bytes``, leaving their rows unchanged.

    A bucketed table gets one file per bucket instead. Returns ``get_partition_file_stats`` from before compaction.
    """
    stats_df = materialize(get_partition_file_stats(warehouse, table))
    target_files_expr = warehouse.buckets_of(table) or f"ceil(bytes / {target_bytes})"
    fragmented_df = stats_df.selectExpr(
        *table.partitioned_by, f"{target_files_expr} AS _files"
    ).filter("_files < files")
    if not table.partitioned_by:
        for (num_files,) in fragmented_df.collect():
            warehouse.rewrite(table, warehouse.read(table).repartition(num_files))
    elif target_file_counts := dict(
        fragmented_df.selectExpr(partition_path_sql(table), "_files").collect()
    ):
        df = warehouse.read_with_files(table).filter(
            partition_filter_sql(table, target_file_counts)
        )
        # Spread each partition's rows over consecutive write tasks, one per target file.
        num_tasks = max(
            get_shuffle_partitions(warehouse.spark),
            sum(n for n in target_file_counts.values() if n > 1),
        )
        task_id_expr = f"int(pmod(hash({', '.join(table.partitioned_by)}) + pmod(xxhash64(_file, _row), _files), {num_tasks}))"
        assigned_df = join_dimension(
            df, fragmented_df, table.partitioned_by
        ).selectExpr(*table.columns, f"{task_id_expr} AS _writer")
        warehouse.rewrite(
            table,
            assigned_df.repartitionById(num_tasks, "_writer"),
            list(target_file_counts),
        )
    return stats_df


def append_clustered(
    warehouse: Warehouse, table: Table, df: DataFrame, sort_by: Sequence[str]
) -> None:
    """Append rows as sorted files with non-overlapping ranges, which lets readers skip most files."""
    sort_cols = [*table.partitioned_by, *sort_by]
    # Including the key splits skewed sort values that have too many rows for a single task.
    warehouse.append(
        table, df.repartitionByRange(*sort_cols, *table.key), sort_by=sort_cols
    )
