"""DataFrame materialization that truncates lineage and survives executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from kithmart.entities import Layer
from kithmart.session import map_concurrently, create_scratch_folder
from kithmart.sources.files import Folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage and gives downstream plans accurate size statistics and column pruning.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_partitioned(rows: DataFrame, partition_col: str) -> DataFrame:
    """Materialize partitioned by a low-cardinality column, so jobs that filter on it benefit from partition pruning."""
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession, "rows"), partition_col
    ).select(*rows.columns)


def materialize_bucketed(
    rows: DataFrame, key: str | Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize bucketed by ``key``, so repeated joins and aggregations on it avoid shuffling these rows."""
    spark = rows.sparkSession
    table_name = f"kithmart_buckets_{uuid.uuid4().hex}"
    path = (create_scratch_folder(spark, "buckets") / "data").uri
    bucket_cols = [key] if isinstance(key, str) else key
    rows.repartition(num_buckets, *bucket_cols).write.bucketBy(
        num_buckets, *bucket_cols
    ).saveAsTable(table_name, "parquet", path=path)
    # Bucketing requires a catalog table. After the drop, the DataFrame keeps its bucket spec and the files remain.
    try:
        return spark.table(table_name).select(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def make_rolling_materializer(keep: int = 1) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for iterative algorithms that deletes all but the latest ``keep`` results."""
    folders: list[Folder] = []

    def materialize_and_evict(rows: DataFrame) -> DataFrame:
        folders.append(create_scratch_folder(rows.sparkSession, "rows"))
        materialized = _write_and_reload(rows, folders[-1])
        if len(folders) > keep:
            folders.pop(0).discard()
        return materialized

    return materialize_and_evict


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    return map_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_layer(layer: Layer) -> Layer:
    return dict(zip(layer, materialize_all(*layer.values())))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def _write_and_reload(
    rows: DataFrame, folder: Folder, partition_col: str | None = None
) -> DataFrame:
    path = (folder / "data").path
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path, partitionBy=partition_col)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
