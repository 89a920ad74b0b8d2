"""Helpers for running Arrow batch functions on workers and staging large intermediates to survive executor loss."""

from __future__ import annotations

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from kithmart.session import apply_defaults, create_scratch_folder, override_conf

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet is read one row group at a time. With multi-megabyte rows, the writer must check the size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per application, and cap the Arrow batch size if it is unset."""
    apply_defaults(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(8 << 20))
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        _add_sources(archive, files("kithmart"), "kithmart")
    folder = create_scratch_folder(spark, "code", scoped=False)
    folder.write_bytes("kithmart-tasks.zip", zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / "kithmart-tasks.zip").uri)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(run_and_release_memory, schema)


def release_memory() -> None:
    """Return freed memory to the OS. Reused Python workers would otherwise hold peak memory the executor needs."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def write_and_reload(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, clean up its upstream shuffle files, and read it back."""
    spark = df.sparkSession
    with override_conf(spark, SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(compression="zstd", **(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_to_scratch(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage so that it is computed only once."""
    return write_and_reload(
        df, (create_scratch_folder(df.sparkSession, "stage") / "data").path, options
    )


@contextmanager
def temporary_stage(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like ``stage_to_scratch``, but discard the staged data when the context exits."""
    folder = create_scratch_folder(df.sparkSession, "stage")
    try:
        yield write_and_reload(df, (folder / "data").path, options)
    finally:
        folder.discard()


def _add_sources(
    archive: zipfile.ZipFile, package: Traversable, archive_dir: str
) -> None:
    for entry in package.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_dir}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_dir}/{entry.name}", entry.read_bytes())
