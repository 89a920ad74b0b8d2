"""Spark session configuration, shared scratch directories and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from kithmart.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

SESSION_DEFAULTS = {
    # JSON allows duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no TTL here, so use RocksDB to let it grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In local mode, listing directories on the driver is faster than launching a Spark job to list them.
LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}

# Batches with at least this many rows are too large to broadcast based on size estimates.
BULK_ROWS = 500_000
# A Parquet split of this size still fits in a task's sort memory after decompression.
BULK_SPLIT_SIZE = "16m"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_bulk_lock = threading.Lock()
_bulk_ref_counts: dict[SparkSession, tuple[int, ExitStack]] = {}
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("kithmart").config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # With isolation enabled, every stream gets its own class loader and recompiles the same code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(extra_conf or {}),
        }
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default configuration that the jobs rely on, without overriding values that are already set."""
    # The output committer commits everything in the attempt's pending directory. A unique attempt ID
    # keeps files left there by a killed application out of the next append.
    defaults = {
        **SESSION_DEFAULTS,
        "mapreduce.job.application.attempt.id": str(uuid.uuid4().int >> 98),
    }
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def bulk_job_settings(spark: SparkSession, rows: int | None = None) -> Iterator[None]:
    """Use small input splits and auto-broadcast only on AQE runtime statistics, unless ``rows`` is below ``BULK_ROWS``.

    Spark estimates a DataFrame's size from its compressed file size and the fraction of columns selected. This greatly
    underestimates the key columns of a wide table, whose broadcast hash tables would exhaust the application's memory.
    Blocks may nest and overlap; the last one to exit restores the original configuration.
    """
    if rows is not None and rows < BULK_ROWS:
        yield
        return
    with _bulk_lock:
        ref_count, overrides = _bulk_ref_counts.get(spark, (0, ExitStack()))
        if not ref_count:
            for name, value in {
                AQE_BROADCAST_THRESHOLD_KEY: spark.conf.get(
                    AQE_BROADCAST_THRESHOLD_KEY, None
                )
                or spark.conf.get(BROADCAST_THRESHOLD_KEY),
                BROADCAST_THRESHOLD_KEY: "-1",
                MAX_PARTITION_BYTES_KEY: spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
                or BULK_SPLIT_SIZE,
            }.items():
                overrides.enter_context(override_conf(spark, name, value))
        _bulk_ref_counts[spark] = ref_count + 1, overrides
    try:
        yield
    finally:
        with _bulk_lock:
            ref_count, overrides = _bulk_ref_counts.pop(spark)
            if ref_count > 1:
                _bulk_ref_counts[spark] = ref_count - 1, overrides
            else:
                overrides.close()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with executors running in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(
    spark: SparkSession, rows: int, rows_per_task: int = 1_000_000
) -> int:
    """Return a task count that caps tasks at about ``rows_per_task`` and uses all cores unless tasks would be tiny."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        20 * rows // rows_per_task + 1, (rows // (rows_per_task * cores) + 1) * cores
    )


def create_scratch_folder(
    spark: SparkSession, purpose: str, scoped: bool = True
) -> Folder:
    """Create a temporary directory that all executors can access.

    It is deleted when the application exits or, if ``scoped``, when the enclosing ``scratch_scope`` exits.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    folder = Folder(spark, base_dir) / f"kithmart-{purpose}-{uuid.uuid4().hex}"
    folder.create_temporary()
    if scoped and (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so that long-running jobs do not accumulate them."""
    folders: list[Folder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that the jobs share the cluster. Return results in input order.

    ``after`` returns the earlier items that an item depends on; if any of them fails, the item is not run.
    """

    def run_job(item: Item, prerequisites: list[Future]) -> Result:
        for prerequisite in prerequisites:
            prerequisite.result()
        return job(item)

    submitted: list[tuple[Item, Future]] = []
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for item in items:
            dependencies = list(after(item))
            prerequisites = (
                [
                    future
                    for prior_item, future in submitted
                    if prior_item in dependencies
                ]
                if dependencies
                else []
            )
            target = inheritable_thread_target(spark)(run_job)
            submitted.append(
                (item, pool.submit(copy_context().run, target, item, prerequisites))
            )
    return [future.result() for _, future in submitted]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
