"""The warehouse: external Parquet tables under one location, registered in the session's catalog."""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from kithmart.session import (
    apply_defaults,
    map_concurrently,
    create_scratch_folder,
    get_shuffle_partitions,
)
from kithmart.sources.files import Folder
from kithmart.sources.tables import to_schema_ddl
from kithmart.warehouse.tables import CORE_TABLES, CORE_VIEWS, Table, View
from kithmart.warehouse.turns import acquire_lock

# Commit marker, written last to a rewrite's folder. Lists the replaced partitions, or is empty for a full rewrite.
COMPLETE_MARKER = "_COMPLETE"
# Metadata files that store a table's bucket or shard count, which is fixed for the lifetime of the table.
BUCKETS, SHARDS = "_BUCKETS", "_SHARDS"
MIN_SHARDS = 3
SHUFFLE_PARTITIONS_PER_SHARD = 8
# Lock names, in acquisition order. They guard writes to the detail layer and its downstream tables,
# discovery of new files, and writes to the raw layer, respectively.
WORK_FOLDERS = ("load", "files", "landing")


class Warehouse:
    """Reads and writes the tables at ``location``, exposed in SQL as ``<name>_<layer>.<table>``.

    Tables are created on first use. Data files start in the version folder ``v0``; each rewrite writes the next
    version and then points the catalog to it. A table supports one writer at a time; see ``turn`` for locking.
    Partitions are identified by path, such as ``dt=2024-07-01``.

    If ``buckets`` is set, new detail tables are bucketed by key. A load can then check its keys without shuffling
    the existing ones, at the cost of writing one file per bucket. The shard count of a new edge table is
    proportional to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.root = Folder(spark, Folder(spark, location).uri)
        self.name = validate_identifier(
            name
            or f"kithmart_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}"
        )
        self._new_buckets = buckets
        self._buckets: dict[Table, int] = {}
        self._shards: dict[Table, int] = {}
        self._made: dict[tuple[Table, int], Folder] = {}
        self._pointed: dict[Table, dict[str, int]] = {}
        self._open_layers: set[str] = set()
        self._open_tables: set[Table] = set()
        self._lock = threading.Lock()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space. Its files are kept until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def create(self) -> None:
        """Create each layer's namespace, tables and views if they do not already exist."""
        for table in CORE_TABLES:
            self.table_name(table)
        for view in CORE_VIEWS:
            name = f"{self.namespace(view.layer)}.{view.name}"
            if not self.spark.catalog.tableExists(name):
                self.spark.sql(
                    f"CREATE VIEW {name} AS {self._statement(view, self.table_name)}"
                )

    def namespace(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table_name(self, table: Table) -> str:
        """Return the table's qualified name, registering it in the catalog if needed."""
        name = f"{self.namespace(table.layer)}.{table.name}"
        with self._lock:
            if table.layer not in self._open_layers:
                self._open_layer(table.layer)
                self._open_layers.add(table.layer)
            if table not in self._open_tables:
                self._open_table(table, name)
                self._open_tables.add(table)
        return name

    def reopen(self) -> None:
        """Force each table to reopen on next use, picking up changes made by applications with other catalogs."""
        with self._lock:
            self._open_tables.clear()

    def checkpoint_location(self, job_name: str) -> str:
        return (self.root / "checkpoints" / validate_identifier(job_name)).path

    @contextmanager
    def turn(self, *lock_names: str) -> Iterator[None]:
        """Acquire and hold the named exclusive locks, blocking until they are free. Defaults to all ``WORK_FOLDERS``."""
        with ExitStack() as stack:
            lock_dirs = [
                self.root / "turns" / name
                for name in sorted(lock_names or WORK_FOLDERS, key=WORK_FOLDERS.index)
            ]
            if any(
                [stack.enter_context(acquire_lock(lock_dir)) for lock_dir in lock_dirs]
            ):
                self.reopen()
            yield

    def read(self, table: Table | View) -> DataFrame:
        if isinstance(table, View):
            return self.spark.sql(self._statement(table, self._as_it_is))
        return self._scan(table).selectExpr(*table.columns)

    def read_with_files(self, table: Table) -> DataFrame:
        """Read the table with file metadata columns: ``_file`` (path), ``_file_bytes`` and ``_row`` (row index)."""
        metadata = (
            "_metadata.file_path AS _file",
            "_metadata.file_size AS _file_bytes",
            "_metadata.row_index AS _row",
        )
        return self._scan(table).selectExpr(*table.columns, *metadata)

    def has_files(self, table: Table) -> bool:
        """Return whether the table has ever been written to. Jobs use this to skip comparing with an empty table."""
        return bool(self._folder(table).glob("v*/[!_.]*"))

    def stored_bytes(self, table: Table) -> int:
        """Return the total size of the table's files, including superseded ones."""
        return self._folder(table).size()

    def buckets_of(self, table: Table) -> int | None:
        self.table_name(table)
        return self._buckets.get(table)

    def shards_of(self, table: Table) -> int:
        self.table_name(table)
        return self._shards[table]

    def last_run(self, table: Table) -> int:
        """Return the highest ``run_no`` in the table, or 0 if there is none."""
        return (
            self.has_files(table)
            and self.read(table).selectExpr("max(run_no)").first()[0]
            or 0
        )

    def record_run(self, table: Table, run_no: int) -> None:
        self.append(table, self.spark.sql(f"SELECT {run_no} AS run_no"))

    def partitions(self, table: Table, parent: str | None = None) -> list[str]:
        spec = _partition_clause(parent) if parent else ""
        return [
            row.partition
            for row in self.spark.sql(
                f"SHOW PARTITIONS {self.table_name(table)} {spec}"
            ).collect()
        ]

    def append(self, table: Table, df: DataFrame, sort_by: Sequence[str] = ()) -> None:
        df = _conform_to_schema(table, df)
        if buckets := self.buckets_of(table):
            df = df.repartition(buckets, *table.bucketed_by)
        (df.sortWithinPartitions(*sort_by) if sort_by else df).write.insertInto(
            self.table_name(table)
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions for the given values of the first partition column with ``df``.

        ``df`` must not contain other values in that column. Partitions with no new rows are truncated, which a dynamic
        partition overwrite alone would not do. Concurrent writers are safe if they target different values.
        """
        name = self.table_name(table)
        df = _conform_to_schema(table, df)
        targets = {f"{table.partitioned_by[0]}={value}" for value in values}
        existing = (
            self.partitions(table, *targets)
            if len(targets) == 1
            else self.partitions(table)
        )
        files_before = {
            part: self._files_of(table, part)
            for part in existing
            if part.split("/")[0] in targets
        }
        df.write.insertInto(name, overwrite=True)
        # Every write generates new file names, so an unchanged listing means the partition received no rows.
        for partition, files in files_before.items():
            if files and files == self._files_of(table, partition):
                self._clear(table, partition)

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> None:
        """Replace the given partitions (default: the whole table) with ``df``, which may read from the same table.

        The old files stay current until the new ones are committed, so a crash never loses or duplicates rows.
        They are retained for in-flight readers; see ``expire``.
        """
        if partitions is not None and not partitions:
            return
        name = self.table_name(table)
        df = _conform_to_schema(table, df)
        version_dir = self._new_version(
            table,
            1
            + max(
                map(_parse_version_number, self._folder(table).glob("v*")), default=0
            ),
        )
        if buckets := self.buckets_of(table):
            # Spark can only write buckets to a table. Dropping the external staging table keeps its files.
            staging_table = f"{name}_{uuid.uuid4().hex}"
            self.spark.sql(
                f"CREATE TABLE {staging_table} LIKE {name} LOCATION {_quote_literal(version_dir.path)}"
            )
            df.repartition(buckets, *table.bucketed_by).write.insertInto(staging_table)
            self.spark.sql(f"DROP TABLE {staging_table}")
        else:
            writer = df.write.mode("append").options(**table.file_options)
            writer.partitionBy(*table.partitioned_by).parquet(version_dir.path)
        # If the catalog update fails, the next access reopens the table and completes it.
        self._open_tables.discard(table)
        version_dir.write_lines(COMPLETE_MARKER, partitions or ())
        if partitions:
            self._point_at(name, dict.fromkeys(partitions, version_dir))
            self._open_tables.add(table)
        self.table_name(table)

    def expire(self, table: Table) -> list[str]:
        """Delete superseded files written by this instance and return the table's other superseded folders.

        The library never deletes files from an earlier run. The storage operator may delete the returned folders.
        """
        (base_version, overrides), folder, unowned_paths = (
            self._layout(table),
            self._folder(table),
            [],
        )
        live = {base_version, *overrides.values()}
        stale = [
            (version, "")
            for version in map(_parse_version_number, folder.glob("v*"))
            if version not in live
        ]
        if overrides:
            partition_paths = folder.glob(
                "/".join(["v*", *(f"{column}=*" for column in table.partitioned_by)])
            )
            parsed = [
                (_parse_version_number(path), path.partition("/")[2])
                for path in partition_paths
            ]
            stale += [
                (version, part)
                for version, part in parsed
                if version in live and overrides.get(part, base_version) != version
            ]
        for version, part in stale:
            if owned_dir := self._made.get((table, version)):
                (owned_dir / part).discard()
            else:
                unowned_paths.append((folder / f"v{version}/{part}").path)
        return unowned_paths

    def _new_version(self, table: Table, version: int) -> Folder:
        version_dir = self._folder(table) / f"v{version}"
        version_dir.create_new()
        self._made[table, version] = version_dir
        return version_dir

    def _layout(self, table: Table) -> tuple[int, dict[str, int]]:
        """Return the latest full-table version and the current version of each partition rewritten since."""
        folder, overrides = self._folder(table), {}
        for version in sorted(
            map(_parse_version_number, folder.glob(f"v*/{COMPLETE_MARKER}")),
            reverse=True,
        ):
            if not (partitions := (folder / f"v{version}").read_lines(COMPLETE_MARKER)):
                return version, overrides
            overrides = dict.fromkeys(partitions, version) | overrides
        return 0, overrides

    def _scan(self, table: Table) -> DataFrame:
        return self.spark.table(self._refreshed(table))

    def _statement(self, view: View, resolve_table: Callable[[Table], str]) -> str:
        return view.statement.format(
            *(
                (
                    f"({self._statement(src, resolve_table)})"
                    if isinstance(src, View)
                    else resolve_table(src)
                )
                for src in view.sources
            )
        )

    def _as_it_is(self, table: Table) -> str:
        """Return SQL for the table's current rows. An empty table gets ``LIMIT 0`` so Spark can prune joins to it."""
        return (
            self._refreshed(table)
            if self.has_files(table)
            else f"(TABLE {self.table_name(table)} LIMIT 0)"
        )

    def _refreshed(self, table: Table) -> str:
        name = self.table_name(table)
        # Streaming jobs write through a separate session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(name)
        return name

    def _folder(self, table: Table) -> Folder:
        return self.root / f"{table.layer}/{table.name}"

    def _files_of(self, table: Table, partition: str) -> list[str]:
        return self._folder(table).glob(f"v*/{partition}/[!_.]*")

    def _clear(self, table: Table, partition: str) -> None:
        nulls = ", ".join(
            "NULL" for name in table.columns if name not in table.partitioned_by
        )
        target = f"{self.table_name(table)} {_partition_clause(partition)}"
        self.spark.sql(f"INSERT OVERWRITE {target} SELECT {nulls} WHERE false")

    def _open_layer(self, layer: str) -> None:
        namespace = self.namespace(layer)
        location = (self.root / layer).path
        if not self.spark.catalog.databaseExists(namespace):
            self.spark.sql(
                f"CREATE DATABASE {namespace} COMMENT {_quote_literal(location)} LOCATION {_quote_literal(location)}"
            )
        elif self.spark.catalog.getDatabase(namespace).description != location:
            raise ValueError(
                f"The namespace {namespace} does not belong to the warehouse at {self.root.path}."
            )

    def _open_table(self, table: Table, name: str) -> None:
        """Register the table at its latest committed version, which also completes an interrupted rewrite."""
        folder = self._folder(table)
        exists = folder.exists()
        if table.bucketed_by:
            if self._new_buckets and not exists:
                folder.write_lines(BUCKETS, [str(self._new_buckets)])
            if (folder / BUCKETS).exists():
                self._buckets[table] = int(*folder.read_lines(BUCKETS))
        if table.sharded:
            if not (folder / SHARDS).exists():
                num_shards = max(
                    MIN_SHARDS,
                    get_shuffle_partitions(self.spark) // SHUFFLE_PARTITIONS_PER_SHARD,
                )
                folder.write_lines(SHARDS, [str(num_shards)])
            self._shards[table] = int(*folder.read_lines(SHARDS))
        if not exists:
            self._register(table, name, self._new_version(table, 0))
            return

        base_version, overrides = self._layout(table)
        base_dir = folder / f"v{base_version}"
        catalog = self.spark.catalog
        base_dir.create()
        if (
            catalog.tableExists(name)
            and catalog.getTable(name).description != base_dir.path
        ):
            self.spark.sql(f"DROP TABLE {name}")
        self._register(table, name, base_dir)
        if table.partitioned_by:
            # A writer may have crashed between committing a new partition's files and registering it.
            catalog.recoverPartitions(name)
            new_overrides = overrides.items() - self._pointed.get(table, {}).items()
            self._point_at(
                name,
                {
                    partition: folder / f"v{version}"
                    for partition, version in new_overrides
                },
            )
            self._pointed[table] = overrides

    def _register(self, table: Table, name: str, base_dir: Folder) -> None:
        layout = (
            f"PARTITIONED BY ({', '.join(table.partitioned_by)})"
            if table.partitioned_by
            else ""
        )
        if table in self._buckets:
            layout += f" CLUSTERED BY ({', '.join(table.bucketed_by)}) INTO {self._buckets[table]} BUCKETS"
        options = "".join(
            f", {_quote_literal(option)} {_quote_literal(value)}"
            for option, value in table.file_options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({to_schema_ddl(table.columns)}) USING parquet {layout} "
            f"OPTIONS (partitionOverwriteMode 'dynamic'{options}) "
            f"COMMENT {_quote_literal(base_dir.path)} LOCATION {_quote_literal(base_dir.path)}"
        )

    def _point_at(self, name: str, version_dirs: dict[str, Folder]) -> None:
        locations = {
            _partition_clause(part): _quote_literal((folder / part).path)
            for part, folder in version_dirs.items()
        }
        if locations:
            add_clauses = " ".join(
                f"{clause} LOCATION {location}"
                for clause, location in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {add_clauses}")
            statements = [
                f"ALTER TABLE {name} {clause} SET LOCATION {location}"
                for clause, location in locations.items()
            ]
            map_concurrently(self.spark, self.spark.sql, statements)


def validate_identifier(name: str) -> str:
    """Return ``name``, or raise ``ValueError`` if it is unsafe to use unescaped in SQL or in a path."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores."
        )
    return name


def partition_path_sql(table: Table) -> str:
    """Return a SQL expression for a row's partition path."""
    return " || '/' || ".join(
        f"'{column}=' || CAST({column} AS string)" for column in table.partitioned_by
    )


def partition_filter_sql(table: Table, partitions: Iterable[str]) -> str:
    """Return a SQL predicate that matches rows in the given partitions and allows partition pruning."""
    return f"({partition_path_sql(table)}) IN ({', '.join(map(_quote_literal, partitions)) or 'NULL'})"


def collect_partitions(table: Table, df: DataFrame) -> list[str]:
    """Return the distinct partition paths of the rows in ``df``."""
    partitions_df = df.select(*table.partitioned_by).distinct()
    return [
        path
        for (path,) in partitions_df.selectExpr(partition_path_sql(table)).collect()
    ]


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the table's columns, with partition columns last as ``insertInto`` expects."""
    missing = table.columns.keys() - set(df.columns)
    if missing:
        raise ValueError(
            f"Rows for {table.layer}.{table.name} lack the columns {sorted(missing)}."
        )
    column_order = [
        name for name in table.columns if name not in table.partitioned_by
    ] + list(table.partitioned_by)
    return df.selectExpr(
        *[f"CAST({name} AS {table.columns[name]}) AS {name}" for name in column_order]
    )


def _partition_clause(partition: str) -> str:
    pairs = (segment.split("=", 1) for segment in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in pairs)})"


def _parse_version_number(path: str) -> int:
    return int(path.split("/")[0].removeprefix("v"))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
