"""Verified backups of warehouse tables in a separate location. Ingestion and loads block while a backup runs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kithmart.operators.combine import union_all
from kithmart.session import bulk_job_settings, map_concurrently, run_concurrently
from kithmart.sources.files import Folder
from kithmart.sources.tables import to_schema_ddl
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.tables import CORE_TABLES, COMPACT_PARQUET_OPTIONS, Table

RETENTION_DAYS = 7
# Written last, once the copy is verified. A folder without it is not a backup.
MANIFEST_FILE = "manifest.json"
# Marks a backup as permanently expired, whether or not its files could be deleted.
EXPIRED_MARKER = "expired"
TABLES_BY_NAME = {f"{table.layer}.{table.name}": table for table in CORE_TABLES}


@dataclass(frozen=True)
class Backup:
    path: str
    taken_at: datetime
    bytes: int
    schemas: dict[str, str] = field(repr=False)
    digests: dict[str, str] = field(repr=False)

    def age(self, now: datetime | None = None) -> timedelta:
        return (now or _utc_now()) - self.taken_at


class RetentionResult(NamedTuple):
    """Backups still available (``kept``), newly ``expired``, and the expired ones that were deleted (``freed``)."""

    kept: list[Backup]
    expired: list[Backup]
    freed: list[Backup]

    def totals(self) -> dict[str, dict[str, int]]:
        backups_by_status = self._asdict().items()
        return {
            status: {
                "backups": len(backups),
                "bytes": sum(backup.bytes for backup in backups),
            }
            for status, backups in backups_by_status
        }


class BackupStore:
    """Manages the backups at ``location``, the only state that separate runs need to share. Timestamps are UTC."""

    def __init__(
        self, spark: SparkSession, location: str, keep_days: float = RETENTION_DAYS
    ):
        self.spark = spark
        self.root = Folder(spark, location)
        self.keep_days = keep_days
        self._made: dict[str, Folder] = {}

    def nightly(
        self, warehouse: Warehouse, now: datetime | None = None, **options
    ) -> RetentionResult:
        """Take a backup, and ``expire`` old ones only after it is verified. The new backup is first in ``kept``."""
        return self.expire(self.back_up(warehouse, now, **options).taken_at)

    def back_up(
        self,
        warehouse: Warehouse,
        now: datetime | None = None,
        layers: Collection[str] = (),
    ) -> Backup:
        """Copy the data and schemas of all tables, or only those in ``layers``, and verify the copy by checksum."""
        if f"{self.root.uri}/".startswith(f"{warehouse.root.path}/"):
            raise ValueError("Keep backups apart from the warehouse.")
        now = now or _utc_now()
        folder = self.root / f"backup-{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        folder.create_new()
        selected_tables = {
            name: table
            for name, table in TABLES_BY_NAME.items()
            if not layers or table.layer in layers
        }
        with warehouse.turn(), bulk_job_settings(self.spark):
            source_dfs = {
                name: warehouse.read(table)
                for name, table in selected_tables.items()
                if warehouse.has_files(table)
            }
            schemas = {
                name: to_schema_ddl(TABLES_BY_NAME[name].columns) for name in source_dfs
            }
            writers = {
                name: df.write.options(**COMPACT_PARQUET_OPTIONS)
                for name, df in source_dfs.items()
            }
            map_concurrently(
                self.spark,
                lambda name: writers[name].parquet((folder / name).path),
                source_dfs,
            )
            source_checksums, backup_checksums = run_concurrently(
                self.spark,
                lambda: _compute_checksums(source_dfs),
                lambda: _compute_checksums(self._read(folder.path, schemas)),
            )
        if backup_checksums != source_checksums:
            raise OSError(f"The copy at {folder.path} differs from the warehouse.")
        backup = Backup(folder.path, now, folder.size(), schemas, source_checksums)
        manifest = {
            "taken_at": now.isoformat(),
            "bytes": backup.bytes,
            "schemas": schemas,
            "digests": source_checksums,
        }
        folder.write_bytes(MANIFEST_FILE, json.dumps(manifest).encode())
        self._made[folder.path] = folder
        return backup

    def backups(self) -> list[Backup]:
        """List completed, unexpired backups, newest first. Returns an empty list if the location does not exist."""
        available = []
        for name in self._marked(MANIFEST_FILE) - self._marked(EXPIRED_MARKER):
            manifest = json.loads((self.root / name).read_bytes(MANIFEST_FILE))
            taken_at = datetime.fromisoformat(manifest.pop("taken_at"))
            available.append(Backup((self.root / name).path, taken_at, **manifest))
        return sorted(available, key=lambda backup: backup.taken_at, reverse=True)

    def expire(self, now: datetime | None = None) -> RetentionResult:
        """Mark backups older than ``keep_days`` as expired, and delete those of them that this instance created.

        The library never deletes files written by an earlier run; see ``leftovers``.
        """
        available = self.backups()
        expired = [
            backup
            for backup in available
            if backup.age(now) > timedelta(self.keep_days)
        ]
        for backup in expired:
            Folder(self.spark, backup.path).write_lines(
                EXPIRED_MARKER, [(now or _utc_now()).isoformat()]
            )
        deletable = [backup for backup in expired if backup.path in self._made]
        for backup in deletable:
            (self._made[backup.path] / MANIFEST_FILE).discard()
            self._made[backup.path].discard()
        return RetentionResult(
            [backup for backup in available if backup not in expired],
            expired,
            deletable,
        )

    def leftovers(self) -> list[str]:
        """List the folders of expired backups that still use storage. An operator can safely delete them."""
        return [
            (self.root / name).path for name in sorted(self._marked(EXPIRED_MARKER))
        ]

    def read(self, backup: Backup) -> dict[str, DataFrame]:
        """Return the tables of an available backup, keyed by their names in ``TABLES_BY_NAME``."""
        folder = Folder(self.spark, backup.path)
        if (folder / EXPIRED_MARKER).exists() or not (folder / MANIFEST_FILE).exists():
            raise LookupError(f"The backup at {backup.path} is expired or unfinished.")
        return self._read(backup.path, backup.schemas)

    def restore(
        self, backup: Backup, warehouse: Warehouse, exclude: Collection[Table] = ()
    ) -> None:
        """Verify a backup and overwrite all tables from it, except those in ``exclude``. Rerun if interrupted.

        Tables missing from the backup are truncated. Ingestion from topics and object stores resumes from the restored
        ledgers. Streams of typed events or manifests keep their checkpoints, so rename those streams or list the store
        to pick up data that arrived after the backup.
        """
        backup_dfs = self.read(backup)
        if _compute_checksums(backup_dfs) != backup.digests:
            raise OSError(f"The backup at {backup.path} is damaged.")

        def restore_table(name: str) -> None:
            table = TABLES_BY_NAME[name]
            if name in backup_dfs or warehouse.has_files(table):
                warehouse.rewrite(
                    table,
                    (
                        backup_dfs[name]
                        if name in backup_dfs
                        else warehouse.read(table).filter("false")
                    ),
                )

        with warehouse.turn(), bulk_job_settings(self.spark):
            map_concurrently(
                self.spark,
                restore_table,
                [
                    name
                    for name, table in TABLES_BY_NAME.items()
                    if table not in exclude
                ],
            )

    def _marked(self, marker: str) -> set[str]:
        return {path.split("/")[0] for path in self.root.glob(f"backup-*/{marker}")}

    def _read(self, path: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
        return {
            name: self.spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in schemas.items()
        }


def _compute_checksums(tables: dict[str, DataFrame]) -> dict[str, str]:
    """Return a checksum for each non-empty table, made up of its row count and the sum of its row hashes."""
    if not tables:
        return {}
    hashes = union_all(
        df.selectExpr(f"'{name}' AS name", "xxhash64(*) AS hash")
        for name, df in tables.items()
    )
    return dict(
        hashes.groupBy("name")
        .agg(expr("count(*) || ':' || sum(CAST(hash AS decimal(28)))"))
        .collect()
    )


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
