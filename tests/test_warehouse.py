from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kithmart import Warehouse
from kithmart.sources.files import Folder
from kithmart.warehouse.backups import BackupStore
from kithmart.warehouse.maintenance import (
    append_clustered,
    compact_versions,
    compact,
    get_partition_file_stats,
    overwrite_daily_partitions,
)
from kithmart.warehouse.tables import LOADED_RUNS, Table
from tests.support import (
    SimulatedCrash,
    at,
    list_data_files,
    make_df,
    sort_rows,
    get_query_plan,
    collect_sorted,
    with_fresh_catalog,
)

MON, TUE, WED = (date(2024, 7, day) for day in (1, 2, 3))
COLUMNS = {"dt": "date", "name": "string", "amount": "bigint"}
PARTITIONED_TABLE = Table(
    "test", "daily", COLUMNS, key=("dt", "name"), partitioned_by=("dt",)
)
UNPARTITIONED_TABLE = Table("test", "plain", COLUMNS, key=("dt", "name"))
HASHED_NAME_EXPRS = ("sha1(string(id)) AS name", "id AS amount")
parametrize_table_layouts = pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)


def rows(warehouse, *values):
    return make_df(
        warehouse.spark, values, "dt date, name string, amount bigint"
    ).coalesce(1)


def test_create_registers_tables_and_rejects_name_conflicts(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "social").create()
    graph_tables = collect_sorted(spark.sql("SHOW TABLES IN social_graph"), "tableName")
    pending_edge_tables = [
        ("waiting_edges",),
        ("waiting_edges_filed",),
        ("waiting_edges_released",),
    ]
    assert graph_tables == [
        ("edges",),
        ("synced_runs",),
        ("vertices",),
        *pending_edge_tables,
    ]
    assert spark.table("social_dds.users").dtypes[:3] == [
        ("user_id", "string"),
        ("name", "string"),
        ("created_at", "timestamp_ntz"),
    ]
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "two"), "social").create()


def test_overwrite_replaces_or_clears_only_requested_partitions(warehouse):
    warehouse.append(
        PARTITIONED_TABLE,
        rows(warehouse, (MON, "old", 1), (TUE, "old", 1), (WED, "old", 1)),
    )
    for _ in range(2):
        overwrite_daily_partitions(
            warehouse,
            PARTITIONED_TABLE,
            rows(warehouse, (MON, "new", None), (WED, "not asked for", 2)),
            [MON, TUE],
        )
        assert collect_sorted(warehouse.read(PARTITIONED_TABLE)) == [
            (MON, "new", 0),
            (WED, "old", 1),
        ]


@parametrize_table_layouts
def test_compact_versions_keeps_latest_version_and_is_idempotent(warehouse, table):
    warehouse.append(
        table,
        rows(warehouse, (MON, "a", 1), (MON, "a", 3), (MON, "a", 2), (TUE, "a", 1)),
    )
    assert collect_sorted(compact_versions(warehouse, table, "amount")) == [
        (MON, "a", 2)
    ]
    files = list_data_files(warehouse, table)
    assert compact_versions(warehouse, table, "amount").isEmpty()
    assert list_data_files(warehouse, table) == files
    assert collect_sorted(warehouse.read(table)) == [(MON, "a", 3), (TUE, "a", 1)]


@parametrize_table_layouts
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    warehouse, table, monkeypatch
):
    values = [(MON, "a", 1), (MON, "a", 1), (MON, None, None), (TUE, "b", 2)]
    for value in values:
        warehouse.append(table, rows(warehouse, value))
    original_write_lines = Folder.write_lines

    def crash_before_commit(folder, name, lines):
        raise SimulatedCrash

    def crash_after_commit(folder, name, lines):
        original_write_lines(folder, name, lines)
        raise SimulatedCrash

    for crash_fn in (crash_before_commit, crash_after_commit):
        monkeypatch.setattr(Folder, "write_lines", crash_fn)
        with pytest.raises(SimulatedCrash):
            compact(warehouse, table)
        assert (
            collect_sorted(warehouse.read(table))
            == collect_sorted(with_fresh_catalog(warehouse).read(table))
            == sort_rows(values)
        )
    assert set(collect_sorted(get_partition_file_stats(warehouse, table), "files")) == {
        (1,)
    }


def test_compaction_respects_target_size_and_skips_already_compact_partitions(
    spark, warehouse
):
    large_partition_df = spark.range(0, 40_000, 1, 8).selectExpr(
        f"DATE '{MON}' AS dt", *HASHED_NAME_EXPRS
    )
    warehouse.append(
        PARTITIONED_TABLE, large_partition_df.union(rows(warehouse, (TUE, "a", 1)))
    )
    partition_bytes = (
        get_partition_file_stats(warehouse, PARTITIONED_TABLE)
        .filter(f"dt = '{MON}'")
        .first()["bytes"]
    )
    compact(warehouse, PARTITIONED_TABLE, target_bytes=partition_bytes // 3 + 1)
    assert collect_sorted(
        get_partition_file_stats(warehouse, PARTITIONED_TABLE), "dt", "files"
    ) == [(MON, 3), (TUE, 1)]
    assert (
        sum(
            path.parent.name == f"dt={TUE}"
            for path in list_data_files(warehouse, PARTITIONED_TABLE)
        )
        == 1
    )
    assert (
        warehouse.read(PARTITIONED_TABLE).distinct().count()
        == warehouse.read(PARTITIONED_TABLE).count()
        == 40_001
    )


def test_writes_after_rewrite_are_visible_to_fresh_catalog(warehouse):
    warehouse.append(
        PARTITIONED_TABLE,
        rows(warehouse, (MON, "old", 1), (TUE, "old", 1), (WED, "old", 1)),
    )
    warehouse.rewrite(
        PARTITIONED_TABLE,
        rows(warehouse, (MON, "rewritten", 1)),
        [f"dt={MON}", f"dt={TUE}"],
    )
    warehouse.append(PARTITIONED_TABLE, rows(warehouse, (MON, "appended", 1)))
    expected = [(MON, "appended", 1), (MON, "rewritten", 1), (WED, "old", 1)]
    assert (
        collect_sorted(warehouse.read(PARTITIONED_TABLE))
        == collect_sorted(with_fresh_catalog(warehouse).read(PARTITIONED_TABLE))
        == expected
    )

    overwrite_daily_partitions(
        warehouse,
        PARTITIONED_TABLE,
        rows(warehouse, (MON, "replaced", 1), (TUE, "replaced", 1)),
        [MON, TUE],
    )
    expected = [(MON, "replaced", 1), (TUE, "replaced", 1), (WED, "old", 1)]
    assert (
        collect_sorted(warehouse.read(PARTITIONED_TABLE))
        == collect_sorted(with_fresh_catalog(warehouse).read(PARTITIONED_TABLE))
        == expected
    )

    overwrite_daily_partitions(warehouse, PARTITIONED_TABLE, rows(warehouse), [MON])
    assert (
        collect_sorted(with_fresh_catalog(warehouse).read(PARTITIONED_TABLE))
        == expected[1:]
    )
    overwrite_daily_partitions(
        warehouse, PARTITIONED_TABLE, rows(warehouse, (MON, "replaced", 1)), [MON]
    )
    assert (
        collect_sorted(warehouse.read(PARTITIONED_TABLE))
        == collect_sorted(with_fresh_catalog(warehouse).read(PARTITIONED_TABLE))
        == expected
    )


@parametrize_table_layouts
def test_expire_removes_only_superseded_files_from_same_run(warehouse, table):
    values = [(MON, "a", 1), (MON, "b", 2), (TUE, "c", 3)]
    for value in values:
        warehouse.append(table, rows(warehouse, value))
    compact(warehouse, table)
    files = list_data_files(warehouse, table)
    assert (
        len(with_fresh_catalog(warehouse).expire(table)) == 1
        and list_data_files(warehouse, table) == files
    )
    assert warehouse.expire(table) == []
    assert len(list_data_files(warehouse, table)) == len(
        set(collect_sorted(warehouse.read_with_files(table), "_file"))
    )
    assert collect_sorted(with_fresh_catalog(warehouse).read(table)) == values


def test_backups_are_verified_expired_and_restored_to_new_warehouse(
    spark, warehouse, tmp_path
):
    def create_backup(store, day):
        warehouse.record_run(LOADED_RUNS, day)
        return store.back_up(warehouse, at(f"09-{day:02}"))

    backup_dir = tmp_path / "backups"
    (backup_dir / "backup-20240909T000000-unfinished").mkdir(parents=True)
    previous_run_backup, store = create_backup(
        BackupStore(spark, str(backup_dir)), 1
    ), BackupStore(spark, str(backup_dir))
    expired, retained, latest = (create_backup(store, day) for day in (2, 3, 10))
    retention = store.expire(at("09-10"))
    assert (
        retention == ([latest, retained], [expired, previous_run_backup], [expired])
        and not Path(expired.path).exists()
    )
    assert retention.totals()["freed"] == {"backups": 1, "bytes": expired.bytes}

    store, target_warehouse = BackupStore(
        spark, str(backup_dir), keep_days=1000
    ), Warehouse(spark, str(tmp_path / "empty"))
    assert store.backups() == [latest, retained] and store.leftovers() == [
        previous_run_backup.path
    ]
    with pytest.raises(LookupError, match="expired"):
        store.restore(previous_run_backup, target_warehouse)
    store.restore(retained, target_warehouse)
    assert collect_sorted(target_warehouse.read(LOADED_RUNS)) == [(1,), (2,), (3,)]
    spark.sql("SELECT 99 AS run_no").write.mode("append").parquet(
        f"{latest.path}/dds.loaded_runs"
    )
    with pytest.raises(OSError, match="damaged"):
        store.restore(latest, target_warehouse)


def test_temporary_files_from_killed_writer_are_not_committed(warehouse):
    warehouse.append(UNPARTITIONED_TABLE, rows(warehouse, (MON, "a", 1)))
    (data_file,) = list_data_files(warehouse, UNPARTITIONED_TABLE)
    staging_dir = data_file.parent / "_temporary/0/task_202401010000_0001_m_000000"
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-left-behind.parquet").write_bytes(data_file.read_bytes())
    warehouse.append(UNPARTITIONED_TABLE, rows(warehouse, (TUE, "b", 2)))
    assert collect_sorted(warehouse.read(UNPARTITIONED_TABLE)) == [
        (MON, "a", 1),
        (TUE, "b", 2),
    ]


def test_join_does_not_shuffle_bucketed_table_after_compaction(spark, tmp_path):
    table = Table(
        "test", "bucketed", COLUMNS, partitioned_by=("dt",), bucketed_by=("name",)
    )
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    names_df = spark.range(300).selectExpr(
        f"DATE '{MON}' AS dt", "string(id) AS name", "id AS amount"
    )
    for predicate in ("amount < 100", "amount > 100"):
        warehouse.append(table, names_df.filter(predicate))
    compact(warehouse, table)
    reopened = with_fresh_catalog(warehouse)
    assert collect_sorted(get_partition_file_stats(reopened, table), "files") == [(3,)]
    unmatched_df = names_df.join(
        reopened.read(table).hint("merge"), "name", "left_anti"
    )
    assert get_query_plan(unmatched_df).count("hashpartitioning") == 1
    assert collect_sorted(unmatched_df, "name") == [("100",)]


def test_clustered_files_are_sorted(spark, warehouse):
    unsorted_df = spark.range(5000).selectExpr(
        f"DATE '{MON}' + int(id % 3) AS dt", *HASHED_NAME_EXPRS
    )
    append_clustered(warehouse, PARTITIONED_TABLE, unsorted_df, sort_by=["name"])
    names_by_file = [
        pq.ParquetFile(path).read()["name"].to_pylist()
        for path in list_data_files(warehouse, PARTITIONED_TABLE)
    ]
    assert sum(map(len, names_by_file)) == 5000
    assert all(names == sorted(names) for names in names_by_file)
