"""Tests that large batches avoid broadcasts based on size estimates and minimize full-row shuffles."""

import pytest

from kithmart import session
from kithmart.entities import POST
from kithmart.ingest.batches import land_tables
from kithmart.warehouse import tables
from kithmart.warehouse.backups import BackupStore
from tests.support import get_input_files, collect_sorted

CREATED_AT_EXPR = "TIMESTAMP_NTZ '2024-07-01' AS created_at"
USERS, POSTS, EDGES = 50, 20_000, 20_000


@pytest.fixture(autouse=True)
def every_batch_is_large(monkeypatch):
    monkeypatch.setattr(session, "BULK_ROWS", 1, raising=False)


@pytest.fixture
def without_broadcasts(spark):
    with session.override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def make_friendships(spark, start=0, end=EDGES):
    endpoint_exprs = (
        f"'u' || id % {USERS} AS user_id",
        f"IF(id = 7, 'nobody', 'u' || id % {USERS - 1}) AS friend_id",
    )
    return spark.range(start, end).selectExpr(
        *endpoint_exprs, f"id * INTERVAL '1' SECOND + {CREATED_AT_EXPR}"
    )


def users(spark):
    return spark.range(USERS).selectExpr(
        "id AS raw_id", "'u' || id AS user_id", "'' AS name", CREATED_AT_EXPR
    )


def make_posts(spark, start=0, end=POSTS):
    field_exprs = (
        "'p' || id AS post_id",
        f"'u' || id % {USERS} AS user_id",
        "sha2(string(id), 512) AS text",
        CREATED_AT_EXPR,
    )
    return spark.range(start, end).selectExpr("id AS raw_id", *field_exprs)


def test_conf_is_restored_when_last_overlapping_bulk_job_exits(spark):
    original_conf = spark.conf.getAll
    first_job = session.bulk_job_settings(spark)
    second_job = session.bulk_job_settings(spark)
    first_job.__enter__()
    with second_job:
        first_job.__exit__(None, None, None)
        assert spark.conf.get(session.BROADCAST_THRESHOLD_KEY) == "-1"
    assert spark.conf.getAll == original_conf


def test_raw_events_stay_compressed_through_ingest_backup_and_restore(
    spark, warehouse, tmp_path
):
    def get_size_bytes(df):
        return sum(path.stat().st_size for path in get_input_files(df))

    land_tables(
        warehouse, {POST: make_posts(spark).selectExpr("*", "created_at AS loaded_at")}
    )
    warehouse.read(tables.RAW_BATCHES).write.parquet(str(tmp_path / "plain"))
    baseline_df = spark.read.parquet(str(tmp_path / "plain"))
    ingested_bytes = get_size_bytes(warehouse.read(tables.RAW_BATCHES))
    store = BackupStore(spark, str(tmp_path / "backups"))
    backup = store.back_up(warehouse)
    store.restore(backup, warehouse)
    restored_df = warehouse.read(tables.RAW_BATCHES)
    assert collect_sorted(restored_df, "raw_id", "event_json") == collect_sorted(
        baseline_df, "raw_id", "event_json"
    )
    assert max(
        ingested_bytes, backup.bytes, get_size_bytes(restored_df)
    ) < 0.6 * get_size_bytes(baseline_df)
