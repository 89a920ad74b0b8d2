"""Tests for batch and streaming loads that share a run sequence, pending orphan rows and key Bloom filters."""

from datetime import date

import pytest
from kithmart.detail.load import append_accepted_rows
from kithmart.entities import COMMENT, POST, USER
from kithmart.sources.tables import SourceTables
from kithmart.warehouse import key_filters
from kithmart.warehouse.key_filters import BloomFilePruner, drop_stale_filters
from kithmart.warehouse.maintenance import compact
from kithmart.warehouse.tables import (
    DETAIL_TABLES,
    KEY_FILTER_TABLES,
    WAITING_EVENTS,
)
from tests.support import (
    at,
    get_input_files,
    landed,
    write_tables,
)

RUN_DATE = date(2024, 3, 30)
NOON = at("03-30 12:00")
FILED, RELEASED = WAITING_EVENTS.sources


@pytest.fixture
def delivery(spark, tmp_path):
    """Return a factory that builds a raw layer from user, post and comment IDs. Each call simulates a later batch."""
    batch_dirs = []

    def make_batch(users=(), posts=(), comments=()):
        batch_dirs.append(tmp_path / f"delivery {len(batch_dirs)}")
        ids = {
            "raw_users": [(user,) for user in users],
            "raw_posts": posts,
            "raw_comments": comments,
        }
        tables = {
            name: landed(
                *[(*row, "", NOON) for row in ids[name]], first_id=100 * len(batch_dirs)
            )
            for name in ids
        }
        return SourceTables(spark, write_tables(batch_dirs[-1], **tables)).landed_layer(
            USER, POST, COMMENT
        )

    return make_batch


def generate_users(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr(
        "'user_' || id AS user_id",
        "'' AS name",
        f"TIMESTAMP_NTZ '{NOON}' AS created_at",
        "id AS raw_id",
    )


def store_users_in_files(warehouse, files, size):
    users_df = generate_users(warehouse.spark, 0, files * size).selectExpr(
        "*", "NULL AS delivery", "NULL AS loaded_at"
    )
    append_accepted_rows(
        warehouse,
        USER,
        users_df.repartitionById(files, (users_df.raw_id / size).cast("int")),
        0,
    )


def test_bloom_file_pruning_has_no_false_negatives(spark, warehouse, monkeypatch):
    monkeypatch.setattr(key_filters, "KEYS_PER_FILTER", 10_000)
    users_table = DETAIL_TABLES[USER]
    lookup_df = generate_users(spark, 0, 60_000).filter("raw_id % 4999 = 0")

    def count_matches():
        return (
            BloomFilePruner(warehouse, {users_table: lookup_df})
            .read(users_table)
            .join(lookup_df, "user_id", "left_semi")
            .count()
        )

    store_users_in_files(warehouse, files=4, size=30_000)
    assert (
        count_matches() == 13 and warehouse.read(KEY_FILTER_TABLES["dds"]).count() == 12
    )
    assert (
        len(
            get_input_files(
                BloomFilePruner(warehouse, {users_table: lookup_df}).read(users_table)
            )
        )
        == 2
    )
    compact(warehouse, users_table)
    assert count_matches() == 13
    drop_stale_filters(warehouse, [users_table])
    assert (
        warehouse.read(KEY_FILTER_TABLES["dds"]).select("file_id").distinct().count()
        == 1
    )
    monkeypatch.setattr(key_filters, "MAX_WANTED_KEYS", 5)
    assert count_matches() == 13
