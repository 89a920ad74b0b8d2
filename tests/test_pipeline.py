"""Integration tests for the pipeline layers, CLI runs and crash recovery."""

import json
import re
from datetime import date

import pyarrow.parquet as pq
from kithmart.detail.load import load_layer, read_detail
from kithmart.entities import ACTIVITY, with_ancestors
from kithmart.functions.times import DayRange
from kithmart.marts.activity import compute_platform_stats
from kithmart.warehouse.tables import (
    RAW_BATCHES,
)
from tests.support import at, landed, get_query_plan

RUN_DATE = date(2024, 3, 30)


def test_nightly_mart_prunes_partitions_and_columns(warehouse, example):
    load_layer(
        warehouse, {entity: example[entity] for entity in with_ancestors(*ACTIVITY)}
    )
    plan = get_query_plan(
        compute_platform_stats(read_detail(warehouse, ACTIVITY), DayRange.of(RUN_DATE))
    )
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert (
        read_schemas
        == ["ReadSchema: struct<user_id:string,created_at:timestamp_ntz>"] * 3
    )
    assert all(
        "202403" in line
        for line in plan.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "Python" not in plan and "SinglePartition" not in plan
