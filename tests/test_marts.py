from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col
from kithmart.functions.times import DayRange
from kithmart.marts.activity import compute_platform_stats
from kithmart.warehouse.maintenance import overwrite_daily_partitions
from kithmart.warehouse.tables import (
    COMMUNITY_STATS,
    GRAPH_STATS,
    MARTS,
    PLATFORM_STATS,
    USER_CENTRALITY,
)
from tests.support import list_data_files, collect_sorted

DAY = date(2024, 3, 30)
EXPECTED_MART_ROWS = {
    PLATFORM_STATS: [(DAY, 1, 1, 3, 4.0, 2, 3, 5, 2 / 3, 0.6)],
    COMMUNITY_STATS: [(DAY, "__all__", 1, 1, 1, 3)],
    GRAPH_STATS: [(DAY, 4 / 3, 2)],
    USER_CENTRALITY: [(DAY, "u1", 2, 1.0), (DAY, "u2", 1, 0.5), (DAY, "u3", 1, 0.5)],
}


def read_marts_for_day(warehouse, day):
    return {
        mart: collect_sorted(warehouse.read(mart).filter(col("dt") == day))
        for mart in MARTS
    }


def test_day_range_defaults_to_today_and_rejects_end_before_start():
    test_start_date = datetime.now(timezone.utc).date()
    assert (
        test_start_date
        <= DayRange.of().first
        == DayRange.of().last
        <= datetime.now(timezone.utc).date()
    )
    with pytest.raises(ValueError, match="before it starts"):
        DayRange.of("2024-03-02", "2024-03-01")


def test_mart_write_rejects_missing_column(warehouse, example_detail):
    with pytest.raises(ValueError, match="mau"):
        overwrite_daily_partitions(
            warehouse,
            PLATFORM_STATS,
            compute_platform_stats(example_detail, DayRange.of(DAY)).drop("mau"),
            [DAY],
        )
    assert not list_data_files(warehouse, PLATFORM_STATS)
