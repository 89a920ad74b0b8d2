"""Tests for analytics edge cases and the error bounds of approximate queries."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from kithmart.analytics import queries
from kithmart.analytics.sketches import (
    DAILY_USER_SKETCHES,
    estimate_active_users,
    upsert_daily_sketches,
)
from kithmart.entities import ACTIVITY, FRIEND, LIKE
from kithmart.functions.times import DayRange
from kithmart.sources.sql import ACTIONS_CTES, VALID_ROWS_CTES
from tests.support import (
    at,
    make_df,
    landed,
    read_table,
    collect_sorted,
    run_sql,
    write_tables,
)


def test_burst_window_spans_midnight_and_excludes_upper_bound(spark, tmp_path):
    start = at("07-01 23:59:30.5")
    offsets_by_user = {
        "bot": [0] * 3 + [29.5] * 11 + [59.999999, 60],
        "person": [0] * 14 + [60],
    }
    likes = [
        (f"{user} {n}", user, "post", "p", start + timedelta(seconds=seconds))
        for user, offsets in offsets_by_user.items()
        for n, seconds in enumerate(offsets)
    ]
    data_dir = write_tables(tmp_path, raw_likes=landed(*likes, *likes))
    assert collect_sorted(queries.burst_accounts(spark, data_dir)) == [
        ("bot", 15, start, 16)
    ]


def test_community_stats_count_activity_at_or_after_join_time(spark, tmp_path):
    post_times = [
        "07-01 11:59:59.999999",
        "07-01 12:00",
        "07-01 12:00:01",
        "07-01 23:00",
        "07-03",
    ]
    data_dir = write_tables(
        tmp_path,
        raw_group_members=landed(
            ("noon", "u", at("07-01 12:00")), ("night", "u", at("07-01 23:30"))
        ),
        raw_posts=landed(*[(time, "u", "", at(time)) for time in post_times]),
    )
    stats_df = queries.stats_per_community(spark, data_dir)
    assert collect_sorted(
        stats_df, "community_id", "day(dt)", "new_members", "total_members", "posts"
    ) == [
        ("night", 1, 1, 1, 0),
        ("night", 3, 0, 1, 1),
        ("noon", 1, 1, 1, 3),
        ("noon", 3, 0, 1, 1),
    ]


def test_sketches_merge_across_runs_and_count_empty_user_id(spark, warehouse):
    for actions in (
        [("", at("06-30")), ("a", at("07-01"))],
        [("a", at("07-01 10:00")), ("b", at("07-01"))],
    ):
        upsert_daily_sketches(
            warehouse,
            make_df(spark, actions, "user_id string, created_at timestamp_ntz"),
        )
    assert warehouse.read(DAILY_USER_SKETCHES).count() == 2
    estimates_df = estimate_active_users(
        warehouse, DayRange.of("2024-07-01", "2024-07-31")
    )
    assert collect_sorted(
        estimates_df.filter("day(dt) IN (1, 7, 30, 31)"), "day(dt)", "dau", "wau", "mau"
    ) == [
        (1, 2, 3, 3),
        (7, 0, 2, 3),
        (30, 0, 0, 2),
        (31, 0, 0, 0),
    ]


def test_active_user_estimates_are_within_error_bounds(spark, large_data):
    users_by_day = defaultdict(set)
    for day, user in run_sql(
        f"WITH {ACTIONS_CTES} SELECT DISTINCT created_at::DATE, user_id FROM actions",
        large_data,
    )[1]:
        users_by_day[day].add(user)
    estimates = collect_sorted(queries.approx_active_users(spark, large_data))
    assert len(estimates) == 92
    for day, *window_estimates in estimates:
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            exact = len(
                set().union(
                    *(
                        users_by_day[day - timedelta(days_ago)]
                        for days_ago in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_audience_estimates_are_within_error_bounds(spark, large_data):
    sql = f"""WITH {VALID_ROWS_CTES}
        SELECT posts.user_id, count(*), count(DISTINCT r.user_id) FROM posts JOIN (
            SELECT post_id, user_id FROM raw_comments
            UNION ALL SELECT target_id, user_id FROM raw_likes WHERE target_type = 'post'
            UNION ALL SELECT target_id, user_id FROM raw_reactions WHERE target_type = 'post') r USING (post_id)
        WHERE r.user_id IS NOT NULL GROUP BY posts.user_id"""
    estimates = collect_sorted(queries.approx_author_audience(spark, large_data))
    for estimated, exact in zip(estimates, run_sql(sql, large_data)[1], strict=True):
        assert estimated[:2] == exact[:2]
        assert abs(estimated[2] - exact[2]) <= max(2, 0.05 * exact[2])


def test_arrival_lag_percentiles_are_within_error_bounds(spark, large_data):
    lags = defaultdict(list)
    for entity in (*ACTIVITY, LIKE, FRIEND):
        for row in read_table(large_data, f"raw_{entity.table}"):
            if row["created_at"]:
                week = row["loaded_at"].date() - timedelta(row["loaded_at"].weekday())
                lags[entity.name, week].append(
                    (row["loaded_at"] - row["created_at"]).total_seconds()
                )
    estimates = collect_sorted(queries.approx_arrival_lag(spark, large_data))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(values)) for key, values in lags.items()
    )
    for entity_name, week, count, *percentiles in estimates:
        values = sorted(lags[entity_name, week])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1


def test_hot_target_counts_are_within_error_bounds(spark, large_data):
    targets = [
        (row["target_type"], row["target_id"])
        for row in read_table(large_data, "raw_reactions")
    ]
    exact = Counter(target for target in targets if None not in target)
    estimates = {
        (target_type, target_id): count
        for target_type, target_id, count in collect_sorted(
            queries.approx_hot_targets(spark, large_data)
        )
    }
    assert {
        target for target, count in exact.items() if count >= 0.002 * exact.total()
    } <= estimates.keys()
    for target, estimate in estimates.items():
        assert abs(estimate - exact[target]) <= 0.001 * exact.total() <= exact[target]


def test_hot_targets_are_empty_without_reactions(spark, tmp_path):
    assert (
        collect_sorted(queries.approx_hot_targets(spark, write_tables(tmp_path))) == []
    )


def test_hot_target_composite_keys_do_not_collide(spark, tmp_path):
    targets = [("", "1:ab"), ("a", "b"), ("ab", ""), ("🙂:", ":")]
    data_dir = write_tables(
        tmp_path,
        raw_reactions=landed(*[("r", "u", *target, "wow", None) for target in targets]),
    )
    assert collect_sorted(queries.approx_hot_targets(spark, data_dir)) == [
        (*target, 1) for target in targets
    ]
