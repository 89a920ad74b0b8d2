import csv
from collections import Counter

from kithmart.detail.rules import materialize_accepted_keys
from kithmart.warehouse.tables import WAITING_EDGES
from tests.support import at, collect_sorted

FILED, RELEASED = WAITING_EDGES.sources
SHARD_BYTES = 40_000
FULL_GRAPH_COUNTS = {
    **{
        "User": 6,
        "Community": 1,
        "Post": 6,
        "Comment": 1,
        "Media": 1,
        "PinnedPost": 1,
        "Reaction": 3,
    },
    **{
        "FRIENDS_WITH": 4,
        "POSTED": 6,
        "MEMBER_OF": 2,
        "COMMENTED": 1,
        "ON": 1,
        "REACTED": 1,
    },
    **{"PINNED": 1, "ATTACHED_TO": 1},
}


def make_users(spark, start, end, id_prefix="user_"):
    created_at_expr = "TIMESTAMP_NTZ '2024-01-01' AS created_at"
    return spark.range(start, end).selectExpr(
        f"'{id_prefix}' || id AS user_id",
        "sha2(string(id), 512) AS name",
        created_at_expr,
        "id",
    )


def get_shard_sizes(files):
    sizes = Counter()
    for path in files:
        sizes[path.parent.name] += path.stat().st_size
    return sizes


def test_materialized_keys_match_accepted_rows(example, example_detail):
    for entity, keys_df in materialize_accepted_keys(example).items():
        assert collect_sorted(keys_df) == collect_sorted(
            example_detail[entity], *entity.key
        )
