from kithmart.detail import queries
from kithmart.detail.admission import simulate_scheduled_loads
from kithmart.detail.quarantine import write_quarantine
from kithmart.entities import ENTITIES, POST, USER
from kithmart.session import override_conf
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.tables import QUARANTINE
from tests.support import at, landed, collect_sorted, write_tables
from tests.worked_example import EXAMPLE_ROWS

EXPECTED_STATUSES = sorted(
    (entity.name, raw_id, status)
    for entity in ENTITIES
    for raw_id, (_, status) in enumerate(EXAMPLE_ROWS[entity.table], start=1)
)
EXPECTED_INSERTED = [
    (name, raw_id) for name, raw_id, status in EXPECTED_STATUSES if status == "inserted"
]


def test_quarantine_write_is_idempotent_and_preserves_fields(
    warehouse, example, example_detail
):
    for _ in range(2):
        write_quarantine(warehouse, example, example_detail)
    bad_value_expr = "from_json(event_json, 'map<string, string>')[bad_field]"
    assert collect_sorted(
        warehouse.read(QUARANTINE), "entity_type", "status", "bad_field", bad_value_expr
    ) == [
        ("comment", "orphan", "post_id", "nope"),
        ("friend", "check_failed", "friend_id", "u5"),
        ("media", "check_failed", "attached_to_post", None),
        ("media", "check_failed", "media_type", "gif"),
        ("pinned_post", "orphan", "community_id", "G1"),
        ("post", "orphan", "user_id", "ghost"),
        ("reaction", "check_failed", "reaction", "meh"),
        ("user", "invalid", "name", None),
    ]


def test_later_row_supersedes_pending_orphan_with_same_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_users=[
            (1, "early", "", at("01-01"), at("01-01")),
            (2, "late", "", at("01-01"), at("01-01 00:20:00.000001")),
        ],
        raw_posts=[
            (1, "taken", "late", "", at("01-01"), at("01-01 00:01")),
            (2, "waits", "late", "", at("01-01"), at("01-01 00:01")),
            (3, "taken", "early", "", at("01-01"), at("01-01 00:10")),
        ],
    )
    posts_df = simulate_scheduled_loads(
        SourceTables(spark, data_dir).landed_layer(USER, POST)
    )[POST]
    assert collect_sorted(
        posts_df, "post_id", "raw_id", "admitted_at", "runs_waited"
    ) == [
        ("taken", 3, at("01-01 00:10"), 0),
        ("waits", 2, at("01-01 00:25"), 4),
    ]
