"""Tests for backfilling recorded messages. The edge-case payloads are synthetic."""

import json

from kithmart import session
from kithmart.functions.events import (
    FAST_PATH_MAX_BYTES,
    event_type,
    parse_single_value_sql,
)
from kithmart.ingest.parsing import route_messages
from kithmart.plans.queries import _add_first_run_no
from tests.support import collect_sorted, measure_shuffle
from tests.test_parsing import messages


def test_run_assignment_does_not_shuffle_messages(spark):
    messages_df = spark.range(3000).selectExpr(
        *("'posts' AS topic", "id % 2 AS partition_no", "id AS offset_no"),
        "TIMESTAMP_NTZ '2024-10-01' + IF(id = 500, 1, id DIV 1000) * INTERVAL '1' DAY AS sent_at",
    )
    with session.override_conf(
        spark, session.BROADCAST_THRESHOLD_KEY, "-1"
    ), measure_shuffle(spark) as shuffle_metrics:
        run_sizes = collect_sorted(
            _add_first_run_no(messages_df, ["2024-10-02", "2024-10-03"])
            .groupBy("run_no")
            .count()
        )
    assert run_sizes == [(1, 750), (2, 1250), (3, 1000)]
    assert shuffle_metrics["rows"] < 1000


def test_routing_matches_full_parser_on_fast_path_edge_cases(spark):
    prefixes = [
        "{",
        '{"a":"type",',
        '{"type":":",',
        '{":":"type", ',
        '{"a":"\\"type\\":",',
        '{"type":"post",',
        "{,",
    ]
    type_fields = [
        '"type":"user"',
        '"type": "like"',
        '"type" :"user"',
        '"subtype":"user"',
        '"type":"users"',
        '"type":""',
    ]
    suffixes = [
        "}",
        "}\n",
        ",}",
        "}}",
        "",
        ',"é":"🙂"}',
        ',"a":"\t"}',
        ',"a":"\\q"}',
        ',"type":1}',
        ',"a":"type"}',
    ]
    payloads = [
        prefix + type_field + suffix
        for prefix in prefixes
        for type_field in type_fields
        for suffix in suffixes
    ]
    payloads += [json.dumps({"type": "user", "n" * (FAST_PATH_MAX_BYTES + 1): ""})]
    payloads += [json.dumps({"type": "user"} | dict.fromkeys(range(4000), ""))]
    messages_df = messages(spark, [payload.encode() for payload in payloads])
    values_df = messages_df.selectExpr(
        "offset_no", f"explode({parse_single_value_sql('string(payload)')}) AS value"
    )
    parsed_df = values_df.selectExpr(
        "*", f"{event_type('value')} AS entity_type"
    ).filter("entity_type IS NOT NULL")
    select_exprs = "offset_no", "entity_type", "to_json(value) AS value"
    routed_rows = collect_sorted(route_messages(messages_df).selectExpr(*select_exprs))
    assert routed_rows and routed_rows == collect_sorted(
        parsed_df.selectExpr(*select_exprs)
    )
