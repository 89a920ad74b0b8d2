"""Community activity, pinned post reach and membership overlap metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, desc, expr

from kithmart.analytics.facts import get_post_responses
from kithmart.entities import ACTIVITY, GROUP_MEMBER, PINNED_POST, Layer
from kithmart.functions.measures import ratio, totals
from kithmart.functions.times import period_number
from kithmart.marts.activity import union_activity_events
from kithmart.operators.combine import join_dimension, union_all
from kithmart.operators.lineage import materialize, materialize_all
from kithmart.operators.overlap import count_set_overlaps
from kithmart.operators.ranking import add_running_sums


def distinct_memberships(df: DataFrame) -> DataFrame:
    return df.select("community_id", "user_id").dropna().distinct()


def compute_daily_community_activity(layer: Layer) -> DataFrame:
    """Compute new members, total members and member activity per community and day.

    Activity counts only from the time a member joined. To avoid fanning out each event across a user's communities,
    days after the join date use pre-aggregated daily totals, and the join date itself uses a single running sum in
    reverse time order.
    """
    activity_cols = [entity.table for entity in ACTIVITY]
    flag_exprs = [
        f"CAST(kind = '{entity.name}' AS int) AS {entity.table}" for entity in ACTIVITY
    ]
    events, memberships = materialize_all(
        union_activity_events(layer).selectExpr(
            "user_id", "to_date(created_at) AS dt", "created_at AS moment", *flag_exprs
        ),
        layer[GROUP_MEMBER].selectExpr(
            "user_id", "to_date(joined_at) AS dt", "joined_at AS moment", "community_id"
        ),
    )
    daily_user_totals = events.groupBy("user_id", "dt").agg(*totals(*activity_cols))
    later_day_activity = join_dimension(
        memberships.withColumnRenamed("dt", "joined_on"), daily_user_totals, "user_id"
    ).filter("dt > joined_on")

    join_day_events = join_dimension(
        events,
        memberships.select("user_id", "dt").distinct(),
        ["user_id", "dt"],
        "left_semi",
    )
    join_day_activity = add_running_sums(
        materialize(
            union_all(
                [
                    memberships,
                    join_day_events.groupBy("user_id", "dt", "moment").agg(
                        *totals(*activity_cols)
                    ),
                ]
            )
        ),
        ["user_id", "dt"],
        band=-period_number("moment", 60),
        order=[desc("moment"), asc_nulls_first("community_id")],
        sums={f"{name}_since": name for name in activity_cols},
    ).filter("community_id IS NOT NULL")

    since_join_exprs = [f"{name}_since AS {name}" for name in activity_cols]
    contributions = [
        later_day_activity.select("dt", "community_id", *activity_cols),
        join_day_activity.selectExpr(
            "dt", "community_id", "1 AS new_members", *since_join_exprs
        ),
    ]
    total_members_expr = (
        "sum(new_members) OVER (PARTITION BY community_id ORDER BY dt) AS total_members"
    )
    daily_totals = (
        union_all(contributions)
        .groupBy("dt", "community_id")
        .agg(*totals("new_members", *activity_cols))
    )
    return daily_totals.selectExpr(
        "dt", "community_id", "new_members", total_members_expr, *activity_cols
    )


def compute_pin_reach(layer: Layer) -> DataFrame:
    """Count member and non-member responders per pin, and compute the share of the community's members reached.

    Each pin is expanded by the smaller of its member and responder sets, then semi-joined to the other. This limits
    fan-out both for a viral post pinned by many small communities and for a large community that pins many
    low-engagement posts.
    """
    pin_key = ["community_id", "post_id"]
    members, responders = materialize_all(
        distinct_memberships(layer[GROUP_MEMBER]),
        get_post_responses(layer).select("post_id", "user_id").dropna().distinct(),
    )
    pins = layer[PINNED_POST].select(*pin_key).dropna().distinct()
    pins = join_dimension(
        pins,
        members.groupBy("community_id").agg(expr("count(*) AS members")),
        "community_id",
        "left",
    )
    pins = join_dimension(
        pins,
        responders.groupBy("post_id").agg(expr("count(*) AS responders")),
        "post_id",
        "left",
    )
    pins = materialize(pins.fillna(0))

    responder_candidates = responders.join(
        pins.filter("responders <= members"), "post_id"
    )
    member_candidates = members.join(
        pins.filter("responders > members"), "community_id"
    )
    member_responders = union_all(
        [
            responder_candidates.join(
                members, ["community_id", "user_id"], "left_semi"
            ),
            member_candidates.join(responders, ["post_id", "user_id"], "left_semi"),
        ]
    )
    pin_counts = pins.join(
        member_responders.groupBy(*pin_key).agg(expr("count(*) AS member_responders")),
        pin_key,
        "left",
    ).fillna(0)
    return pin_counts.select(
        *pin_key,
        "members",
        "member_responders",
        expr("responders - member_responders AS other_responders"),
        ratio("member_responders", "members").alias("reach"),
    )


def compute_community_overlap(memberships: DataFrame) -> DataFrame:
    """Return community pairs that share at least one member, with their sizes and Jaccard similarity."""
    memberships = materialize(memberships)
    sizes = memberships.groupBy("community_id").count()
    pairs = count_set_overlaps(memberships, "community_id", "user_id").toDF(
        "community_a", "community_b", "shared_members"
    )
    for side in "ab":
        pairs = join_dimension(
            pairs,
            sizes.toDF(f"community_{side}", f"members_{side}"),
            f"community_{side}",
        )
    jaccard_expr = (
        "shared_members / (members_a + members_b - shared_members) AS jaccard"
    )
    return pairs.selectExpr(
        "community_a",
        "community_b",
        "shared_members",
        "members_a",
        "members_b",
        jaccard_expr,
    )
