"""Narrow fact DataFrames shared by the analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kithmart.entities import COMMENT, LIKE, POST, REACTION, Layer
from kithmart.marts.activity import union_activity_events
from kithmart.operators.combine import union_all


def get_user_actions(layer: Layer) -> DataFrame:
    """Return ``user_id`` and ``created_at`` for every post, comment and reaction where both are non-null."""
    return union_activity_events(layer).select("user_id", "created_at").dropna()


def get_post_responses(layer: Layer) -> DataFrame:
    """Union the layer's comments, likes and reactions on posts as ``(kind, post_id, user_id, created_at)``."""
    responses_by_entity = {COMMENT: layer[COMMENT]} | {
        entity: layer[entity]
        .filter("target_type = 'post'")
        .withColumnRenamed("target_id", "post_id")
        for entity in (LIKE, REACTION)
        if entity in layer
    }
    return union_all(
        df.selectExpr(f"'{entity.name}' AS kind", "post_id", "user_id", "created_at")
        for entity, df in responses_by_entity.items()
    )


def get_post_authors(layer: Layer) -> DataFrame:
    """Return each post's ``author_id`` and ``posted_at``, aliased to avoid name collisions when joined to responses."""
    return layer[POST].selectExpr(
        "post_id", "user_id AS author_id", "created_at AS posted_at"
    )
