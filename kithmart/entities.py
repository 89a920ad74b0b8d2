"""Definitions of the ten event types, which drive parsing, loading, table creation, audits and deletes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Allowed values for the detail layer's enum fields.
MEDIA_TYPES = ("photo", "video", "album")
TARGET_TYPES = ("post", "comment")
REACTION_VALUES = ("like", "love", "wow", "angry", "sad")

TIME_FIELDS = ("created_at", "joined_at")
# An event with an explicit null in these fields is well formed, but then fails a check constraint.
NULLABLE_FIELDS = ("attached_to_post",)


@dataclass(frozen=True, eq=False)
class Entity:
    """The schema and constraints of one event type.

    ``name`` is the event's ``type`` and ``table`` names its topic and its tables. ``parents`` maps each foreign key
    to the entity it references, and ``checks`` maps a field to its SQL check constraint.
    """

    name: str
    table: str = field(repr=False)
    fields: tuple[str, ...] = field(repr=False)
    key: tuple[str, ...] = field(repr=False)
    parents: Mapping[str, Entity] = field(default_factory=dict, repr=False)
    checks: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def time_field(self) -> str | None:
        return next((name for name in self.fields if name in TIME_FIELDS), None)

    @property
    def is_complete(self) -> str:
        """SQL predicate that is true when a row has no null fields."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.fields)

    @property
    def columns(self) -> dict[str, str]:
        return {
            name: "timestamp_ntz" if name in TIME_FIELDS else "string"
            for name in self.fields
        }


USER = Entity(
    "user", "users", fields=("user_id", "name", "created_at"), key=("user_id",)
)
COMMUNITY = Entity(
    "community",
    "communities",
    fields=("community_id", "title", "created_at"),
    key=("community_id",),
)
POST = Entity(
    "post",
    "posts",
    fields=("post_id", "user_id", "text", "created_at"),
    key=("post_id",),
    parents={"user_id": USER},
)
COMMENT = Entity(
    "comment",
    "comments",
    fields=("comment_id", "post_id", "user_id", "text", "created_at"),
    key=("comment_id",),
    parents={"post_id": POST, "user_id": USER},
)
MEDIA = Entity(
    "media",
    "media",
    fields=("media_id", "media_type", "url", "attached_to_post", "created_at"),
    key=("media_id",),
    parents={"attached_to_post": POST},
    checks={
        "media_type": f"media_type IN {MEDIA_TYPES}",
        "attached_to_post": "attached_to_post IS NOT NULL",
    },
)
GROUP_MEMBER = Entity(
    "group_member",
    "group_members",
    fields=("community_id", "user_id", "joined_at"),
    key=("community_id", "user_id"),
    parents={"community_id": COMMUNITY, "user_id": USER},
)
PINNED_POST = Entity(
    "pinned_post",
    "pinned_posts",
    fields=("community_id", "post_id"),
    key=("community_id", "post_id"),
    parents={"community_id": COMMUNITY, "post_id": POST},
)
FRIEND = Entity(
    "friend",
    "friends",
    fields=("user_id", "friend_id", "created_at"),
    key=("user_id", "friend_id"),
    parents={"user_id": USER, "friend_id": USER},
    checks={"friend_id": "friend_id <> user_id"},
)
LIKE = Entity(
    "like",
    "likes",
    fields=("like_id", "user_id", "target_type", "target_id", "created_at"),
    key=("like_id",),
    parents={"user_id": USER},
    checks={"target_type": f"target_type IN {TARGET_TYPES}"},
)
REACTION = Entity(
    "reaction",
    "reactions",
    fields=(
        "reaction_id",
        "user_id",
        "target_type",
        "target_id",
        "reaction",
        "created_at",
    ),
    key=("reaction_id",),
    parents={"user_id": USER},
    checks={
        "target_type": f"target_type IN {TARGET_TYPES}",
        "reaction": f"reaction IN {REACTION_VALUES}",
    },
)

# Topological order: parents come before their children.
ENTITIES = (
    USER,
    COMMUNITY,
    POST,
    COMMENT,
    MEDIA,
    GROUP_MEMBER,
    PINNED_POST,
    FRIEND,
    LIKE,
    REACTION,
)
# Event types that count as user activity. "like" events are excluded.
ACTIVITY = (POST, COMMENT, REACTION)

EVENT_TYPES = tuple(entity.name for entity in ENTITIES)
TOPICS = tuple(entity.table for entity in ENTITIES)
EVENT_COLUMNS = {
    name: data_type for entity in ENTITIES for name, data_type in entity.columns.items()
}

Layer = Mapping[Entity, DataFrame]


def with_ancestors(*entities: Entity) -> tuple[Entity, ...]:
    """Return the given entities and their transitive dependencies, parents first."""
    required = set(entities)
    for entity in reversed(ENTITIES):
        if entity in required:
            required.update(entity.parents.values())
    return tuple(entity for entity in ENTITIES if entity in required)
