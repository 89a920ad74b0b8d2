"""Synthetic input tables for the tests, including corrupted payloads.

They concentrate edge cases that are rare in real data: ties, timestamps on and around boundaries, key collisions, hot
keys, ids with unusual sort order, nulls, and rows whose raw id order disagrees with their ingestion time.
"""

import json
import random
from datetime import datetime, timedelta

from kithmart.entities import ENTITIES, MEDIA_TYPES, REACTION_VALUES, TOPICS
from tests.support import at, write_tables

TABLE_SIZES = dict(zip(TOPICS, (120, 30, 400, 900, 300, 400, 80, 400, 900, 2000)))
EDGE_CASE_IDS = ["", " ", "é", "🙂", "￿", "USER_1", "__all__", "o'brien"]
DAYS = "06-01 06-02 06-25 06-30 07-01 07-02 07-15 08-10 08-15 08-16 08-31 09-01 09-15 09-16 09-30 10-01 10-14".split()
OFFSET_SECONDS = [
    0,
    0,
    0,
    -1,
    -0.5,
    -1e-6,
    1e-6,
    30,
    59.999999,
    60,
    300,
    900,
    1800,
    1800.000001,
    3600,
    86400,
]
OUTLIER_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2034, 5, 5),
]
# Maps each id field to its prefixes and the cardinality of its numeric suffix.
ID_SPECS = {
    "user_id": (["user"], 60),
    "friend_id": (["user"], 60),
    "community_id": (["community"], 15),
    "post_id": (["post"], 150),
    "attached_to_post": (["post"], 150),
    "comment_id": (["comment", "comment", "post"], 300),
    "target_id": (["post", "post", "comment"], 150),
    **dict.fromkeys(["media_id", "like_id", "reaction_id"], (["id"], 2000)),
}
FIELD_VALUES = {
    "target_type": ["post"] * 6 + ["comment"] * 3 + ["Post", "user"],
    "reaction": [*REACTION_VALUES, "LIKE"],
    "media_type": [*MEDIA_TYPES, "gif"],
}
TEXTS = ["", "x", "x", "y", 'y\n"\\ 🙂\x00'] * 4 + ["[deleted]"]


class EdgeCaseGenerator(random.Random):
    def sometimes(self, probability, edge_cases, default):
        return self.choice(edge_cases) if self.random() < probability else default

    def time(self):
        return at(self.choice(DAYS)) + timedelta(seconds=self.choice(OFFSET_SECONDS))

    def transport_time(self):
        return at(self.choice(["10-01", "10-07 23:59:59", "10-08", "10-09"]))

    def field(self, name):
        if name.endswith("_at"):
            value = self.sometimes(0.02, OUTLIER_TIMESTAMPS, self.time())
        elif name in ID_SPECS:
            prefixes, cardinality = ID_SPECS[name]
            suffix = self.sometimes(0.3, [1], self.randrange(cardinality))
            value = self.sometimes(
                0.08, EDGE_CASE_IDS, f"{self.choice(prefixes)}_{suffix}"
            )
        else:
            value = self.choice(FIELD_VALUES.get(name, TEXTS))
        return self.sometimes(0.03, [None], value)

    def event(self):
        entity = self.choice(ENTITIES)
        event = {"type": self.sometimes(0.05, ["poll", None, 5], entity.name)}
        for name in entity.fields:
            value = self.field(name)
            if isinstance(value, datetime):
                seconds = int((value - datetime(1970, 1, 1)).total_seconds())
                value = self.choice(
                    [
                        str(value),
                        f"{value}Z",
                        f"{value}-03:30",
                        seconds,
                        seconds * 1000,
                        seconds + 0.5,
                    ]
                )
            event[self.sometimes(0.02, ["extra", "name"], name)] = self.sometimes(
                0.02, [7, True, [], {"a": 1}], value
            )
        return json.dumps(event, ensure_ascii=self.random() < 0.5).encode()

    def file(self):
        values = [
            self.sometimes(0.2, [b"1", b"null"], self.event())
            for _ in range(self.randrange(6))
        ]
        return self.choice(
            [
                b"[" + b",".join(values) + b"]",
                self.choice([b"\n", b"\r", b"\r\n\n"]).join(values),
            ]
        )

    def spoiled(self, data):
        return self.sometimes(
            0.12,
            [None, b"", data[:-2], data + b" x", b"\xff" + data, b"[" + data + b"]"],
            data,
        )


def write_edge_case_tables(directory, seed=1) -> str:
    gen = EdgeCaseGenerator(seed)
    tables = {
        f"raw_{entity.table}": [
            (raw_id, *map(gen.field, entity.fields), gen.time())
            for raw_id in gen.sample(range(-500, 100_000), TABLE_SIZES[entity.table])
        ]
        for entity in ENTITIES
    }
    shared_friend_edges = [
        (user_id, f"user_{n}") for user_id in ("twin_a", "twin_b") for n in range(3)
    ]
    tables["raw_friends"] += [
        (100_000 + n, *edge, gen.time(), gen.time())
        for n, edge in enumerate(shared_friend_edges)
    ]
    topic_partitions = [
        (topic, partition)
        for topic in (*TOPICS, "", "a/b=c")
        for partition in (0, 2, 10)
    ]
    messages = [
        (
            *gen.choice(topic_partitions),
            3 * n,
            gen.transport_time(),
            gen.spoiled(gen.event()),
        )
        for n in range(2500)
    ]
    versions = {
        (f"by hand/{gen.randrange(90)}", gen.transport_time()): gen.spoiled(gen.file())
        for _ in range(220)
    }
    object_rows = [
        (*version, content)
        for version, content in versions.items()
        for _ in range(gen.choice([1, 1, 3]))
    ]
    return write_tables(
        directory, **tables, topic_messages=messages, bucket_objects=object_rows
    )
