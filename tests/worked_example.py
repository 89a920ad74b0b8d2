"""Synthetic social network test data covering rule edge cases. Each row is paired with its expected status."""

from tests.support import at, landed, write_tables

EXAMPLE_ROWS = {
    "users": [((f"u{n}", f"name {n}", at("01-01")), "inserted") for n in range(1, 7)]
    + [
        (("u7", None, at("01-01")), "invalid"),
        (("u1", "[deleted]", at("01-02")), "duplicate"),
    ],
    "communities": [(("g1", "", at("01-01")), "inserted")],
    "posts": [
        (("p1", "u1", "first", at("03-30")), "inserted"),
        (("p1", "u2", "same id", at("03-30 05:00")), "duplicate"),
        (("p2", "ghost", "unknown author", at("03-30 06:00")), "orphan"),
        (("p2", "u2", "first day of the week", at("03-24")), "inserted"),
        (("p3", "u3", "in the month only", at("03-23 23:59:59")), "inserted"),
        (("p4", "u4", "first day of the month", at("03-01")), "inserted"),
        (("p5", "u5", "before the month", at("02-29 23:59:59")), "inserted"),
        (("p6", "u5", "the next day", at("03-31")), "inserted"),
        (("p1", "ghost", "key already taken", at("03-30 07:00")), "duplicate"),
    ],
    "comments": [
        (("c1", "p1", "u6", 'line\nbreak "quoted" 🙂', at("03-30 10:00")), "inserted"),
        (("c2", "nope", "u5", "", at("03-30 10:00")), "orphan"),
    ],
    "media": [
        (("m1", "gif", "url", "p1", at("03-10 02:30")), "check_failed"),
        (("m1", "photo", "url", None, at("03-10 02:30")), "check_failed"),
        (("m1", "photo", "url", "p1", at("03-10 02:30:00.25")), "inserted"),
    ],
    "group_members": [
        (("g1", "u1", at("03-29")), "inserted"),
        (("g1", "u1", at("03-30")), "duplicate"),
        (("g1", "u2", at("03-30")), "inserted"),
    ],
    "pinned_posts": [(("g1", "p1"), "inserted"), (("G1", "p1"), "orphan")],
    "friends": [
        (("u1", "u2", at("03-01")), "inserted"),
        (("u2", "u1", at("03-02")), "inserted"),
        (("u1", "u3", at("03-30 23:59:59")), "inserted"),
        (("u1", "u4", at("03-30 23:59:59.5")), "inserted"),
        (("u5", "u5", at("03-30")), "check_failed"),
    ],
    "likes": [(("l1", "u5", "post", "p1", at("03-30 13:00")), "inserted")],
    "reactions": [
        (("r1", "u1", "post", "p1", "love", at("03-30 11:00")), "inserted"),
        (("r2", "u1", "post", "p1", "love", at("03-30 11:00")), "inserted"),
        (("r3", "u6", "comment", "nope", "wow", at("03-30 12:00")), "inserted"),
        (("r4", "u5", "post", "p1", "meh", at("03-30 12:00")), "check_failed"),
    ],
}


def write_example_tables(output_dir) -> str:
    raw_tables = {
        f"raw_{table}": landed(*[fields for fields, _ in rows])
        for table, rows in EXAMPLE_ROWS.items()
    }
    return write_tables(output_dir, **raw_tables)
